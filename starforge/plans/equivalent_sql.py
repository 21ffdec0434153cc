"""Plain SQL statements that state what the warehouse, mart, report and check queries return.

Each constant is one self-contained statement over the raw tables registered as views under
their own names (``pet_sales``). The statements are written for DuckDB and use only ordinary
window functions, joins and aggregates, so they describe the results independently of the
Spark plans; the test suite runs both and compares them. Ties that the queries leave open are
broken the same way on both sides (arrival order ``_seq``, then the entity id).
"""

from __future__ import annotations

from starforge.plans.dimensions import CUSTOMER, PRODUCT, SELLER, STORE, SUPPLIER, DimensionSpec
from starforge.schemas import SALE_NAMES

SALE_DATE_SQL = ("CASE WHEN regexp_full_match({e}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
                 "THEN CAST(try_strptime({e}, '%m/%d/%Y') AS DATE) END")


def valid_date(expr: str) -> str:
    return SALE_DATE_SQL.format(e=expr)


def mean_half_up(total: str, count: str) -> str:
    """Exact decimal mean rounded half up to 6 places, in integer arithmetic."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    scaled = f"((abs({cents}) * 20000 + ({count})) // (2 * ({count})))"
    return (f"CASE WHEN ({count}) > 0 THEN CAST(sign({cents}) * CAST({scaled} AS DECIMAL(38,0)) "
            f"* CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) END")


def _dimension(spec: DimensionSpec, snowflake: bool, name: str) -> str:
    attrs = ", ".join(spec.attributes)
    if snowflake:
        pick = (f"{name}_pick AS (SELECT *, row_number() OVER (PARTITION BY {spec.key} "
                f"ORDER BY {spec.prefer} ASC NULLS LAST, _seq) AS rn FROM pet_sales "
                f"WHERE {spec.key} IS NOT NULL)")
        body = (f"{name} AS (SELECT CAST(row_number() OVER (ORDER BY {spec.key}) AS BIGINT) AS {spec.id_col}, "
                f"{attrs} FROM {name}_pick WHERE rn = 1)")
    else:
        pick = (f"{name}_pick AS (SELECT *, row_number() OVER (PARTITION BY {spec.key} "
                f"ORDER BY _seq) AS rn FROM pet_sales)")
        body = (f"{name} AS (SELECT {attrs}, CAST(row_number() OVER (ORDER BY {spec.key} NULLS FIRST) "
                f"AS BIGINT) AS {spec.id_col} FROM {name}_pick WHERE rn = 1)")
    return f"{pick},\n{body}"


def _product(snowflake: bool, name: str, supplier: str) -> str:
    spec = PRODUCT
    attrs = ", ".join(f"p.{a}" for a in spec.attributes)
    if snowflake:
        pick = (f"{name}_pick AS (SELECT *, row_number() OVER (PARTITION BY product_name "
                f"ORDER BY product_price ASC NULLS LAST, _seq) AS rn FROM pet_sales WHERE product_name IS NOT NULL)")
        body = (f"{name} AS (SELECT CAST(row_number() OVER (ORDER BY p.product_name) AS BIGINT) AS product_id, "
                f"{attrs}, s.supplier_id FROM {name}_pick p LEFT JOIN {supplier} s "
                f"ON p.supplier_name = s.supplier_name WHERE p.rn = 1)")
    else:
        pick = (f"{name}_pick AS (SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY _seq) AS rn "
                f"FROM pet_sales)")
        body = (f"{name} AS (SELECT {attrs}, s.supplier_id, CAST(row_number() OVER "
                f"(ORDER BY p.product_name NULLS FIRST) AS BIGINT) AS product_id FROM {name}_pick p "
                f"LEFT JOIN {supplier} s ON p.supplier_name = s.supplier_name WHERE p.rn = 1)")
    return f"{pick},\n{body}"


def _dates(snowflake: bool, name: str) -> str:
    src = (f"(SELECT DISTINCT {valid_date('sale_date')} AS d FROM pet_sales) AS x WHERE d IS NOT NULL")
    date_id = "CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS date_id"
    if snowflake:
        return (f"{name} AS (SELECT {date_id}, d AS sale_date, CAST(dayofweek(d) AS INTEGER) AS day_of_week, "
                f"dayname(d) AS day_name, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, "
                f"CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year, "
                f"dayofweek(d) IN (0, 6) AS is_weekend FROM {src})")
    return (f"{name} AS (SELECT d AS sale_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, "
            f"CAST(quarter(d) AS INTEGER) AS quarter, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, "
            f"dayofweek(d) IN (0, 6) AS is_weekend, {date_id} FROM {src})")


def _fact(snowflake: bool, suffix: str) -> str:
    name = "fact_sales" + suffix
    sale_id = ("CAST(row_number() OVER (ORDER BY dd.sale_date, s.id NULLS FIRST, s._seq) AS BIGINT) AS sale_id, "
               if snowflake else "")
    return (f"{name} AS (SELECT {sale_id}dd.sale_date, dd.date_id, c.customer_id, se.seller_id, p.product_id, "
            f"st.store_id, s.sale_quantity, s.sale_total_price FROM pet_sales s "
            f"JOIN dim_customer{suffix} c ON s.customer_email = c.customer_email "
            f"JOIN dim_seller{suffix} se ON s.seller_email = se.seller_email "
            f"JOIN dim_product{suffix} p ON s.product_name = p.product_name "
            f"JOIN dim_store{suffix} st ON s.store_name = st.store_name "
            f"JOIN dim_date{suffix} dd ON {valid_date('s.sale_date')} = dd.sale_date)")


def _warehouse(snowflake: bool) -> str:
    sfx = "" if snowflake else "_frame"
    parts = [_dimension(spec, snowflake, spec.table + sfx) for spec in (SUPPLIER, CUSTOMER, SELLER, STORE)]
    parts.append(_product(snowflake, "dim_product" + sfx, "dim_supplier" + sfx))
    parts.append(_dates(snowflake, "dim_date" + sfx))
    parts.append(_fact(snowflake, sfx))
    return ",\n".join(parts)


SNOWFLAKE_CTES = _warehouse(True)
STAR_CTES = _warehouse(False)


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes}\n{select}"


def _table(ctes: str, name: str) -> str:
    return _with(ctes, f"SELECT * FROM {name}")


DIM_SUPPLIER_SQL = _table(SNOWFLAKE_CTES, "dim_supplier")
DIM_CUSTOMER_SQL = _table(SNOWFLAKE_CTES, "dim_customer")
DIM_SELLER_SQL = _table(SNOWFLAKE_CTES, "dim_seller")
DIM_STORE_SQL = _table(SNOWFLAKE_CTES, "dim_store")
DIM_PRODUCT_SQL = _table(SNOWFLAKE_CTES, "dim_product")
DIM_DATE_SQL = _table(SNOWFLAKE_CTES, "dim_date")
FACT_SALES_SQL = _table(SNOWFLAKE_CTES, "fact_sales")
DIM_SUPPLIER_FRAME_SQL = _table(STAR_CTES, "dim_supplier_frame")
DIM_CUSTOMER_FRAME_SQL = _table(STAR_CTES, "dim_customer_frame")
DIM_SELLER_FRAME_SQL = _table(STAR_CTES, "dim_seller_frame")
DIM_STORE_FRAME_SQL = _table(STAR_CTES, "dim_store_frame")
DIM_PRODUCT_FRAME_SQL = _table(STAR_CTES, "dim_product_frame")
DIM_DATE_FRAME_SQL = _table(STAR_CTES, "dim_date_frame")
FACT_SALES_FRAME_SQL = _table(STAR_CTES, "fact_sales_frame")

# Analytic queries over the snowflake.
TOP_CUSTOMERS_SQL = _with(SNOWFLAKE_CTES, """
SELECT c.customer_first_name || ' ' || c.customer_last_name AS customer_name, c.customer_country,
       t.purchase_count, t.total_spent
FROM (SELECT customer_id, count(*) AS purchase_count,
             CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_spent
      FROM fact_sales GROUP BY customer_id
      ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 10) t
JOIN dim_customer c USING (customer_id)""")

TOP_PRODUCTS_SQL = _with(SNOWFLAKE_CTES, """
SELECT p.product_name, p.product_category, t.sale_count, t.total_quantity, t.total_revenue
FROM (SELECT product_id, count(*) AS sale_count, CAST(sum(sale_quantity) AS BIGINT) AS total_quantity,
             CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_revenue
      FROM fact_sales GROUP BY product_id
      ORDER BY total_revenue DESC NULLS LAST, product_id LIMIT 10) t
JOIN dim_product p USING (product_id)""")

SALES_BY_STORE_COUNTRY_SQL = _with(SNOWFLAKE_CTES, """
SELECT s.store_country, count(*) AS sale_count, CAST(sum(f.sale_total_price) AS DECIMAL(20,2)) AS total_revenue
FROM fact_sales f JOIN dim_store s USING (store_id)
GROUP BY s.store_country
ORDER BY total_revenue DESC NULLS LAST, store_country ASC NULLS LAST LIMIT 20""")

SALES_BY_MONTH_SQL = _with(SNOWFLAKE_CTES, """
SELECT d.year, d.month, d.month_name, count(*) AS sale_count,
       CAST(sum(f.sale_total_price) AS DECIMAL(20,2)) AS total_revenue
FROM fact_sales f JOIN dim_date d USING (date_id)
GROUP BY d.year, d.month, d.month_name ORDER BY d.year, d.month""")

# Marts over the star schema, as CTEs so that the reports can build on them.
_MEAN_PRICE = mean_half_up("sum(f.sale_total_price)", "count(f.sale_total_price)")

PRODUCT_MART_CTE = f"""product_sales_mart AS (
SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS BIGINT) AS rank FROM (
  SELECT f.product_id, p.product_name, p.product_category,
         CAST(sum(f.sale_total_price) AS DECIMAL(20,2)) AS total_revenue,
         CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity, count(*) AS sale_count,
         CAST(p.product_rating AS DECIMAL(7,5)) AS avg_rating,
         CAST(p.product_reviews AS BIGINT) * count(*) AS total_reviews
  FROM fact_sales_frame f JOIN dim_product_frame p USING (product_id)
  GROUP BY f.product_id, p.product_name, p.product_category, p.product_rating, p.product_reviews) AS m)"""

CUSTOMER_MART_CTE = f"""customer_sales_mart AS (
SELECT *, CAST(rank() OVER (ORDER BY total_spent DESC NULLS LAST) AS BIGINT) AS rank FROM (
  SELECT f.customer_id, c.customer_first_name, c.customer_last_name, c.customer_country,
         CAST(sum(f.sale_total_price) AS DECIMAL(20,2)) AS total_spent, count(*) AS purchase_count,
         {_MEAN_PRICE} AS avg_check,
         c.customer_first_name || ' ' || c.customer_last_name AS customer_name
  FROM fact_sales_frame f JOIN dim_customer_frame c USING (customer_id)
  GROUP BY f.customer_id, c.customer_first_name, c.customer_last_name, c.customer_country) AS m)"""

TIME_MART_CTE = f"""time_sales_mart AS (
SELECT year, month, total_revenue, sale_count, avg_order_size,
       lag(total_revenue) OVER (ORDER BY year, month) AS prev_month_revenue,
       CAST(total_revenue - lag(total_revenue) OVER (ORDER BY year, month) AS DECIMAL(21,2)) AS revenue_change
FROM (
  SELECT d.year, d.month, CAST(sum(f.sale_total_price) AS DECIMAL(20,2)) AS total_revenue,
         count(*) AS sale_count, {_MEAN_PRICE} AS avg_order_size
  FROM fact_sales_frame f JOIN dim_date_frame d USING (date_id)
  GROUP BY d.year, d.month) AS m)"""

STORE_MART_CTE = f"""store_sales_mart AS (
SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS BIGINT) AS rank FROM (
  SELECT f.store_id, s.store_name, s.store_city, s.store_country,
         CAST(sum(f.sale_total_price) AS DECIMAL(20,2)) AS total_revenue, count(*) AS sale_count,
         {_MEAN_PRICE} AS avg_check
  FROM fact_sales_frame f JOIN dim_store_frame s USING (store_id)
  GROUP BY f.store_id, s.store_name, s.store_city, s.store_country) AS m)"""

SUPPLIER_MART_CTE = f"""supplier_sales_mart AS (
SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS BIGINT) AS rank FROM (
  SELECT p.supplier_id, s.supplier_name, s.supplier_country,
         CAST(sum(f.sale_total_price) AS DECIMAL(20,2)) AS total_revenue,
         {mean_half_up("sum(p.product_price)", "count(p.product_price)")} AS avg_product_price,
         count(*) AS sale_count
  FROM fact_sales_frame f JOIN dim_product_frame p USING (product_id)
  LEFT JOIN dim_supplier_frame s ON p.supplier_id = s.supplier_id
  GROUP BY p.supplier_id, s.supplier_name, s.supplier_country) AS m)"""

QUALITY_MART_CTE = """product_quality_mart AS (
SELECT *, CAST(rank() OVER (ORDER BY product_rating DESC NULLS LAST) AS BIGINT) AS rating_rank,
       CAST(rank() OVER (ORDER BY total_reviews DESC NULLS LAST) AS BIGINT) AS reviews_rank FROM (
  SELECT f.product_id, p.product_name, p.product_rating,
         CAST(p.product_reviews AS BIGINT) * count(*) AS total_reviews,
         CAST(sum(f.sale_total_price) AS DECIMAL(20,2)) AS total_revenue, count(*) AS sale_count
  FROM fact_sales_frame f JOIN dim_product_frame p USING (product_id)
  GROUP BY f.product_id, p.product_name, p.product_rating, p.product_reviews) AS m)"""


def _star(cte: str, select: str) -> str:
    return _with(f"{STAR_CTES},\n{cte}", select)


MART_PRODUCT_SALES_SQL = _star(PRODUCT_MART_CTE, "SELECT * FROM product_sales_mart")
MART_CUSTOMER_SALES_SQL = _star(CUSTOMER_MART_CTE, "SELECT * FROM customer_sales_mart")
MART_TIME_SALES_SQL = _star(TIME_MART_CTE, "SELECT * FROM time_sales_mart")
MART_STORE_SALES_SQL = _star(STORE_MART_CTE, "SELECT * FROM store_sales_mart")
MART_SUPPLIER_SALES_SQL = _star(SUPPLIER_MART_CTE, "SELECT * FROM supplier_sales_mart")
MART_PRODUCT_QUALITY_SQL = _star(QUALITY_MART_CTE, "SELECT * FROM product_quality_mart")

MART_SELLER_SALES_SQL = _with(STAR_CTES, f"""
SELECT *, rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS rank FROM (
  SELECT f.seller_id, s.seller_email, s.seller_first_name, s.seller_last_name, s.seller_country,
         CAST(sum(f.sale_total_price) AS DECIMAL(20,2)) AS total_revenue, count(*) AS sale_count, {_MEAN_PRICE} AS avg_check
  FROM fact_sales_frame f JOIN dim_seller_frame s USING (seller_id) GROUP BY ALL) AS m""")

CUSTOMER_SEGMENTS_SQL = _with(STAR_CTES, """
SELECT *,
       CAST(1 + (5 * (rank() OVER (ORDER BY last_sale_date) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY purchase_count) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY total_spent NULLS FIRST) - 1)) // count(*) OVER () AS INTEGER) AS spend_score
FROM (SELECT customer_id, max(sale_date) AS last_sale_date, count(*) AS purchase_count,
             CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_spent
      FROM fact_sales_frame GROUP BY customer_id)""")

REPORT_CATEGORY_REVENUE_SQL = _star(PRODUCT_MART_CTE, """
SELECT product_category, CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(sale_count) AS BIGINT) AS sale_count, count(*) AS product_count
FROM product_sales_mart GROUP BY product_category""")

REPORT_CUSTOMERS_BY_COUNTRY_SQL = _star(CUSTOMER_MART_CTE, """
SELECT customer_country, count(*) AS customer_count, CAST(sum(total_spent) AS DECIMAL(20,2)) AS total_spent
FROM customer_sales_mart GROUP BY customer_country""")

REPORT_SALES_TREND_SQL = _with(STAR_CTES, f"""
SELECT 'month' AS level, d.year, d.month, CAST(sum(f.sale_total_price) AS DECIMAL(20,2)) AS total_revenue,
       count(*) AS sale_count, {_MEAN_PRICE} AS avg_order_size
FROM fact_sales_frame f JOIN dim_date_frame d USING (date_id) GROUP BY d.year, d.month
UNION ALL
SELECT 'year' AS level, d.year, CAST(NULL AS INTEGER) AS month,
       CAST(sum(f.sale_total_price) AS DECIMAL(20,2)) AS total_revenue,
       count(*) AS sale_count, {_MEAN_PRICE} AS avg_order_size
FROM fact_sales_frame f JOIN dim_date_frame d USING (date_id) GROUP BY d.year""")

REPORT_PERIOD_COMPARISON_SQL = _star(TIME_MART_CTE, """
SELECT c.year, c.month, c.total_revenue, p.total_revenue AS prior_revenue,
       CAST(c.total_revenue - p.total_revenue AS DECIMAL(21,2)) AS revenue_change,
       CASE WHEN p.total_revenue <> 0 THEN CAST(c.total_revenue - p.total_revenue AS DOUBLE)
            / CAST(p.total_revenue AS DOUBLE) * 100.0 END AS change_pct
FROM time_sales_mart c LEFT JOIN time_sales_mart p
  ON c.year * 12 + c.month = p.year * 12 + p.month + 12""")

REPORT_TOP_STORES_SQL = _star(STORE_MART_CTE, "SELECT * FROM store_sales_mart WHERE rank <= 5")

REPORT_SALES_BY_GEOGRAPHY_SQL = _star(STORE_MART_CTE, """
SELECT 'city' AS level, store_country, store_city, CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(sale_count) AS BIGINT) AS sale_count, count(*) AS store_count
FROM store_sales_mart GROUP BY store_country, store_city
UNION ALL
SELECT 'country' AS level, store_country, CAST(NULL AS VARCHAR) AS store_city,
       CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(sale_count) AS BIGINT) AS sale_count, count(*) AS store_count
FROM store_sales_mart GROUP BY store_country""")

REPORT_TOP_SUPPLIERS_SQL = _star(SUPPLIER_MART_CTE, """
SELECT * FROM supplier_sales_mart WHERE supplier_id IS NOT NULL
ORDER BY total_revenue DESC NULLS LAST, supplier_id LIMIT 5""")

REPORT_SALES_BY_SUPPLIER_COUNTRY_SQL = _star(SUPPLIER_MART_CTE, """
SELECT supplier_country, CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(sale_count) AS BIGINT) AS sale_count, count(supplier_id) AS supplier_count
FROM supplier_sales_mart GROUP BY supplier_country""")

REPORT_RATING_EXTREMES_SQL = _star(QUALITY_MART_CTE, """
SELECT 'highest' AS extreme, product_id, product_name, product_rating, sale_count FROM product_quality_mart
WHERE product_rating = (SELECT max(product_rating) FROM product_quality_mart)
UNION ALL
SELECT 'lowest' AS extreme, product_id, product_name, product_rating, sale_count FROM product_quality_mart
WHERE product_rating = (SELECT min(product_rating) FROM product_quality_mart)""")

REPORT_MOST_REVIEWED_SQL = _star(QUALITY_MART_CTE, """
SELECT q.product_id, q.product_name, p.product_reviews, q.sale_count
FROM product_quality_mart q JOIN dim_product_frame p USING (product_id)
ORDER BY p.product_reviews DESC NULLS LAST, q.product_id LIMIT 10""")

# Checks over the snowflake and its source.
_ENTITIES = (("customer", "dim_customer", "customer_email", "customer_id"),
             ("seller", "dim_seller", "seller_email", "seller_id"),
             ("product", "dim_product", "product_name", "product_id"),
             ("store", "dim_store", "store_name", "store_id"))

CHECK_ROW_COUNTS_SQL = _with(SNOWFLAKE_CTES, "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("pet_sales", "dim_supplier", "dim_customer", "dim_seller", "dim_store", "dim_product",
              "dim_date", "fact_sales")))

CHECK_ORPHANS_SQL = _with(SNOWFLAKE_CTES, "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, count(*) AS issue_count FROM fact_sales f "
    f"WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{id_col} = f.{id_col})"
    for name, dim, _, id_col in _ENTITIES))

CHECK_MISSING_SUPPLIER_SQL = _with(SNOWFLAKE_CTES, """
SELECT 'product_without_supplier' AS check_name, count(*) FILTER (WHERE supplier_id IS NULL) AS issue_count
FROM dim_product""")

_KEYED_SOURCE = ("keyed AS (SELECT customer_email, seller_email, product_name, store_name FROM pet_sales "
                 "WHERE customer_email IS NOT NULL AND seller_email IS NOT NULL AND product_name IS NOT NULL "
                 "AND store_name IS NOT NULL)")

CHECK_CARDINALITY_SQL = _with(f"{SNOWFLAKE_CTES},\n{_KEYED_SOURCE}", "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, source_count, dimension_count, "
    f"CASE WHEN source_count = dimension_count THEN 'OK' ELSE 'MISMATCH' END AS status "
    f"FROM (SELECT (SELECT count(DISTINCT {key}) FROM keyed) AS source_count, "
    f"(SELECT count(*) FROM {dim}) AS dimension_count) AS c"
    for name, dim, key, _ in _ENTITIES))

CHECK_REVENUE_SQL = _with(SNOWFLAKE_CTES, """
SELECT 'source' AS check_name, CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_amount FROM pet_sales
UNION ALL
SELECT 'fact' AS check_name, CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_amount FROM fact_sales""")

CHECK_SALE_COUNT_SQL = _with(SNOWFLAKE_CTES, """
SELECT 'source' AS check_name, count(sale_date) AS sale_count FROM pet_sales
UNION ALL
SELECT 'fact' AS check_name, count(*) AS sale_count FROM fact_sales""")

_MONEY_TEXT = ("CASE WHEN sum(sale_total_price) IS NOT NULL THEN "
               "format('{:,.2f}', CAST(sum(sale_total_price) AS DECIMAL(20,2))) END")

SUMMARY_METRICS_SQL = _with(SNOWFLAKE_CTES, "\nUNION ALL\n".join(
    [f"SELECT '{m}' AS metric, CAST(count(*) AS VARCHAR) AS value FROM {t}"
     for m, t in (("raw_rows", "pet_sales"), ("fact_rows", "fact_sales"), ("customers", "dim_customer"),
                  ("products", "dim_product"), ("stores", "dim_store"))]
    + [f"SELECT 'total_revenue' AS metric, {_MONEY_TEXT} AS value FROM fact_sales"]))

_IDS = (("dim_supplier", "supplier_id"), ("dim_customer", "customer_id"), ("dim_seller", "seller_id"),
        ("dim_store", "store_id"), ("dim_product", "product_id"), ("dim_date", "date_id"),
        ("fact_sales", "sale_id"))
_NATURAL = (("dim_supplier", "supplier_name"), ("dim_customer", "customer_email"),
            ("dim_seller", "seller_email"), ("dim_store", "store_name"), ("dim_product", "product_name"),
            ("dim_date", "sale_date"))
_REFS = (("fact_sales", "customer_id", "dim_customer"), ("fact_sales", "seller_id", "dim_seller"),
         ("fact_sales", "product_id", "dim_product"), ("fact_sales", "store_id", "dim_store"),
         ("fact_sales", "date_id", "dim_date"), ("dim_product", "supplier_id", "dim_supplier"))
_ID_OF = dict(_IDS)


def _dups(rule: str, table: str, col: str) -> str:
    return (f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE n > 1) AS issue_count "
            f"FROM (SELECT {col}, count(*) AS n FROM {table} GROUP BY {col}) AS g")


CHECK_KEYS_SQL = _with(SNOWFLAKE_CTES, "\nUNION ALL\n".join(
    [_dups(f"{t}.id_duplicates", t, c) for t, c in _IDS]
    + [_dups(f"{t}.natural_key_duplicates", t, c) for t, c in _NATURAL]
    + [f"SELECT '{child}.{col}_dangling' AS rule, count(*) AS issue_count FROM {child} c "
       f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{_ID_OF[parent]} = c.{col})"
       for child, col, parent in _REFS]))

_TEXT_COLUMNS = {
    "dim_supplier": SUPPLIER.attributes,
    "dim_customer": tuple(c for c in CUSTOMER.attributes if c != "customer_age"),
    "dim_seller": SELLER.attributes,
    "dim_store": STORE.attributes,
    "dim_product": ("product_name", "product_category", "pet_category", "product_color", "product_size",
                    "product_brand", "product_material", "product_release_date", "product_expiry_date"),
}
_FACT_NOT_NULL = ("sale_date", "customer_id", "seller_id", "product_id", "store_id", "sale_quantity",
                  "sale_total_price")


def _rule(table: str, col: str, rule: str, cond: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{rule}' AS rule, "
            f"count(*) FILTER (WHERE {cond}) AS issue_count FROM {table}")


CHECK_COLUMNS_SQL = _with(SNOWFLAKE_CTES, "\nUNION ALL\n".join(
    [_rule("fact_sales", c, "not_null", f"{c} IS NULL") for c in _FACT_NOT_NULL]
    + [_rule("dim_date", "sale_date", "not_null", "sale_date IS NULL"),
       _rule("dim_date", "day_name", "max_length 20", "length(day_name) > 20"),
       _rule("dim_date", "month_name", "max_length 20", "length(month_name) > 20")]
    + [_rule(t, c, "max_length 255", f"length({c}) > 255") for t, cols in _TEXT_COLUMNS.items() for c in cols]))


def _body(sql: str) -> str:
    """The statement after the shared snowflake CTEs (and the keyed-source CTE, if any)."""
    head = f"WITH {SNOWFLAKE_CTES}\n"
    if sql.startswith(head):
        return sql[len(head):]
    head_keyed = f"WITH {SNOWFLAKE_CTES},\n{_KEYED_SOURCE}\n"
    return sql[len(head_keyed):]


WAREHOUSE_VERIFY_SQL = _with(f"{SNOWFLAKE_CTES},\n{_KEYED_SOURCE}", "\nUNION ALL\n".join([
    f"SELECT 'check_row_counts' AS check_group, table_name AS item, CAST(row_count AS VARCHAR) AS value "
    f"FROM ({_body(CHECK_ROW_COUNTS_SQL)}) AS r",
    f"SELECT 'check_orphans', check_name, CAST(issue_count AS VARCHAR) FROM ({_body(CHECK_ORPHANS_SQL)}) AS r",
    f"SELECT 'check_missing_supplier', check_name, CAST(issue_count AS VARCHAR) "
    f"FROM ({_body(CHECK_MISSING_SUPPLIER_SQL)}) AS r",
    f"SELECT 'check_cardinality', check_name, CAST(source_count AS VARCHAR) || '/' || "
    f"CAST(dimension_count AS VARCHAR) || ' ' || status FROM ({_body(CHECK_CARDINALITY_SQL)}) AS r",
    f"SELECT 'check_revenue', check_name, CAST(total_amount AS VARCHAR) FROM ({_body(CHECK_REVENUE_SQL)}) AS r",
    f"SELECT 'check_sale_count', check_name, CAST(sale_count AS VARCHAR) FROM ({_body(CHECK_SALE_COUNT_SQL)}) AS r",
    f"SELECT 'summary_metrics', metric, value FROM ({_body(SUMMARY_METRICS_SQL)}) AS r",
]))

# Survivors, numbering and ranking over the raw table.
DEDUP_ORDERED_SQL = """
SELECT customer_email, customer_first_name, _seq FROM (
  SELECT customer_email, customer_first_name, _seq, row_number() OVER (
    PARTITION BY customer_email ORDER BY customer_first_name ASC NULLS LAST, _seq) AS rn
  FROM pet_sales) AS r WHERE rn = 1"""

DEDUP_FIRST_SQL = """
SELECT product_name, _seq, sale_product_id, product_price FROM (
  SELECT product_name, _seq, sale_product_id, product_price,
         row_number() OVER (PARTITION BY product_name ORDER BY _seq) AS rn
  FROM pet_sales) AS r WHERE rn = 1"""

SURROGATE_KEYS_SQL = """
SELECT customer_email, CAST(row_number() OVER (ORDER BY customer_email NULLS FIRST) AS BIGINT) AS customer_id
FROM (SELECT DISTINCT customer_email FROM pet_sales) AS d"""

GLOBAL_RANK_SQL = """
SELECT sale_customer_id, total, CAST(rank() OVER (ORDER BY total DESC NULLS LAST) AS BIGINT) AS rank
FROM (SELECT sale_customer_id, CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total
      FROM pet_sales GROUP BY sale_customer_id) AS g"""

# Decoding the sales topic.
def _decoded_messages() -> str:
    fields = ",\n  ".join(f"CASE WHEN ok THEN json_extract_string(msg_value, '$.{n}') END AS {n}" for n in SALE_NAMES)
    return (f"WITH m AS (SELECT msg_seq, msg_key, msg_value, CASE WHEN json_valid(msg_value) "
            f"THEN json_type(msg_value) = 'OBJECT' ELSE false END AS ok FROM sale_messages)\n"
            f"SELECT msg_seq, msg_key,\n  {fields}\nFROM m WHERE ok")


JSON_DECODE_SQL = _decoded_messages()


def _int_text(x: str) -> str:
    return f"(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"


def _decimal_text(x: str) -> str:
    return (f"(regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"AND TRY_CAST({x} AS DECIMAL(10,2)) IS NOT NULL)")


_INTS = ("sale_customer_id", "sale_seller_id", "sale_product_id", "sale_quantity")
_MONEY = ("product_price", "sale_total_price")

TYPED_DECODE_SQL = (
    f"WITH d AS ({JSON_DECODE_SQL})\nSELECT msg_seq, "
    + ", ".join(f"CASE WHEN {_int_text(c)} THEN CAST({c} AS INTEGER) END AS {c}" for c in _INTS) + ", "
    + ", ".join(f"CASE WHEN {_decimal_text(c)} THEN CAST({c} AS DECIMAL(10,2)) END AS {c}" for c in _MONEY) + ", "
    + f"{valid_date('sale_date')} AS sale_date, "
    + " AND ".join([f"({c} IS NULL OR coalesce({_int_text(c)}, false))" for c in _INTS]
                   + [f"({c} IS NULL OR coalesce({_decimal_text(c)}, false))" for c in _MONEY]
                   + [f"(sale_date IS NULL OR {valid_date('sale_date')} IS NOT NULL)"])
    + " AS is_valid FROM d")

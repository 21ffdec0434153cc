"""The incremental warehouse against a full build, with the files split into runs in different ways."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from starforge.plans.increment import IncrementalWarehouse, load_in_runs
from starforge.plans.warehouse import TABLE_NAMES, build_snowflake
from starforge.schemas import SALE_NAMES
from starforge.sources import csv_folder
from tests.test_csv_folder import _record, _write

IDS = ("customer_id", "seller_id", "product_id", "store_id", "supplier_id", "date_id", "sale_id")
KEYS = {"dim_customer": ("customer_id", "customer_email"), "dim_seller": ("seller_id", "seller_email"), "dim_store": ("store_id", "store_name"),
        "dim_product": ("product_id", "product_name"), "dim_supplier": ("supplier_id", "supplier_name"), "dim_date": ("date_id", "sale_date")}


@pytest.fixture(scope="module")
def folder():
    """Made-up files whose keys come back in later files with attributes that are preferred or not."""
    folder = tempfile.mkdtemp(prefix="drop-")
    for n in range(3):
        rows = [_record(i, customer_email=f"c{(i * 7 + n) % 9}@x", customer_first_name=f"F{(9 - n) * 3 + i}", seller_email=f"s{i % 2 + n}@x", store_name=f"S{i % 3}",
                        store_city=f"C{(5 - n) if i % 2 else 9}", product_name=f"P{(i + n) % 5}", product_price=f"{9 - n}.50", supplier_name=f"U{(i * n) % 4}",
                        sale_date=f"{n + 1}/{i + 1}/2021" if i else "2/30/2021") for i in range(8)]
        _write(folder, f"MOCK_DATA ({n}).csv", SALE_NAMES, [*rows, _record(50)[:-1], _record(51, product_price="abc"), _record(52, customer_email="")])
    _write(folder, "MOCK_DATA.csv", SALE_NAMES, [])
    return folder


def _content(tables):
    """Each table's rows without ids; a fact row and a product hold the keys that their ids stand for."""
    named = {spec: tables[spec].select(*pair) for spec, pair in KEYS.items()}
    out = {}
    for name, df in tables.items():
        for table, (id_col, _) in KEYS.items():
            if table != name and id_col in df.columns:
                df = df.join(named[table].select(id_col, F.col(KEYS[table][1]).alias(f"of_{id_col}")), id_col, "left")
        out[name] = sorted(map(repr, df.drop(*IDS).select(*sorted(df.drop(*IDS).columns)).collect()))
    return out


def test_runs_give_the_tables_of_a_full_build(spark, folder):
    rows, rejected = csv_folder.load_typed(spark, folder)
    full = build_snowflake(rows.checkpoint(), arrival=("source_file", "source_line")).tables()
    log = load_in_runs(spark, folder, tempfile.mkdtemp(prefix="once-")).orderBy("file_order").collect()
    assert [(r.file_name, r.file_order) for r in log] == [(r.file_name, r.file_order) for r in csv_folder.discover(spark, folder).orderBy("file_order").collect()]
    assert log[-1][2:] == (0,) * 8

    grown = IncrementalWarehouse(spark, tempfile.mkdtemp(prefix="runs-"))
    assert grown.load_new_files(folder, 1) == 1
    before = {t: dict(df.select(KEYS[t][1], KEYS[t][0]).collect()) for t, df in grown.warehouse().tables().items() if t in KEYS}
    # A run that fails before its log is written leaves tables that the next run replaces.
    grown.spark.range(3).write.parquet(f"{grown.root}/fact_sales/run=2")
    assert grown.load_new_files(folder) == 3 and grown.load_new_files(folder) == 0
    assert grown.log().orderBy("file_order").collect() == log
    tables = grown.warehouse().tables()
    for t, ids in before.items():
        after = dict(tables[t].select(KEYS[t][1], KEYS[t][0]).collect())
        assert {k: after[k] for k in ids} == ids and len(set(after.values())) == len(after)
    assert _content(tables) == _content(full)
    totals = dict(zip(("dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier", "dim_date", "fact_sales"), map(sum, zip(*(r[2:9] for r in log)))))
    assert totals == {t: full[t].count() for t in TABLE_NAMES}
    assert sum(r.rejected for r in log) == rejected.count() == grown.quarantine().count()
    assert tables["fact_sales"].agg(F.countDistinct("sale_id")).first()[0] == totals["fact_sales"]

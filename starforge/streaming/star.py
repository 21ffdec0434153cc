"""Keeping a star schema current from the sales topic with Structured Streaming.

One streaming query reads the topic from its first message, without a watermark (a late sale
is applied like any other), and hands each micro-batch to one ``foreachBatch`` function that
decodes the batch once and writes every table:

- four dimensions keyed by source id (customer, product, seller) or by store name and city.
  A dimension row changes only when a *new distinct tuple* appears for its key: attributes
  A, B, A keep B, and a redelivered message changes nothing. The seen tuples are state,
  stored as a table with each tuple's first ``msg_seq``; a batch aggregates its tuples to
  their first appearance, anti-joins them null-safely against the tuples of earlier batches,
  stores the new ones and upserts, per key, the newest of them;
- the fact, appended once per message: ``sale_id`` continues from the rows of earlier
  batches in ``msg_seq`` order;
- a latest-message-wins customer table (plain keyed upsert), for comparison;
- a quarantine of messages that could not be applied, per target table, so one bad message
  never stops the stream.

Every write of batch N goes to its own ``batch_id=N`` folder in overwrite mode, and reads of
earlier state select ``batch_id < N``. A batch replayed after a failure therefore rewrites
exactly what it wrote before, and together with the query checkpoint the tables come out the
same whatever the batch boundaries and however often the job is stopped and restarted. The
tables are read back as the newest row per key over all batch folders.
"""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.functions.dates import parse_sale_date
from starforge.functions.numbers import decimal_from_text, int_from_text, is_decimal_text, is_int_text
from starforge.operators.evaluation import with_column_once
from starforge.operators.ordering import number_rows
from starforge.schemas import MESSAGE_SCHEMA
from starforge.sources.messages import decode_payloads, decoded_fields


@dataclass(frozen=True)
class StreamDimension:
    """A streaming dimension: which messages apply, how they convert, and the tuple kept."""

    table: str
    present: Column          # the message carries this entity (others are ignored)
    converts: Column         # the carried values convert (others are quarantined)
    reason: str
    key: tuple[str, ...]
    values: tuple[tuple[str, Column], ...]   # (output name, value) for key and attributes

    @property
    def columns(self) -> list[str]:
        return [n for n, _ in self.values]


def _given(name: str) -> Column:
    return F.col(name).isNotNull() & (F.col(name) != "")


def _person(table: str, id_text: str, id_col: str, prefix: str) -> StreamDimension:
    return StreamDimension(
        table, _given(id_text), is_int_text(id_text), f"{id_text} is not an integer", (id_col,),
        ((id_col, int_from_text(id_text)),
         (f"{prefix}_first_name", F.col(f"{prefix}_first_name")),
         (f"{prefix}_last_name", F.col(f"{prefix}_last_name")),
         (f"{prefix}_email", F.col(f"{prefix}_email")),
         (f"{prefix}_country", F.col(f"{prefix}_country"))))


def _customer() -> StreamDimension:
    return _person("dim_customer", "sale_customer_id", "customer_id", "customer")


def _seller() -> StreamDimension:
    return _person("dim_seller", "sale_seller_id", "seller_id", "seller")


def _product() -> StreamDimension:
    price_ok = F.col("product_price").isNull() | F.coalesce(is_decimal_text("product_price"), F.lit(False))
    return StreamDimension(
        "dim_product", _given("sale_product_id"), is_int_text("sale_product_id") & price_ok,
        "sale_product_id is not an integer or product_price is not a number", ("product_id",),
        (("product_id", int_from_text("sale_product_id")), ("product_name", F.col("product_name")),
         ("product_category", F.col("product_category")), ("product_price", decimal_from_text("product_price"))))


def _store() -> StreamDimension:
    return StreamDimension(
        "dim_store", _given("store_name"), F.col("store_city").isNotNull(), "store_city is missing",
        ("store_name", "city"),
        (("store_name", F.col("store_name")), ("city", F.col("store_city")), ("country", F.col("store_country"))))


# The dimensions by table name; specs hold Column expressions, so they are built on use.
CUSTOMER, PRODUCT, SELLER, STORE = "dim_customer", "dim_product", "dim_seller", "dim_store"
_SPECS = {CUSTOMER: _customer, PRODUCT: _product, SELLER: _seller, STORE: _store}
DIMENSIONS = (CUSTOMER, PRODUCT, SELLER, STORE)


def spec(table: str) -> StreamDimension:
    return _SPECS[table]()


_FACT_IDS = ("sale_customer_id", "sale_seller_id", "sale_product_id")

# The payload's fields that any of the tables reads.
TABLE_FIELDS = (*_FACT_IDS, *(f"{who}_{part}" for who in ("customer", "seller") for part in ("first_name", "last_name", "email", "country")),
                "product_name", "product_category", "product_price", "store_name", "store_city", "store_country",
                "sale_date", "sale_quantity", "sale_total_price")


def _all(conds: list[Column]) -> Column:
    return functools.reduce(lambda a, b: a & b, conds)


def fact_present() -> Column:
    return _all([F.col(c).isNotNull() for c in (*_FACT_IDS, "sale_date")])


def fact_converts() -> Column:
    return (_all([is_int_text(c) for c in _FACT_IDS]) & parse_sale_date("sale_date").isNotNull()
            & (F.col("sale_quantity").isNull() | F.coalesce(is_int_text("sale_quantity"), F.lit(False)))
            & (F.col("sale_total_price").isNull() | F.coalesce(is_decimal_text("sale_total_price"), F.lit(False))))


def fact_values() -> list[Column]:
    return [int_from_text("sale_customer_id").alias("customer_id"),
            int_from_text("sale_seller_id").alias("seller_id"),
            int_from_text("sale_product_id").alias("product_id"),
            F.col("store_name").alias("store_name"), F.col("store_city").alias("city"),
            int_from_text("sale_quantity").alias("quantity"),
            decimal_from_text("sale_total_price").alias("total_amount"),
            parse_sale_date("sale_date").alias("sale_date")]


FACT_COLUMNS = ["sale_id", "customer_id", "seller_id", "product_id", "store_name", "city", "quantity",
                "total_amount", "sale_date"]


def _rejection(fails: Column, target: str, reason: Column | str) -> Column:
    return F.when(fails, F.struct(F.lit(target).alias("target"), F.lit(reason).alias("reason")))


def rejections(staged: DataFrame) -> DataFrame:
    """(msg_seq, target, reason, raw_value): each message that could not be applied, once per target table.

    All tables judge a message in one pass, so a task reads its share of the text once, however many tables there are.
    """
    decoded = F.col("decoded")
    found = [_rejection(~decoded, "all", F.when(F.col("msg_value").isNull(), "null payload").otherwise("not a JSON object")),
             *(_rejection(decoded & dim.present & ~dim.converts, dim.table, dim.reason) for dim in map(spec, DIMENSIONS)),
             _rejection(decoded & fact_present() & ~fact_converts(), "fact_sales", "ids, sale date, quantity or amount do not convert")]
    fields = staged.select("msg_seq", "msg_value", "decoded", "payload.*")
    judged = with_column_once(fields, "found", F.array_compact(F.array(*found)))
    return judged.select("msg_seq", F.inline("found"), F.col("msg_value").alias("raw_value"))


TASK_BYTES = 8 << 20  # message text that one task decodes


def spread(batch: DataFrame) -> DataFrame:
    """The messages of ``batch``, dealt over enough tasks for their text.

    Files of messages compress well, so a task that reads as many bytes as Spark gives it can unpack gigabytes.
    """
    size = batch.agg(F.sum(F.octet_length("msg_value"))).first()[0] or 0
    return batch.repartition(-(-size // TASK_BYTES), "msg_seq") if size > TASK_BYTES else batch


class BatchTables:
    """Tables under ``root`` of which every micro-batch writes its own folder, so that a repeated batch replaces what it wrote."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _exists(self, table: str) -> bool:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(table))
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(p)

    def _earlier(self, table: str, batch_id: int) -> DataFrame | None:
        if not self._exists(table):
            return None
        return self.spark.read.parquet(self.path(table)).filter(F.col("batch_id") < batch_id).drop("batch_id")

    def _write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(table)}/batch_id={batch_id}")

    def _written(self, table: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(table)}/batch_id={batch_id}")


class StreamStar(BatchTables):
    """The tables of one streaming star schema under ``root``."""

    # -- one micro-batch ---------------------------------------------------------------------

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        staged = decode_payloads(batch, carry=("msg_seq",))
        # All tables read the stored batch, so it holds only the fields that they use.
        staged = staged.withColumn("payload", F.struct(*(f"payload.{name}" for name in TABLE_FIELDS))).persist()
        try:
            decoded = decoded_fields(staged, ("msg_seq",), TABLE_FIELDS)
            # The quarantine looks at every message, so writing it first decodes the batch once for all
            # tables; jobs that start together would each decode it on the executors they run on.
            self._write(rejections(staged), "quarantine", batch_id)
            # The other tables are independent, so their jobs are submitted together and share the
            # executors; a micro-batch then costs its slowest table, not their sum.
            steps = [functools.partial(self._apply_dimension, decoded, spec(t), batch_id) for t in DIMENSIONS]
            steps += [functools.partial(self._apply_upsert, decoded, batch_id),
                      functools.partial(self._apply_fact, decoded, batch_id)]
            with ThreadPoolExecutor(max_workers=len(steps)) as pool:
                done = [pool.submit(inheritable_thread_target(step)) for step in steps]
                for d in done:
                    d.result()
        finally:
            staged.unpersist()

    def _apply_dimension(self, decoded: DataFrame, dim: StreamDimension, batch_id: int) -> None:
        good = decoded.filter(dim.present).filter(dim.converts).select(*[v.alias(n) for n, v in dim.values], "msg_seq")
        firsts = good.groupBy(*dim.columns).agg(F.min("msg_seq").alias("first_seq"))
        seen = self._earlier(f"seen_{dim.table}", batch_id)
        if seen is not None:
            same = functools.reduce(lambda a, b: a & b,
                                    [firsts[c].eqNullSafe(seen[c]) for c in dim.columns])
            firsts = firsts.join(seen, same, "left_anti")
        # The stored new tuples are this batch's state; reading them back cuts the lineage.
        self._write(firsts, f"seen_{dim.table}", batch_id)
        firsts = self._written(f"seen_{dim.table}", batch_id)
        newest = firsts.groupBy(*dim.key).agg(
            F.max_by(F.struct(*dim.columns, "first_seq"), "first_seq").alias("r")).select("r.*")
        self._write(newest, dim.table, batch_id)

    def _apply_upsert(self, decoded: DataFrame, batch_id: int) -> None:
        customer = spec(CUSTOMER)
        good = decoded.filter(customer.present & customer.converts).select(
            *[v.alias(n) for n, v in customer.values], "msg_seq")
        latest = good.groupBy("customer_id").agg(
            F.max_by(F.struct(*customer.columns, F.col("msg_seq").alias("last_seq")), "msg_seq").alias("r"))
        self._write(latest.select("r.*"), "upsert_customer", batch_id)

    def _apply_fact(self, decoded: DataFrame, batch_id: int) -> None:
        rows = decoded.filter(fact_present()).filter(fact_converts()).select("msg_seq", *fact_values())
        log = self._earlier("fact_log", batch_id)
        offset = 0
        if log is not None:
            offset = log.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
        numbered = number_rows(rows, [F.col("msg_seq")], "__n")
        fact = numbered.select((F.col("__n") + F.lit(offset)).alias("sale_id"), "msg_seq", *FACT_COLUMNS[1:])
        self._write(fact, "fact_sales", batch_id)
        written = self._written("fact_sales", batch_id).count()
        self._write(self.spark.range(1).select(F.lit(written).cast("long").alias("rows")), "fact_log", batch_id)

    # -- reading the tables back --------------------------------------------------------------

    def _latest(self, table: str, key: tuple[str, ...], columns: list[str], order: str) -> DataFrame:
        rows = self.spark.read.parquet(self.path(table))
        picked = rows.groupBy(*key).agg(F.max_by(F.struct(*columns), order).alias("r"))
        return picked.select(*[F.col(f"r.{c}").alias(c) for c in columns])

    def dimension(self, table: str) -> DataFrame:
        dim = spec(table)
        return self._latest(dim.table, dim.key, dim.columns + ["first_seq"], "first_seq").drop("first_seq")

    def distinct_tuples(self, table: str = CUSTOMER) -> DataFrame:
        return self.spark.read.parquet(self.path(f"seen_{table}")).drop("batch_id")

    def latest_customers(self) -> DataFrame:
        return self._latest("upsert_customer", ("customer_id",), spec(CUSTOMER).columns + ["last_seq"], "last_seq")

    def fact(self) -> DataFrame:
        return self.spark.read.parquet(self.path("fact_sales")).select(*FACT_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.path("quarantine")).drop("batch_id")

    def counts(self) -> DataFrame:
        tables = {t: self.dimension(t) for t in DIMENSIONS}
        tables["fact_sales"] = self.fact()
        tables["quarantine"] = self.quarantine()
        parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
                 for n, df in tables.items()]
        return functools.reduce(DataFrame.unionByName, parts)


def message_stream(spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int = 1,
                   options: dict[str, str] | None = None) -> DataFrame:
    """The topic as a stream of (msg_seq, msg_key, msg_value, msg_ts).

    ``parquet`` or ``json`` read a folder of message files oldest first, ``max_files_per_trigger``
    files per batch. ``kafka`` subscribes with the given options from the earliest offset;
    the offset stands for the delivery order (one partition keeps it exact).
    """
    if fmt == "kafka":
        raw = (spark.readStream.format("kafka").option("startingOffsets", "earliest")
               .options(**(options or {})).load())
        return raw.select(F.col("offset").alias("msg_seq"), F.col("key").cast("string").alias("msg_key"),
                          F.col("value").cast("string").alias("msg_value"), F.col("timestamp").alias("msg_ts"))
    return (spark.readStream.schema(MESSAGE_SCHEMA).format(fmt)
            .option("maxFilesPerTrigger", str(max_files_per_trigger)).options(**(options or {})).load(source))


def run(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str, available_now: bool = True,
        processing_time: str | None = None):
    """Start the job writing under ``root``; returns the started query.

    With ``available_now`` the query drains what is in the topic and stops; otherwise it
    keeps running on ``processing_time`` triggers until stopped.
    """
    return start(stream, StreamStar(spark, root), checkpoint, available_now, processing_time)


def start(stream: DataFrame, tables: BatchTables, checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    """Start a query that hands every micro-batch to ``tables.apply``."""
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: tables.apply(spread(batch), batch_id)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()

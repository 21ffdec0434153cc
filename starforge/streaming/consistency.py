"""Checking the streaming star schema against a batch build over the same messages."""

from __future__ import annotations

import functools

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from starforge.session import ensure_checkpoint_dir
from starforge.sources.messages import decoded_messages
from starforge.streaming.star import DIMENSIONS, TABLE_FIELDS, StreamStar, fact_converts, fact_present, fact_values, spec

MEASURES = {"dim_product": ("product_price",), "fact_sales": ("quantity", "total_amount")}


def batch_tables(decoded: DataFrame) -> dict[str, DataFrame]:
    """The five tables in one go, without state: of each key, the values that appeared for the first time last."""
    tables = {}
    for name in DIMENSIONS:
        dim = spec(name)
        rows = decoded.filter(dim.present).filter(dim.converts).select(*(v.alias(n) for n, v in dim.values), "msg_seq")
        firsts = rows.groupBy(*dim.columns).agg(F.min("msg_seq").alias("first_seq"))
        tables[name] = firsts.groupBy(*dim.key).agg(F.max_by(F.struct(*dim.columns), "first_seq").alias("r")).select("r.*")
    return tables | {"fact_sales": decoded.filter(fact_present()).filter(fact_converts()).select(*fact_values())}


def _measures(tables: dict[str, DataFrame], value: str) -> DataFrame:
    """(table_name, measure, ``value``) for each table, read once."""
    found = []
    for name, df in tables.items():
        sums = [F.count(F.lit(1)).cast("decimal(20,2)").alias("row_count"), *(F.sum(c).cast("decimal(20,2)").alias(c) for c in MEASURES.get(name, ()))]
        measures = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).alias(value)) for c in ("row_count", *MEASURES.get(name, ()))))
        found.append(df.agg(*sums).select(F.lit(name).alias("table_name"), F.inline(measures)))
    return functools.reduce(DataFrame.unionByName, found)


def batch_measures(messages: DataFrame) -> DataFrame:
    """The measures of a batch build. All of its tables read one decoded copy, kept on the executors' disks meanwhile."""
    ensure_checkpoint_dir(messages.sparkSession)
    decoded = decoded_messages(messages, ("msg_seq",), TABLE_FIELDS).persist(StorageLevel.DISK_ONLY)
    try:
        decoded.count()  # makes the copy before the tables ask for it, all at once
        return _measures(batch_tables(decoded), "batch_value").checkpoint()
    finally:
        decoded.unpersist()


def check_stream(stream: StreamStar, messages: DataFrame) -> DataFrame:
    """Row counts and sums of the stored streaming tables next to those of a batch build, with OK or MISMATCH."""
    stored = {name: stream.dimension(name) for name in DIMENSIONS} | {"fact_sales": stream.fact()}
    both = _measures(stored, "stream_value").join(batch_measures(messages), ["table_name", "measure"])
    return both.withColumn("status", F.when(F.col("stream_value").eqNullSafe(F.col("batch_value")), "OK").otherwise("MISMATCH"))

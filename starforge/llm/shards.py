"""Shards along a Hilbert curve through document metadata.

Documents that are close in source, language and length are close on the curve. Cutting the
curve into runs of equal row count gives shards whose files cover a small range in each
dimension, so a filter on any of them skips most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from starforge.llm.words import read_documents, small_side
from starforge.operators.ordering import number_rows

BITS = 10


def hilbert_index(coordinates: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of points with one row of ``coordinates`` per dimension, each below 2**bits."""
    x = [c.astype(np.int64) for c in coordinates]
    n = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(n):
            turned = x[i] & bit != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & below)
            x[i] = x[i] ^ swap
            x[0] = x[0] ^ np.where(turned, below, swap)
    for i in range(1, n):
        x[i] = x[i] ^ x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for c in x:
            index = index << 1 | (c ^ flips) >> level & 1
    return index


def category_bins(docs: DataFrame, column: str, name: str) -> DataFrame:
    """(value, bin) for a column of few distinct values: bins in value order, as wide as their share of the rows."""
    before = Window.orderBy(F.col("value").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    counts = docs.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    share = F.coalesce(F.sum("n").over(before), F.lit(0)) / F.sum("n").over(Window.partitionBy())
    return counts.select("value", F.floor(share * (1 << BITS)).cast("int").alias(name))


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) and one more."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def assign_shards(docs: DataFrame, shards: int = 16, categories: tuple[str, ...] = ("source", "lang"),
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    The dimensions are ``categories`` and the length of the text on a logarithmic scale. Row
    counts of shards differ by one at most; ``slot`` counts the rows of a shard from 0 in curve
    order. Rows at the same point of the curve are ordered by id. Null categories come last;
    with fewer rows than shards, some shards stay empty.
    """
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), text_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
                       *(F.col(c).alias(f"__c{i}") for i, c in enumerate(categories)))
    for i, c in enumerate(categories):
        bins = category_bins(docs, c, f"__b{i}").withColumnRenamed("value", f"__v{i}")
        rows = rows.join(small_side(bins), F.col(f"__c{i}").eqNullSafe(F.col(f"__v{i}")))
    length = F.least(F.lit((1 << BITS) - 1), F.floor(F.log2("size") * (1 << BITS) / 32)).cast("int")

    @F.pandas_udf("long")
    def curve(bins: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(bins.to_numpy().T))

    rows = rows.select("doc_id", "size", "text_crc32", curve(F.struct(*(f"__b{i}" for i in range(len(categories))), length.alias("length"))).alias("curve"))
    placed = number_rows(rows, ["curve", "doc_id", "text_crc32"], "position")
    total = docs.count()
    small, large = divmod(total, shards)  # the first ``large`` shards hold one row more
    at = F.col("position") - 1
    border = large * (small + 1)
    shard = F.when(at < border, F.floor(at / (small + 1))).otherwise(large + F.floor((at - border) / max(small, 1)))
    slot = F.when(at < border, at % (small + 1)).otherwise((at - border) % max(small, 1))
    return placed.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"), "curve")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document; ``law`` says what is equal between shards, here their row counts."""
    placed = assign_shards(read_documents(spark, folder))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

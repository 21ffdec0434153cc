"""Exact copies, found by an exchange of compressed fingerprints.

Every partition sends its documents' fingerprints, sorted and Golomb-Rice coded, to the owners
of the fingerprint ranges. Each owner answers with a bitmap of the ranges in which a fingerprint
occurs twice. Only the texts that fall on a set bit are shuffled and compared byte for byte, so
an accidental match costs a comparison but never a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from starforge.llm.words import read_documents
from starforge.session import shuffle_partitions

FINGERPRINT_BITS = 40
BITMAP_BITS = 25  # a bitmap of 4 MB, whatever the size of the corpus


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def rice_encode(values: np.ndarray, shift: int) -> tuple[bytes, bytes]:
    """Golomb-Rice code of sorted integers: the gaps' quotients in unary, and their low ``shift`` bits."""
    gaps = np.diff(values, prepend=values[:1] * 0)
    ones = np.cumsum((gaps >> shift) + 1) - 1
    unary = np.zeros(int(ones[-1]) + 1 if len(ones) else 0, np.uint8)
    unary[ones] = 1
    low = (gaps[:, None] >> np.arange(shift)) & 1
    return np.packbits(unary).tobytes(), np.packbits(low.astype(np.uint8)).tobytes()


def rice_decode(unary: bytes, low: bytes, n: int, shift: int) -> np.ndarray:
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:n]
    bits = np.unpackbits(np.frombuffer(low, np.uint8), count=n * shift).reshape(n, shift).astype(np.int64)
    return np.cumsum((np.diff(ones, prepend=-1) - 1 << shift) + (bits << np.arange(shift)).sum(1))


def repeated_bitmap(fingerprints: DataFrame, owners: int) -> np.ndarray:
    """A bitmap over the leading bits of the fingerprints in column ``f``; a bit is set if a fingerprint below it repeats."""
    owners = 1 << max(0, min(BITMAP_BITS - 3, (owners - 1).bit_length()))
    span = (1 << FINGERPRINT_BITS) // owners

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.sort(np.concatenate([np.zeros(0, np.int64), *(b.column(0).to_numpy() for b in batches)]))
        cuts = np.searchsorted(values, np.arange(owners + 1) * span)
        for owner in np.flatnonzero(np.diff(cuts)):
            own = values[cuts[owner]:cuts[owner + 1]] - owner * span
            shift = max(1, int(span // len(own)).bit_length() - 1)
            unary, low = rice_encode(own, shift)
            yield pa.RecordBatch.from_pydict({"owner": [int(owner)], "n": [len(own)], "shift": [shift], "unary": [unary], "low": [low]})

    def answer(sent: pa.Table) -> pa.Table:
        rows = sent.to_pylist()
        values = np.sort(np.concatenate([rice_decode(r["unary"], r["low"], r["n"], r["shift"]) for r in rows]))
        bits = np.zeros((1 << BITMAP_BITS) // owners, np.uint8)
        bits[values[1:][values[1:] == values[:-1]] >> (FINGERPRINT_BITS - BITMAP_BITS)] = 1
        return pa.table({"owner": [rows[0]["owner"]], "bits": [np.packbits(bits).tobytes()]})

    sent = fingerprints.mapInArrow(send, "owner long, n long, shift long, unary binary, low binary")
    whole = np.zeros((owners, (1 << BITMAP_BITS) // owners // 8), np.uint8)
    for row in sent.groupBy("owner").applyInArrow(answer, "owner long, bits binary").toLocalIterator():
        whole[row.owner] = np.frombuffer(row.bits, np.uint8)
    return whole.ravel()


def _resolved(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with what ``find_copies`` adds, under names that start with two underscores."""
    spark = docs.sparkSession
    text, own = normalised(F.col(text_col)), F.col(id_col)
    fingerprint = F.shiftrightunsigned(F.xxhash64(text), 64 - FINGERPRINT_BITS)
    bitmap = spark.sparkContext.broadcast(repeated_bitmap(docs.select(fingerprint.alias("f")), shuffle_partitions(spark)))

    @F.pandas_udf("boolean")
    def suspect(f: pd.Series) -> pd.Series:
        at = f.to_numpy() >> (FINGERPRINT_BITS - BITMAP_BITS)
        return pd.Series((bitmap.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool))

    rows = docs.withColumn("__text", text).withColumn("__suspect", suspect(fingerprint))
    single = rows.filter(~F.col("__suspect")).select(
        *docs.columns, own.alias("__keep_id"), F.lit(1).cast("long").alias("__group_size"), F.lit(True).alias("__kept"),
        F.sha2("__text", 256).alias("__text_sha256"))
    suspects = rows.filter("__suspect")
    digest = F.sha2("__text", 256).alias("__text_sha256")
    groups = suspects.groupBy("__text").agg(F.min(own).alias("__keep_id"), F.count(F.lit(1)).alias("__group_size"))
    # Joined by digest, not by text: Spark can then split the partition of a large group.
    copies = suspects.withColumn("__text_sha256", digest).drop("__text", "__suspect").join(groups.select(digest, "__keep_id", "__group_size"), "__text_sha256")
    # Rows that repeat an id and a text are told apart by their number; all other windows hold one row.
    repeats = Window.partitionBy(own, "__text_sha256").orderBy(F.lit(1))
    found = copies.withColumn("__kept", own.eqNullSafe(F.col("__keep_id")) & (F.row_number().over(repeats) == 1))
    return single.unionByName(found)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    Texts are equal when they match after each run of white space is taken as one space; a null
    text counts as empty. Adds ``keep_id`` (the smallest id of the group), ``group_size``,
    ``kept`` (true for one row of the group: the one with the smallest id, or any one of the rows
    that repeat it) and ``text_sha256``. A null id comes after all others.
    """
    added = ("keep_id", "group_size", "kept", "text_sha256")
    found = _resolved(docs, id_col, text_col)
    return found.select(*(c for c in docs.columns if c not in added), *(F.col(f"__{c}").alias(c) for c in added))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of equal texts, with the columns of ``docs``."""
    return _resolved(docs, id_col, text_col).filter("__kept").select(*docs.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document in the ``documents`` table."""
    found = find_copies(read_documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")

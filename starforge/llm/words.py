"""Word hashing over whole Arrow string columns.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``. Hashes are computed
for all words of a slice of texts at once from the column's byte buffer, so no Python string
is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.session import shared_dir
from starforge.sources.tables import table_path

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_RANDOM[_SPACES] = 0
_RANDOM_LOWER = _RANDOM.copy()
_RANDOM_LOWER[65:91] = _RANDOM[97:123]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    if len(_powers[base]) < n:
        table = np.full(max(n, 1 << 20), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(texts: pa.Array, max_bytes: int = 1 << 19) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of texts of about ``max_bytes``; a longer text comes alone."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    at = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + max_bytes, "right")) - 1)
        yield row, end, data[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each text's words begin (one entry more than texts).

    ``lower`` takes A-Z as a-z.
    """
    word = ~_SPACES[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = word[inner]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    values = (_RANDOM_LOWER if lower else _RANDOM)[data] * _power(_BASE, len(data))
    return mix(np.add.reduceat(values, starts) * _power(_INVERSE, len(data))[starts]), bounds


def phrase_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` words, by its first word; runs may cross the ends of texts."""
    total, width, at, power = np.zeros(max(0, len(words) - n + 1), np.uint64), 1, 0, words
    size = len(total)
    base = 0xD1342543DE82EF95
    while size:
        if n & width:
            total = total * np.uint64(pow(base, width, 2**64)) + power[at:at + size]
            at += width
        if width * 2 > n:
            break
        power = power[:-width] * np.uint64(pow(base, width, 2**64)) + power[width:]
        width *= 2
    return mix(total)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def plain(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only (doc_id, text), with a null text as an empty one."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """A copy in the shared checkpoint folder, so later steps don't compute ``df`` again."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def large_side(df: DataFrame) -> DataFrame:
    """``df``, marked so that joins never broadcast it.

    Spark compares the size of files or shuffled data with its limit. In memory the rows take several times
    as much, and the driver holds the tables of many joins at once.
    """
    return df.hint("merge")


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df``, computed once, and broadcast by joins if and only if it has at most ``max_rows`` rows."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= max_rows else large_side(df)

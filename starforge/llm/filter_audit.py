"""How the filters of a cleaning pipeline interact, whatever their order.

A document is described by the set of filters it fails. A state is the set of filters applied so
far, and an edge applies one more filter to a state: it removes the documents that fail this
filter and none applied before. Counting the orders that reach a state and those that leave it
gives the number of orders that take each edge. Removals weighted by that number add up to a
filter's Shapley share, and every step of every order is read from one of the same edges.

Only the counts of documents per part and set of failed filters enter the lattice, so its cost does
not grow with the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.llm.words import cut_lineage, read_documents, text_slices, word_hashes
from starforge.sources.tables import table_path

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
MARKUP = b"#$%&*|"
#: Too short, repetitive, shouting, markup, copy; a document's failures are a bit for each, in this order
FILTERS = "ABCDE"


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    return total[offsets[1:]] - total[offsets[:-1]]


def _check_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text the filters that it fails by itself, and a digest."""
    markup = np.zeros(256, bool)
    markup[list(MARKUP)] = True
    for batch in batches:
        fails, digests = [np.zeros(0, np.int32)], []
        for _, _, data, offsets in text_slices(batch.column(batch.num_columns - 1)):
            words, bounds = word_hashes(data, offsets)
            cuts = bounds.tolist()
            distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(cuts, cuts[1:])])
            count = np.diff(bounds)
            points = _sums((data & 0xC0) != 0x80, offsets)
            capitals = _sums((data >= 65) & (data <= 90), offsets)
            failed = (count < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * count,
                      100 * capitals > MAX_CAPITALS_PERCENT * points, _sums(markup[data], offsets) > 0)
            fails.append(sum(f.astype(np.int32) << i for i, f in enumerate(failed)))
            text, at = data.tobytes(), offsets.tolist()
            digests += [hashlib.sha256(text[a:b]).digest() for a, b in zip(at, at[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(fails), pa.int32()), pa.array(digests, pa.binary())],
                                         [*batch.schema.names[:-1], "fails", "digest"])


def failure_counts(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(part, fails, docs, good, toxic): how many documents of each part fail exactly these filters.

    Null texts count as empty, a null part as an empty one. A text fails as a copy if the same text
    has a smaller id anywhere in the table; null ids come after all others, and rows that repeat
    the smallest id all pass. A document is good or toxic if any label of its id says so.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    checked = rows.mapInArrow(_check_texts, "id long, part string, fails int, digest binary")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        *(F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))))
    # Equal texts are first counted by id, which deals a text with many copies over all tasks.
    kind = ["digest", "part", "fails", "good", "toxic"]
    by_id = checked.join(marks, "id", "left").fillna(False, ["good", "toxic"]).groupBy("id", *kind).agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(F.col("id").isNull(), "id")
    kinds = cut_lineage(by_id.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(order).alias("first"), F.min_by("n", order).alias("n_first")))
    first = kinds.groupBy("digest").agg(F.min("first").alias("least"))
    passed = F.when(F.col("first") == F.col("least"), F.col("n_first")).otherwise(0)
    copy = 1 << FILTERS.index("E")
    split = kinds.join(first, "digest").select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("fails"), passed.cast("long").alias("n")),
        F.struct(F.col("fails").bitwiseOR(F.lit(copy)).alias("fails"), (F.col("n") - passed).alias("n")))))
    return split.groupBy("part", "fails").agg(F.sum("n").alias("docs"), *(F.sum(F.when(F.col(m), F.col("n")).otherwise(0)).alias(m) for m in ("good", "toxic")))


def lattice_edges(filters: str) -> list[tuple[int, int, int, list[str]]]:
    """(state, filter's bit, number of orders through the edge, those orders) for every edge."""
    bits = {f: 1 << i for i, f in enumerate(filters)}
    states = sorted(range(1 << len(filters)), key=int.bit_count)
    reaching, leaving = {0: 1}, {states[-1]: 1}
    for state in states[1:]:
        reaching[state] = sum(reaching[state ^ b] for b in bits.values() if state & b)
    for state in reversed(states[:-1]):
        leaving[state] = sum(leaving[state | b] for b in bits.values() if not state & b)
    through: dict[tuple[int, int], list[str]] = {}
    for order in map("".join, permutations(filters)):
        state = 0
        for f in order:
            through.setdefault((state, bits[f]), []).append(order)
            state |= bits[f]
    return [(state, bit, reaching[state] * leaving[state | bit], orders) for (state, bit), orders in through.items()]


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every step of every order of the filters does to each part.

    ``counts`` has (part, fails, docs, good, toxic). The result has a row for each part, order and
    step: documents kept after it and removed by it, ``redundant`` ones that the filter would remove
    but an earlier one did, ``unique_fails`` that fail this filter only, good and toxic ones removed,
    and the filter's removals summed over all orders (``shapley``).
    """
    edges = lattice_edges(filters)
    table = counts.sparkSession.createDataFrame(edges, "state int, bit int, orders long, through array<string>")
    fails, state, bit = F.col("fails"), F.col("state"), F.col("bit")
    falls = (fails.bitwiseAND(bit) != 0) & (fails.bitwiseAND(state) == 0)

    def total(value: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(value)).otherwise(0))

    every = F.array(*(F.struct(F.lit(s).alias("state"), F.lit(b).alias("bit")) for s, b, _, _ in edges))
    moved = counts.select("*", F.inline(every)).groupBy("part", "state", "bit").agg(
        total("docs", fails.bitwiseAND(state.bitwiseOR(bit)) == 0).alias("kept"), total("docs", falls).alias("removed"),
        total("docs", (fails.bitwiseAND(bit) != 0) & (fails.bitwiseAND(state) != 0)).alias("redundant"),
        total("docs", fails == bit).alias("unique_fails"), total("good", falls).alias("good_lost"), total("toxic", falls).alias("toxic_lost"))
    moved = cut_lineage(moved.join(F.broadcast(table), ["state", "bit"]))  # as many rows as the lattice has edges
    shares = moved.groupBy("part", "bit").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    step = reduce(lambda a, b: a + b, (F.when(state.bitwiseAND(F.lit(1 << i)) != 0, 1).otherwise(0) for i in range(len(filters)))) + 1
    return moved.join(shares, ["part", "bit"]).select(
        "part", F.explode("through").alias("filter_order"), step.alias("step"), "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all orders of the five filters on the ``documents`` table, by language."""
    return audit_orders(failure_counts(read_documents(spark, folder), spark.read.parquet(table_path(folder, "labels"))))

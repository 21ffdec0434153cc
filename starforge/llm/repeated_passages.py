"""Passages that occur earlier in the corpus, found by relative Lempel-Ziv factors.

The corpus itself is the reference, indexed in blocks by phrases of WINDOW words. A phrase goes
to the block of its smallest five-word hash, so neighbouring phrases mostly meet in the same
block and nothing has to be compared with blocks that cannot hold it. Each document is parsed
against the blocks greedily: while its phrases continue the same earlier place, they form one
factor. Factors of at least WINDOW words are repeats. A phrase across the border of two factors
is looked up like any other, so a repeat that no single factor covers is found as well.

Before the exchange each task keeps only the first of equal phrases and settles the others
itself, so a passage that a third of all documents share is sent once per slice of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm.words import cut_lineage, phrase_hashes, plain, read_documents, text_slices, word_hashes
from starforge.operators.ordering import number_rows
from starforge.session import shuffle_partitions

WINDOW = 20
_SENT = "block int, doc_id binary, start binary, length binary, source_id binary, source_start binary, phrases binary"
_FACTOR = "doc_id long, start int, length int, source_id long, source_start int"


def _runs(*columns: np.ndarray, steps: int) -> np.ndarray:
    """Where runs begin in which the first ``steps`` columns go up by one and the others stay equal."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for i, c in enumerate(columns):
        new[1:] |= c[1:] != c[:-1] + (i < steps)
    return np.flatnonzero(new)


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """Smallest of every ``n`` neighbouring values."""
    width = 1
    while width * 2 <= n:
        values, width = np.minimum(values[:-width], values[width:]), width * 2
    return np.minimum(values[:len(values) - (n - width)], values[n - width:]) if n > width else values


def _earlier(phrases: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of phrases that also occur earlier, by document and start, and of the first occurrence of each."""
    order = np.argsort(phrases)
    equal = np.zeros(len(phrases) + 1, bool)  # to the one before, in order
    equal[1:-1] = phrases[order[1:]] == phrases[order[:-1]]
    some = order[equal[1:] | equal[:-1]]
    some = some[np.lexsort((starts[some], docs[some], phrases[some]))]
    first = np.ones(len(some), bool)
    first[1:] = phrases[some[1:]] != phrases[some[:-1]]
    return some[~first], some[np.maximum.accumulate(np.where(first, np.arange(len(some)), 0))][~first]


def _factors(repeats: np.ndarray, sources: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Columns of the factors that the repeated phrases form."""
    order = np.lexsort((starts[repeats], docs[repeats]))
    repeats, sources = repeats[order], sources[order]
    columns = [docs[repeats], starts[repeats], docs[sources], starts[sources]]
    at = _runs(columns[1], columns[3], columns[0], columns[2], steps=2)
    length = np.diff(at, append=len(repeats)) + WINDOW - 1
    return [columns[0][at], columns[1][at], length.astype(np.int32), columns[2][at], columns[3][at]]


def _index(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _SENT.split(", ")]
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for row, end, data, offsets in text_slices(batch.column(1), 1 << 22):
            words, bounds = word_hashes(data, offsets)
            if len(words) < WINDOW:
                continue
            counts = np.diff(bounds)
            left = np.repeat(bounds[1:], counts)[:len(words) - WINDOW + 1] - np.arange(len(words) - WINDOW + 1)
            whole = np.flatnonzero(left >= WINDOW)  # phrases that end within their document
            phrases = phrase_hashes(words, WINDOW)[whole]
            block = (_smallest(phrase_hashes(words, 5), WINDOW - 4)[whole] % np.uint64(blocks)).astype(np.int32)
            docs = np.repeat(ids[row:end], counts)[whole]
            starts = (whole - np.repeat(bounds[:-1], counts)[whole]).astype(np.int32)
            repeats, sources = _earlier(phrases, docs, starts)
            rows = []
            if len(repeats):
                rows.append((int(phrases[repeats[0]] % np.uint64(blocks)), *(c.tobytes() for c in _factors(repeats, sources, docs, starts)), b""))
            sent = np.ones(len(phrases), bool)
            sent[repeats] = False
            sent = np.flatnonzero(sent)
            sent = sent[np.argsort(block[sent], kind="stable")]
            docs, starts, block, phrases = docs[sent], starts[sent], block[sent], phrases[sent]
            at = _runs(starts, docs, block, steps=1)
            length = np.diff(at, append=len(sent)).astype(np.int32)
            cuts = np.append(np.flatnonzero(np.diff(block, prepend=-1)), len(sent))
            run = np.searchsorted(at, cuts)
            for i in range(len(cuts) - 1):
                part, own = at[run[i]:run[i + 1]], slice(run[i], run[i + 1])
                rows.append((int(block[cuts[i]]), docs[part].tobytes(), starts[part].tobytes(), length[own].tobytes(), b"", b"",
                             phrases[cuts[i]:cuts[i + 1]].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))], names)


def _parse(sent: pa.Table) -> pa.Table:
    """The factors of one block: those that tasks have settled, and those of phrases from different slices."""
    rows = sent.to_pylist()
    types = {"doc_id": np.int64, "start": np.int32, "length": np.int32, "source_id": np.int64, "source_start": np.int32}
    read = lambda some, name, kind: np.frombuffer(b"".join(r[name] for r in some), kind)
    settled = [read([r for r in rows if not r["phrases"]], *c) for c in types.items()]
    rows = [r for r in rows if r["phrases"]]
    phrases, length = read(rows, "phrases", np.uint64), read(rows, "length", np.int32)
    begin = np.cumsum(length) - length
    docs = np.repeat(read(rows, "doc_id", np.int64), length)
    starts = (np.repeat(read(rows, "start", np.int32) - begin, length) + np.arange(len(phrases))).astype(np.int32)
    found = _factors(*_earlier(phrases, docs, starts), docs, starts)
    return pa.table({name: np.concatenate(c).astype(kind) for (name, kind), c in zip(types.items(), zip(settled, found))})


def repeated_factors(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, start, length, source_id, source_start): stretches of words that occur earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same document. Every window
    of WINDOW words that occurs earlier lies within one of the stretches; they may overlap.
    Windows are compared by 64-bit hashes. Ids must be unique and not null.
    """
    blocks = 4 * shuffle_partitions(docs.sparkSession)
    sent = plain(docs, id_col, text_col).mapInArrow(lambda batches: _index(batches, blocks), _SENT)
    return sent.groupBy("block").applyInArrow(_parse, _FACTOR)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every document; ``kept`` holds the words that are left, joined by one space.

    Documents of fewer than WINDOW words, null and empty ones keep all they have. Rows that share an
    id, or have none, are documents of their own: null ids come first, and equal ids go by their text.
    """
    texts = plain(docs, id_col, text_col)
    if texts.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        return _without_repeats(texts)
    placed = cut_lineage(number_rows(texts, ["doc_id", "text"], "place"))
    kept = _without_repeats(placed.select(F.col("place").alias("doc_id"), "text")).withColumnRenamed("doc_id", "place")
    return placed.select("doc_id", "place").join(kept, "place").drop("place")


def _without_repeats(texts: DataFrame) -> DataFrame:
    """``remove_repeats`` for (doc_id, text) with unique ids and no nulls."""
    spans = repeated_factors(texts).groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                words = text.as_buffer().to_pybytes().split()
                totals.append(len(words))
                left, end = [], 0
                for start, length in sorted((s["start"], s["length"]) for s in spans.as_py() or ()):
                    left += words[end:start]
                    end = max(end, start + length)
                left += words[end:]
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    rows = texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return rows.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words without those in repeated passages, as a count and a digest."""
    kept = remove_repeats(read_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

"""Near copies found by a forest of sorted MinHash signatures.

1. Documents with the same word pairs form one set; everything after works on distinct sets.
2. A set's signature holds one byte for each of 64 MinHash functions. The forest sorts the signatures
   in 21 orders, each starting at another three bytes. Neighbours share the longest prefixes.
3. Sets that share a prefix lie in one region of an order. A region that is too dense is cut at a
   deeper prefix, and its first set is compared with all others, so no region outgrows a task.
4. Neighbours whose signatures agree well enough for a similarity of 0.8 are candidates. What they connect
   is a part, and within parts links are confirmed on the full sets: from each set reached, links are
   followed to the sets not reached yet. Large parts are dealt into chunks that share one set.

A pair with a similarity of exactly 0.8 lies in a common region of some order with a probability of
1 - (1 - 0.8^3)^21, about 0.9999997, and in denser regions with a smaller one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.llm.components import connected_components, stars
from starforge.llm.words import cut_lineage, large_side, phrase_hashes, plain, read_documents, small_side, text_slices, word_hashes
from starforge.session import new_run_dir, shuffle_partitions
from starforge.sources.storage import stored_copy

SHINGLE = 2
SIGNATURE = 64
LEAST_AGREEING = 36  # of 64 bytes; at a similarity of 0.8, 51 agree on average, and fewer than 36 once in 200,000 pairs
DEPTHS = (3, 5, 8, 13, SIGNATURE)
ORDERS = SIGNATURE // DEPTHS[0]
REGION = 512  # sets whose signatures one task compares with each other
PART_SHINGLES = 1 << 17  # word pairs whose sets one task compares with each other
_random = np.random.default_rng(64)
_FLIPS = _random.integers(0, 2**32, SIGNATURE, dtype=np.uint32)
_FACTORS = _random.integers(0, 2**31, SIGNATURE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

Batches = Iterator[pa.RecordBatch]


def linked(common: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether common / union >= 0.8, in whole numbers."""
    return 9 * common >= 4 * (size + other)


def shingle_sets(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """The sorted distinct hashes of each text's word pairs, for one run of texts after the other; a single word counts as a pair."""
    for _, _, data, offsets in text_slices(texts):
        words, bounds = word_hashes(data, offsets, lower=True)
        pairs, cuts = phrase_hashes(words, SHINGLE), bounds.tolist()
        yield [np.unique(pairs[a:b - 1]) if b - a >= SHINGLE else phrase_hashes(words[a:b], b - a) if b > a else pairs[:0] for a, b in zip(cuts, cuts[1:])]


def set_name(shingles: np.ndarray) -> int | None:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) if len(shingles) else None


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 64 bytes for each set; none may be empty."""
    hashes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat((hashes ^ flip) * factor, starts).astype(np.uint8) for flip, factor in zip(_FLIPS, _FACTORS)], axis=1)


def _describe(batches: Batches) -> Batches:
    for batch in batches:
        sizes, names, signed = [], [], []
        for sets in shingle_sets(batch.column(1)):
            sizes += map(len, sets)
            names += map(set_name, sets)
            full = [s for s in sets if len(s)]
            made = iter(signatures(full) if full else ())
            signed += [next(made).tobytes() if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(signed, pa.binary())],
                                         ["doc_id", "n_shingles", "set_id", "signature"])


def _bytes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SIGNATURE)


def _edges(pairs: np.ndarray) -> pa.RecordBatch:
    """The fewest edges that connect the same sets."""
    pairs = stars(pairs)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0], pa.int64()), pa.array(pairs[1], pa.int64())], ["a", "b"])


def neighbour_pairs(region: np.ndarray, names: np.ndarray, signed: np.ndarray) -> np.ndarray:
    """Pairs of sets of one region whose signatures agree, as far as they are needed to connect all such sets.

    Rows are sorted by region and signature. Each is compared with the next one, the one after it and so
    on, to the end of its region; sets that are already connected are skipped.
    """
    pairs, root, step = [np.zeros((2, 0), np.int64)], np.arange(len(names)), 1
    while len(at := np.flatnonzero(region[step:] == region[:-step])):
        at = at[root[at] != root[at + step]]
        at = at[np.count_nonzero(signed[at] == signed[at + step], axis=1) >= LEAST_AGREEING]
        if len(at):
            pairs.append(np.stack((at, at + step)))
            if not step & (step - 1):
                joined = stars(np.concatenate(pairs, axis=1))
                root = np.arange(len(names))
                root[joined[0]] = joined[1]
        step += 1
    return names[np.concatenate(pairs, axis=1)]


def whole_runs(batches: Batches, keys: int = 1) -> Iterator[pa.RecordBatch]:
    """The rows of sorted batches again, dealt so that rows with equal first ``keys`` columns stay together."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        same = np.ones(max(0, batch.num_rows - 1), bool)
        for c in batch.columns[:keys]:
            same &= c.to_numpy()[1:] == c.to_numpy()[:-1]
        cuts = np.flatnonzero(~same) + 1
        if rest and batch.num_rows and any(rest[-1].column(k)[-1] != batch.column(k)[0] for k in range(keys)):
            yield pa.concat_batches(rest)
            rest = []
        if len(cuts):
            yield pa.concat_batches([*rest, batch.slice(0, cuts[-1])])
            rest, batch = [], batch.slice(cuts[-1])
        if batch.num_rows:
            rest.append(batch)
    if rest:
        yield pa.concat_batches(rest)


def _compare_neighbours(batches: Batches) -> Batches:
    for rows in whole_runs(batches):
        yield _edges(neighbour_pairs(rows.column(0).to_numpy(), rows.column(1).to_numpy(), _bytes(rows.column(2))))


def _compare_with_first(batches: Batches) -> Batches:
    for rows in batches:
        near = np.count_nonzero(_bytes(rows.column(1)) == _bytes(rows.column(3)), axis=1) >= LEAST_AGREEING
        yield _edges(np.stack((rows.column(0).to_numpy(), rows.column(2).to_numpy()))[:, near])


def candidate_edges(sets: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all distinct sets (set_id, signature) which the forest finds similar."""
    turn = (F.col("turn") * DEPTHS[0]).cast("int")
    turned = F.concat(F.expr(f"substring(signature, turn * {DEPTHS[0]} + 1)"), F.expr(f"substring(signature, 1, turn * {DEPTHS[0]})"))
    turns = sets.select("set_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("turn"))
    rows = stored_copy(turns, new_run_dir(sets.sparkSession, "forest"), "orders").withColumn("turned", turned)
    orders, firsts = [], []
    for depth in DEPTHS:
        keyed = rows.withColumn("region", F.xxhash64("turn", F.expr(f"substring(turned, 1, {depth})")))
        dense = small_side(keyed.groupBy("region").count().filter(F.col("count") > REGION).select("region"))
        none = dense.isEmpty()
        sparse = keyed if none else keyed.join(dense, "region", "left_anti")
        orders.append(sparse.select("region", "set_id", "signature", "turned"))
        if none:
            break
        inside = keyed.join(dense, "region")
        first = small_side(inside.groupBy("region").agg(F.min(F.struct("set_id", "signature")).alias("first")))
        rows = cut_lineage(inside.join(first, "region"))
        firsts.append(rows.select("set_id", "signature", "first.set_id", "first.signature").toDF("a", "x", "b", "y"))
        rows = rows.drop("region", "first")
    every = reduce(DataFrame.union, orders).repartition("region").sortWithinPartitions("region", "turned").drop("turned")
    found = every.mapInArrow(_compare_neighbours, "a long, b long")
    if firsts:  # all depths share the tasks of one
        pairs = reduce(DataFrame.union, firsts).coalesce(shuffle_partitions(sets.sparkSession))
        found = found.union(pairs.mapInArrow(_compare_with_first, "a long, b long"))
    return found


def link_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that links lead to. Each set reached is compared with those that are not, so copies of one text cost one pass."""
    sizes = np.array([len(s) for s in sets], np.int64)
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts, group = np.cumsum(sizes) - sizes, np.full(len(sets), -1)
    own = np.zeros(int(ids.max()) + 1, bool)
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        group[first], queue, distance = first, [first], None
        while queue:
            x = queue.pop()
            rest = np.flatnonzero((group < 0) & (5 * np.minimum(sizes, sizes[x]) >= 4 * np.maximum(sizes, sizes[x])))
            if distance is not None:  # two linked sets differ by at most 0.2 in their distance from a third one
                rest = rest[np.abs(distance[rest] - distance[x]) <= 0.2 + 1e-9]
            if not len(rest):
                continue
            mine = ids[starts[x]:starts[x] + sizes[x]]
            own[mine] = True
            if distance is None:
                common = np.add.reduceat(own[ids], starts, dtype=np.int64)
                distance = 1 - common / (sizes + sizes[x] - common)
                common = common[rest]
            else:
                common = np.array([np.count_nonzero(own[ids[starts[i]:starts[i] + sizes[i]]]) for i in rest])
            own[mine] = False
            reached = rest[linked(common, sizes[rest], sizes[x])]
            group[reached] = first
            queue += reached.tolist()
    return group


def _read_sets(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(s, np.uint64) for s in column.to_pylist()]


def _runs(rows: pa.RecordBatch, keys: int) -> Iterator[pa.RecordBatch]:
    """Each run of rows with equal first ``keys`` columns."""
    new = np.zeros(rows.num_rows, bool)
    new[:1] = True
    for c in rows.columns[:keys]:
        new[1:] |= c.to_numpy()[1:] != c.to_numpy()[:-1]
    cuts = [*np.flatnonzero(new).tolist(), rows.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield rows.slice(a, b - a)


def _follow_links(batches: Batches) -> Batches:
    """The group of each set of a chunk; one with the part's shared set is named after it."""
    for rows in whole_runs(batches, 2):
        for chunk in _runs(rows, 2):
            names, root = chunk.column(2).to_numpy(), chunk.column(0)[0].as_py()
            group = link_groups(_read_sets(chunk.column(3)))
            found = names[group]
            for shared in np.flatnonzero(names == root):
                found[group == group[shared]] = root
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(found)], ["set_id", "group_id"])


def links_between(sets: list[np.ndarray], asked: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each set marked in ``asked``, with the sets not marked that are linked to it."""
    sizes = np.array([len(s) for s in sets], np.int64)
    others = np.flatnonzero(~asked)
    others = others[np.argsort(sizes[others], kind="stable")]
    if not len(others):
        return
    known, ids = np.unique(np.concatenate([sets[i] for i in others]), return_inverse=True)
    lengths, own = sizes[others], np.zeros(len(known), bool)
    starts = np.append(0, np.cumsum(lengths))
    for x in np.flatnonzero(asked):
        low = np.searchsorted(5 * lengths, 4 * sizes[x])  # a linked set has 4/5 to 5/4 of the size
        high = np.searchsorted(4 * lengths, 5 * sizes[x], "right")
        if low == high:
            continue
        at = np.searchsorted(known, sets[x])
        at[at == len(known)] = 0
        mine = at[known[at] == sets[x]]
        own[mine] = True
        common = np.add.reduceat(own[ids[starts[low]:starts[high]]], starts[low:high] - starts[low], dtype=np.int64)
        own[mine] = False
        yield x, others[low:high][linked(common, lengths[low:high], sizes[x])]


def _link_rest(batches: Batches) -> Batches:
    """Links from sets that a chunk's shared set does not reach to sets of other groups, as edges between groups."""
    for rows in whole_runs(batches, 3):
        for chunk in _runs(rows, 3):
            asked, group = chunk.column(3).to_numpy(zero_copy_only=False), chunk.column(4).to_numpy()
            pairs = [np.zeros((2, 0), np.int64)]
            for x, found in links_between(_read_sets(chunk.column(5)), asked):
                near = np.unique(group[found])
                near = near[near != group[x]]
                pairs.append(np.stack((np.full(len(near), group[x]), near)))
            yield _edges(np.concatenate(pairs, axis=1))


def _in_order(df: DataFrame, keys: list[str], work: Callable[[Batches], Batches], schema: str) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(work, schema)


def _load_sets(texts: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` (doc_id, root, chunks, set_id) with the full sets, read from their documents' texts."""

    def load(batches: Batches) -> Batches:
        for batch in batches:
            sets = [s for found in shingle_sets(batch.column(3)) for s in found]
            same = pa.array([name == set_name(s) for name, s in zip(batch.column(2).to_pylist(), sets)], pa.bool_())  # an id can have several texts
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([s.tobytes() for s in sets], pa.binary())], ["root", "chunks", "set_id", "shingles"]).filter(same)

    return texts.join(places, "doc_id").select("root", "chunks", "set_id", "text").mapInArrow(load, "root long, chunks long, set_id long, shingles binary")


def _dealt(pieces: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col(pieces))


def _all(pieces: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(pieces) - 1))


def confirm_links(texts: DataFrame, places: DataFrame) -> DataFrame:
    """(set_id, group_id) for all sets of ``places``: sets have the same group if and only if links within their part join them."""
    large = not places.filter("chunks > 1").isEmpty()
    sets = _load_sets(texts, places)
    if large:
        sets = cut_lineage(sets)
    keys = ["root", "chunk", "set_id", "shingles"]
    dealt = sets.withColumn("chunk", _dealt("chunks"))
    if large:  # a part is named after one of its sets, which all its chunks share
        shared = sets.filter("chunks > 1 and set_id = root").withColumn("chunk", _all("chunks"))
        dealt = dealt.filter("chunks = 1 or set_id <> root").select(keys).union(shared.select(keys))
    groups = cut_lineage(_in_order(dealt.select(keys), ["root", "chunk"], _follow_links, "set_id long, group_id long").distinct())
    if not large:
        return groups
    known = sets.filter("chunks > 1").join(large_side(groups), "set_id").withColumn("asked", F.col("group_id") != F.col("root"))
    packs = small_side(known.filter("asked").groupBy("root").agg(F.ceil(F.sum(F.length("shingles")) / (8 * PART_SHINGLES)).alias("packs")))
    known = known.join(packs, "root")
    keys = ["root", "chunk", "pack", "asked", "group_id", "shingles"]
    asked = known.filter("asked").withColumn("pack", _dealt("packs")).withColumn("chunk", _all("chunks"))
    others = known.withColumn("asked", F.lit(False)).withColumn("chunk", _dealt("chunks")).withColumn("pack", _all("packs"))
    more = _in_order(asked.select(keys).union(others.select(keys)), ["root", "chunk", "pack"], _link_rest, "a long, b long")
    joined = connected_components(more).toDF("group_id", "end")
    return groups.join(large_side(joined), "group_id", "left").select("set_id", F.coalesce("end", "group_id").alias("group_id"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Two documents are linked if their sets of word pairs have a Jaccard similarity of at least 0.8;
    ``component_id`` is the smallest id that links lead to, and the document with that id is kept.
    A-Z count as a-z. A document of one word has that word as its set; one without words is linked
    with nothing. A row without an id joins the component of an equal set, but links no others, and
    is kept only if no id is in its component. Sets are compared by 64-bit hashes of their pairs.
    """
    texts = plain(docs, id_col, text_col)
    rows = cut_lineage(texts.mapInArrow(_describe, "doc_id long, n_shingles long, set_id long, signature binary"))
    sets = cut_lineage(rows.filter("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("signature").alias("signature")))
    parts = connected_components(candidate_edges(sets)).withColumnRenamed("node", "set_id")
    members = cut_lineage(sets.drop("signature").join(large_side(parts), "set_id"))
    chunks = small_side(members.groupBy("root").agg(F.ceil(F.sum("size") / PART_SHINGLES).alias("chunks")).filter("chunks > 1"))
    places = members.join(chunks, "root", "left").select("doc_id", "root", F.coalesce("chunks", F.lit(1)).alias("chunks"), "set_id")
    groups = confirm_links(texts, small_side(places))
    smallest = groups.join(large_side(members), "set_id").groupBy("group_id").agg(F.min("doc_id").alias("component_id"))
    joined = groups.join(small_side(smallest), "group_id").select("set_id", "component_id")
    known = sets.join(large_side(joined), "set_id", "left").select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return rows.join(large_side(known), "set_id", "left").select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near copies of every row of the ``documents`` table."""
    return near_copies(read_documents(spark, folder))

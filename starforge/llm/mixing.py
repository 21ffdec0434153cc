"""Mixing sources to target weights by weighted random order.

A source whose target is above its size is first taken whole, as often as it fits. The rest of
its target is drawn by Efraimidis-Spirakis sampling: each document gets an exponential key
divided by its quality weight, and documents are taken in key order until the budget is used up.

The order is never sorted in one place. Keys fall into ranges; the sizes of the ranges are summed
first, and running sums are only formed inside a range, so a source that holds a third of the
corpus is spread over as many tasks as it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from starforge.llm.words import cut_lineage, read_documents, small_side

MAX_REPEATS = 3
RANGE_ROWS = 4_000


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A quality weight from 0.05 to 1: the share of the text that is left without marks and digits."""
    left = F.length(F.translate(text, "0123456789#$%&*!|=+<>{}[]\\/_^~@", ""))
    return F.greatest(F.lit(0.05), F.coalesce(F.try_divide(left, F.length(text)), F.lit(1.0)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Adds ``target`` to one row per source with (source, source_size).

    Sources in order of their names, null last, weigh ``weights`` in turn and share the total by
    weight. No target exceeds MAX_REPEATS times its source; the excess goes to the others by
    weight. A source is at its limit exactly if the share left to it by the sources with a lower
    limit per weight reaches that limit.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * MAX_REPEATS
    before = Window.orderBy(F.col("ratio"), F.col("position")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weights_left = F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0))
    everything = Window.partitionBy()
    level = F.when(F.col("level") <= F.col("ratio"), F.col("level"))  # highest for the first source below its limit
    return (sizes.withColumn("position", position).withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("ratio", F.col("limit") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything)).withColumn("weights", F.sum("weight").over(everything))
            .withColumn("level", left / weights_left)
            .withColumn("level", F.max(level).over(everything))
            .withColumn("target", F.least(F.col("limit").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit").cast("double"))))
            .select("source", "position", "source_size", "source_rows", "target"))


def mix_sources(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                quality: Column | None = None) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document.

    ``size`` is the number of words, ``taken`` the number of words that the mix takes, repeats
    counted. The last document drawn from a source is taken in part, so each source gives its
    target rounded to a word. ``quality`` is a positive weight, by default the share of letters.
    The same ``seed`` gives the same mix. Empty documents are taken 0 times; a null source is a
    source of its own. Rows that repeat an id are taken one after the other.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 0.5) / F.lit(float(2**53))
    weight = letter_share(F.col(text_col)) if quality is None else F.greatest(quality.cast("double"), F.lit(1e-9))
    key = -F.log(uniform) / F.coalesce(weight, F.lit(1.0))
    rows = cut_lineage(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                   word_count(F.col(text_col)).alias("size"), key.alias("key")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    sources = small_side(source_targets(sizes))
    # 1 - exp(-key) spreads exponential keys evenly over the ranges and keeps their order.
    ranges = F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.col("source_rows") / RANGE_ROWS)).cast("long")
    ranged = rows.alias("r").join(sources.alias("s"), F.expr("r.source <=> s.source")).select(
        "doc_id", F.col("position").alias("source"), "size", "key", "source_size", "target", ranges.alias("range"))
    order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("source", "range").agg(F.sum("size").alias("n")).select(
        "source", "range", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    goal = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0).cast("long")
    part = goal - epochs * F.col("source_size") - F.col("offset") - F.col("before")
    return (ranged.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(offsets, ["source", "range"])
            .select("doc_id", "size", "source_size", "target",
                    (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), part))).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``, each as often as it is taken.

    A document that is taken in part stays whole if at least half of it is taken.
    """
    taken = mix_sources(docs, seed).select(F.col("doc_id").alias("__id"), F.round(F.try_divide("taken", "size")).cast("int").alias("__n"))
    taken = taken.filter("__n > 0").dropDuplicates(["__id"])
    return (docs.join(taken, F.col("doc_id") == F.col("__id"))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__n")))).select(*docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the ``documents`` table takes."""
    return mix_sources(read_documents(spark, folder))

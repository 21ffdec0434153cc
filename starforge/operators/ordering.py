"""Order-dependent operators that stay distributed.

A global window (``Window.orderBy`` without ``partitionBy``) moves every row to one task. The
numbering and ranking operators here instead range-partition the rows on the order, number
each range locally inside the same stage, cut the lineage with a reliable checkpoint so that
sampled range bounds and local positions are fixed, and add each range's offset from a table
with one row per partition. Ranks are found on the distinct values with their counts. Only the
per-partition counts (bounded by the partition count) are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from starforge.session import ensure_checkpoint_dir, shuffle_partitions

_PART = "__sf_part"
_POS = "__sf_pos"
_OFFSET = "__sf_offset"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep one whole row per key: the first row by ``order``.

    NULL keys form one group. Planned as a ``row_number() = 1`` filter, which Spark turns
    into a group limit on both sides of the shuffle, so a hot key sends at most one row per
    map task over the network.
    """
    w = Window.partitionBy(*keys).orderBy(*[_col(o) for o in order])
    rn = "__sf_rn"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def _local_positions(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or shuffle_partitions(spark)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # monotonically_increasing_id is (partition index << 33) + position within the partition,
    # evaluated right after the in-partition sort.
    tagged = ranged.select("*", F.spark_partition_id().alias(_PART),
                           F.monotonically_increasing_id().alias(_POS))
    return tagged.checkpoint(eager=True)


def _with_offsets(tagged: DataFrame) -> DataFrame:
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__sf_n"))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(_PART, (F.sum("__sf_n").over(running) - F.col("__sf_n")).alias(_OFFSET))
    # One row per partition: a size bound that does not grow with the data.
    return tagged.join(F.broadcast(offsets), _PART)


def _local(pos: str) -> Column:
    return F.col(pos) - F.shiftleft(F.col(_PART).cast("long"), 33)


def number_rows(df: DataFrame, order: Sequence[Column | str], id_col: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1..N without gaps in ``order``; ties take an arbitrary order.

    Use a unique order (add a tie-breaker) for repeatable numbers.
    """
    sort = [_col(o) for o in order]
    tagged = _with_offsets(_local_positions(df, sort, partitions))
    return tagged.withColumn(id_col, F.col(_OFFSET) + _local(_POS) + 1).drop(_PART, _POS, _OFFSET)


def rows_before(df: DataFrame, value: str, order: Column, partitions: int | None = None) -> DataFrame:
    """(``value``, ``rows_before``) for each distinct value: how many rows of ``df`` come strictly before it in ``order``.

    Rows are counted per value before anything is sorted, so a value that most rows share takes
    no more room in a task than any other.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__sf_n")).repartitionByRange(partitions or shuffle_partitions(spark), order)
    tagged = counts.withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)
    sums = tagged.groupBy(_PART).agg(F.sum("__sf_n").alias("__sf_sum"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(_PART, F.coalesce(F.sum("__sf_sum").over(earlier), F.lit(0)).alias(_OFFSET))
    within = Window.partitionBy(_PART).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a size bound that does not grow with the data.
    return tagged.join(F.broadcast(offsets), _PART).select(value, (F.col(_OFFSET) + F.coalesce(F.sum("__sf_n").over(within), F.lit(0))).alias("rows_before"))


def rank_by(df: DataFrame, value: str, rank_col: str, descending: bool = True,
            partitions: int | None = None) -> DataFrame:
    """SQL ``rank()`` over ``value``: 1 + rows strictly before; ties share; NULLs rank last."""
    v = F.col(value)
    before = rows_before(df, value, v.desc_nulls_last() if descending else v.asc_nulls_last(), partitions)
    ranks = before.select(v.alias("__sf_value"), (F.col("rows_before") + 1).alias(rank_col))
    return df.join(ranks, v.eqNullSafe(F.col("__sf_value"))).drop("__sf_value")


def top_k(df: DataFrame, k: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``k`` rows in ``order``: a per-partition top-k merged once (no full sort)."""
    return df.orderBy(*[_col(o) for o in order]).limit(k)

"""Revenue per sale date, with the sales that arrive after their day closed counted apart.

The watermark is the latest send time seen so far, less an allowed delay. A sale date closes when the
watermark reaches the next midnight UTC. Spark's own watermark drops late rows and moves only between
micro-batches; here it moves with every message, and a late sale is labelled, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starforge.session import shuffle_partitions
from starforge.sources.messages import decoded_messages
from starforge.streaming.star import BatchTables, fact_converts, fact_present, fact_values

_DAY_MICROS = 86_400_000_000


class LateSales(BatchTables):
    """Sums per sale date, one partial sum per micro-batch, and the watermark after each batch."""

    def __init__(self, spark: SparkSession, root: str, allowed_delay_seconds: int = 0):
        super().__init__(spark, root)
        self.delay = allowed_delay_seconds * 1_000_000

    def _with_watermark(self, batch: DataFrame, earlier: int | None) -> DataFrame:
        """``batch`` with the latest send time up to each message, in microseconds.

        Messages are cut into ranges of ``msg_seq``, and each range starts from the latest time of those before it.
        """
        ranged = batch.repartitionByRange(shuffle_partitions(self.spark), "msg_seq")
        ranged = ranged.select("*", F.unix_micros("msg_ts").alias("sent"), F.spark_partition_id().alias("range")).checkpoint()
        before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        ranges = ranged.groupBy("range").agg(F.max("sent").alias("latest"))  # one row per partition
        starts = ranges.select("range", F.greatest(F.max("latest").over(before), F.lit(earlier).cast("long")).alias("start"))
        upto = Window.partitionBy("range").orderBy("msg_seq")
        return ranged.join(F.broadcast(starts), "range").withColumn("watermark", F.greatest("start", F.max("sent").over(upto))).drop("range", "start")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        log = self._earlier("watermark", batch_id)
        earlier = None if log is None else log.agg(F.max("watermark")).first()[0]
        placed = self._with_watermark(batch, earlier).checkpoint()
        sales = decoded_messages(placed, ("watermark",)).filter(fact_present()).filter(fact_converts()).select("watermark", *fact_values())
        late = F.col("watermark") - self.delay >= (F.unix_date("sale_date").cast("long") + 1) * _DAY_MICROS
        sums = sales.withColumn("late", late).groupBy("sale_date").agg(
            F.count_if(~F.col("late")).alias("on_time_count"), F.sum(F.when(~F.col("late"), F.col("total_amount"))).alias("on_time_revenue"),
            F.count_if("late").alias("late_count"), F.sum(F.when(F.col("late"), F.col("total_amount"))).alias("late_revenue"))
        self._write(sums, "sales_by_date", batch_id)
        self._write(placed.agg(F.max("watermark").alias("watermark")), "watermark", batch_id)

    def by_date(self) -> DataFrame:
        """One row per sale date with sales: numbers and revenue of sales on time and of late ones."""
        rows = self.spark.read.parquet(self.path("sales_by_date"))
        return rows.groupBy("sale_date").agg(*(
            F.sum(c).cast("decimal(20,2)" if c.endswith("revenue") else "long").alias(c)
            for c in ("on_time_count", "on_time_revenue", "late_count", "late_revenue")))

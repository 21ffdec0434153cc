"""Every version of a product, with the time in which it was valid.

History follows send time. A message that arrives late takes its place in the past: it can split a
version, move its start or add one, so the versions of the products in a micro-batch are worked
out anew from their stored messages. Products that a batch does not mention are not touched.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, functions as F

from starforge.operators.ordering import number_rows
from starforge.sources.messages import decoded_messages
from starforge.streaming.star import PRODUCT, BatchTables, spec

_VERSION = ["product_id", "product_name", "product_category", "product_price"]


def _first_sent(messages: DataFrame) -> DataFrame:
    """Of a product's messages with one send time, the first delivered; redeliveries thus change nothing."""
    return messages.groupBy("product_id", "msg_ts").agg(F.min_by(F.struct(*_VERSION[1:], "msg_seq"), "msg_seq").alias("r")).select(
        "product_id", "msg_ts", "r.*")


def _with_neighbour(rows: DataFrame, step: int, columns: dict[str, Column]) -> DataFrame:
    """``rows``, numbered in ``n``, with values of the row ``step`` places on; joined by number, so no product fills a task."""
    other = rows.select((F.col("n") - step).alias("n"), *(value.alias(name) for name, value in columns.items()))
    return rows.join(other, "n", "left")


def product_versions(messages: DataFrame) -> DataFrame:
    """(product_id, name, category, price, valid_from, valid_to): each longest run of equal values in send order."""
    order = ["product_id", "msg_ts"]
    sent = number_rows(_first_sent(messages), order, "n")
    before = _with_neighbour(sent, -1, {f"__{c}": F.col(c) for c in _VERSION})
    same = functools.reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in _VERSION])
    starts = number_rows(before.filter(~same).select(*_VERSION, "msg_ts"), order, "n")
    after = _with_neighbour(starts, 1, {"__id": F.col("product_id"), "__ts": F.col("msg_ts")})
    return after.select(*_VERSION, F.col("msg_ts").alias("valid_from"), F.when(F.col("__id") == F.col("product_id"), F.col("__ts")).alias("valid_to"))


class ProductHistory(BatchTables):
    """The messages that count for history, and the versions of the products that each micro-batch changed."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        product = spec(PRODUCT)
        decoded = decoded_messages(batch, ("msg_seq", "msg_ts"))
        new = decoded.filter(product.present).filter(product.converts).select(*(v.alias(n) for n, v in product.values), "msg_ts", "msg_seq")
        self._write(_first_sent(new), "product_messages", batch_id)
        new = self._written("product_messages", batch_id)
        earlier = self._earlier("product_messages", batch_id)
        if earlier is not None:
            new = new.unionByName(earlier.join(new.select("product_id").distinct(), "product_id", "left_semi"))
        self._write(product_versions(new), "product_versions", batch_id)

    def versions(self) -> DataFrame:
        """All versions of all products; the last one of a product has no ``valid_to``."""
        rows = self.spark.read.parquet(self.path("product_versions"))
        newest = rows.groupBy("product_id").agg(F.max("batch_id").alias("batch_id"))
        return rows.join(newest, ["product_id", "batch_id"]).select(*_VERSION, "valid_from", "valid_to")

"""One identity per customer across source ids and emails.

The snowflake warehouse keys customers by email, the streaming tables by source id. Neither is
enough alone: people change their email, and accounts share one. An id and an email on the same
sale denote the same customer, and so do identifiers joined through any chain of such sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.operators.components import connected_components
from starforge.session import ensure_checkpoint_dir
from starforge.sources.tables import read_raw_sales


def resolve_identities(sales: DataFrame, id_col: str = "sale_customer_id", email_col: str = "customer_email") -> DataFrame:
    """(kind, identifier, master_id): every customer id and email with the identity it belongs to.

    ``kind`` is ``customer_id`` or ``email``. ``master_id`` is the customer's lowest id, or the lowest
    email of a customer without one. A null id and a null or empty email identify nobody; emails are
    compared as exact text.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    email = F.when(F.col(email_col) != "", F.col(email_col))
    seen = sales.select(F.col(id_col).cast("long").alias("id"), email.alias("email")).distinct().checkpoint()
    # Ids and emails share one column, told apart by their first letter.
    id_node, email_node = F.concat(F.lit("i"), F.col("id").cast("string")), F.concat(F.lit("e"), F.col("email"))
    roots = connected_components(seen.filter("id is not null and email is not null").select(id_node.alias("a"), email_node.alias("b")))
    nodes = (seen.select("id", F.lit(None).cast("string").alias("email"), id_node.alias("node"))
             .union(seen.select(F.lit(None).cast("long"), "email", email_node)).filter("node is not null").distinct())
    rooted = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    masters = rooted.groupBy("root").agg(F.coalesce(F.min("id").cast("string"), F.min("email")).alias("master_id"))
    return rooted.join(masters, "root").select(
        F.when(F.col("id").isNotNull(), "customer_id").otherwise("email").alias("kind"),
        F.coalesce(F.col("id").cast("string"), "email").alias("identifier"), "master_id")


def customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The identities behind all customer ids and emails of the raw sales."""
    return resolve_identities(read_raw_sales(spark, folder))

"""Storing warehouse tables as Parquet under a namespace folder, by table name.

A namespace is a folder; each table is a sub-folder holding Parquet files. Writes apply a
declared schema (``DataFrame.to``), so a column that drifted in type or order fails loudly
instead of landing silently, and accept Spark's save modes: ``overwrite`` replaces an earlier
table, ``ignore`` leaves an existing table alone, ``error`` refuses to replace it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def create_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace folder if absent (a no-op when it exists)."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(namespace)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)


def table_location(namespace: str, name: str) -> str:
    return f"{namespace.rstrip('/')}/{name}"


def write_table(df: DataFrame, namespace: str, name: str, schema: T.StructType | None = None,
                mode: str = "overwrite", sort_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as table ``name``; ``sort_by`` clusters rows within files for pruning."""
    out = df.to(schema) if schema is not None else df
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    location = table_location(namespace, name)
    out.write.mode(mode).parquet(location)
    return location


def read_table(spark: SparkSession, namespace: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_location(namespace, name))


def stored_copy(df: DataFrame, namespace: str, name: str) -> DataFrame:
    """``df``, written as table ``name`` and read back.

    Spark then plans with the size of the files. The estimated size of a join is the product of its
    sides, and a checkpoint keeps that estimate: in a loop of joins the number itself would outgrow memory.
    """
    write_table(df, namespace, name)
    return read_table(df.sparkSession, namespace, name, df.schema)

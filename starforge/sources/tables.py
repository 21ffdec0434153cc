"""Reading the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.schemas import CSV_LINES_SCHEMA, MESSAGE_SCHEMA, RAW_SALES_SCHEMA


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def table_version(spark: SparkSession, folder: str, name: str) -> tuple:
    """Changes when any file of the table does: a digest of their paths, sizes and modification times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(folder, name))
    return tuple(files.agg(F.count("path"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def read_raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The typed sale records (``pet_sales``) with their declared schema."""
    return spark.read.schema(RAW_SALES_SCHEMA).parquet(table_path(folder, "pet_sales"))


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV drop folder as (file_name, line_no, line) rows (``sale_csv_lines``)."""
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(table_path(folder, "sale_csv_lines"))


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The sales topic as delivered (``sale_messages``)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(folder, "sale_messages"))

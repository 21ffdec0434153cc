"""Adding newly dropped sales files to a stored snowflake warehouse.

A full build numbers every key anew. Here an id once given stays, so reports and exports that hold
it remain valid. Each run reads only the files that the load log does not list, and writes under its
own ``run=N`` folders:

- ``load_log``: one row per file of the run. It is written last and commits the run: tables of a run
  without a log are ignored, and the next run replaces them;
- the dimensions, whole: earlier survivors merged with the best new row of each key, where the same
  preference decides as in a full build;
- ``fact_sales`` and ``quarantine``: only the run's own rows.
"""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.functions.dates import parse_sale_date
from starforge.operators.ordering import number_rows
from starforge.plans.dimensions import CUSTOMER, ENTITY_SPECS, PRODUCT, SELLER, SNOWFLAKE, STORE, SUPPLIER, DimensionSpec, date_attributes
from starforge.plans.facts import FACT_COLUMNS, resolved_sales
from starforge.plans.warehouse import Warehouse
from starforge.session import ensure_checkpoint_dir
from starforge.sources import csv_folder

ARRIVAL = ("source_file", "source_line")
#: Log columns and the tables whose new rows they count
ADDED = {"customers_added": CUSTOMER, "sellers_added": SELLER, "products_added": PRODUCT, "stores_added": STORE, "suppliers_added": SUPPLIER}
LOG_COLUMNS = ("file_name", "file_order", *ADDED, "dates_added", "sales_added", "rejected")
_LOG_SCHEMA = "file_name string, file_order int, " + ", ".join(f"{c} long" for c in LOG_COLUMNS[2:]) + ", run int"


class IncrementalWarehouse:
    """A snowflake warehouse under ``root`` that grows by files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        ensure_checkpoint_dir(spark)

    def _runs(self, table: str, last: int) -> DataFrame | None:
        """All rows that committed runs wrote to ``table``."""
        return self.spark.read.option("basePath", f"{self.root}/{table}").parquet(*[f"{self.root}/{table}/run={n}" for n in range(1, last + 1)]) if last else None

    def _stored(self, table: str, run: int) -> DataFrame | None:
        return self.spark.read.parquet(f"{self.root}/{table}/run={run}") if run else None

    def _write(self, df: DataFrame, table: str, run: int) -> DataFrame:
        path = f"{self.root}/{table}/run={run}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def last_run(self) -> int:
        """The newest committed run, 0 if there is none. Runs are numbered without gaps."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/load_log/run=*/_SUCCESS")
        return len(path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path) or [])

    def log(self) -> DataFrame:
        """One row per loaded file: its place in the order, and what it added to each table."""
        found = self._runs("load_log", self.last_run())
        return (self.spark.createDataFrame([], _LOG_SCHEMA) if found is None else found).select(*LOG_COLUMNS)

    # -- one run ------------------------------------------------------------------------------

    def load_new_files(self, drop_folder: str, max_files: int | None = None) -> int:
        """Load the sales files that the log does not list, at most ``max_files`` in name order; returns their number."""
        last = self.last_run()
        run, log = last + 1, self.log()
        waiting = csv_folder.discover(self.spark, drop_folder).join(log.select("file_name"), "file_name", "left_anti").orderBy("file_name")
        # Names only, of which Spark lists as many itself to plan the scan.
        names = [r.file_name for r in (waiting.limit(max_files) if max_files else waiting).select("file_name").collect()]
        if not names:
            return 0
        rows, rejected = csv_folder.load_typed(self.spark, [f"{drop_folder.rstrip('/')}/{name}" for name in names])
        rows = self._write(rows, "loaded", run)
        rejected = self._write(rejected, "quarantine", run)
        merges = {spec.table: functools.partial(self._merge, rows, spec, run) for spec in ENTITY_SPECS} | {"dim_date": functools.partial(self._merge_dates, rows, run)}
        with ThreadPoolExecutor(max_workers=len(merges)) as pool:  # independent tables, whose stages share the executors
            jobs = {table: pool.submit(inheritable_thread_target(merge)) for table, merge in merges.items()}
            added = {table: job.result() for table, job in jobs.items()}
        stored = self._tables(run)
        facts = resolved_sales(rows, stored, stored["dim_date"], carry=("id", *ARRIVAL))
        numbered = number_rows(facts, ["sale_date", F.col("id").asc_nulls_first(), *ARRIVAL], "__n")
        earlier = log.agg(F.coalesce(F.sum("sales_added"), F.lit(0))).first()[0]
        facts = self._write(numbered.select((F.col("__n") + earlier).alias("sale_id"), *FACT_COLUMNS, "source_file"), "fact_sales", run)
        counts = {column: added[spec.table] for column, spec in ADDED.items()} | {"dates_added": added["dim_date"], "sales_added": facts, "rejected": rejected}
        first = log.count()
        files = self.spark.createDataFrame([(name, first + i) for i, name in enumerate(names, 1)], "file_name string, file_order int")
        for column, new in counts.items():
            per_file = new.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias(column))
            files = files.join(per_file, "file_name", "left").fillna(0, [column])
        self._write(files.select(*LOG_COLUMNS), "load_log", run)
        return len(names)

    def _merge(self, rows: DataFrame, spec: DimensionSpec, run: int) -> DataFrame:
        """Store the dimension with the new rows; returns (key, source_file) of new keys with the first file that holds them."""
        extra = ["supplier_name"] if spec is PRODUCT else []
        columns = list(dict.fromkeys([*spec.attributes, spec.prefer, *extra, *ARRIVAL]))
        order = F.struct(F.col(spec.prefer).isNull(), spec.prefer, *ARRIVAL)
        new = rows.select(*columns, F.lit(None).cast("long").alias(spec.id_col)).filter(F.col(spec.key).isNotNull())
        return self._store(new, spec.table, spec.key, spec.id_col, run, order, columns)

    def _merge_dates(self, rows: DataFrame, run: int) -> DataFrame:
        dates = rows.select(parse_sale_date("sale_date").alias("sale_date"), *ARRIVAL, F.lit(None).cast("long").alias("date_id"))
        return self._store(dates.filter("sale_date is not null"), "dim_date", "sale_date", "date_id", run, F.struct(*ARRIVAL), ["sale_date", *ARRIVAL])

    def _store(self, new: DataFrame, table: str, key: str, id_col: str, run: int, order: Column, columns: list[str]) -> DataFrame:
        earlier = self._stored(table, run - 1)
        every = new if earlier is None else new.unionByName(earlier.select(*new.columns))
        # One aggregate picks the survivor, the id given before and the first file; it combines before the shuffle.
        merged = every.groupBy(F.col(key).alias("__key")).agg(
            F.min_by(F.struct(*columns), order).alias("row"), F.max(id_col).alias(id_col), F.min("source_file").alias("first_file")).checkpoint()
        highest = 0 if earlier is None else earlier.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
        fresh = number_rows(merged.filter(F.col(id_col).isNull()).drop(id_col), ["__key"], "__n").withColumn(id_col, F.col("__n") + highest)
        kept = merged.filter(F.col(id_col).isNotNull())
        self._write(kept.select("row.*", id_col).unionByName(fresh.select("row.*", id_col)), table, run)
        return fresh.select("__key", F.col("first_file").alias("source_file"))

    # -- reading ------------------------------------------------------------------------------

    def _tables(self, run: int) -> dict[str, DataFrame]:
        stored = {spec.table: self._stored(spec.table, run) for spec in ENTITY_SPECS}
        suppliers = stored["dim_supplier"].select("supplier_name", "supplier_id")
        stored["dim_product"] = stored["dim_product"].join(suppliers, "supplier_name", "left")
        tables = {spec.table: stored[spec.table].select(spec.id_col, *spec.attributes, *(["supplier_id"] if spec is PRODUCT else [])) for spec in ENTITY_SPECS}
        return tables | {"dim_date": date_attributes(self._stored("dim_date", run), SNOWFLAKE)}

    def warehouse(self) -> Warehouse:
        """The seven tables as of the last committed run."""
        last = self.last_run()
        if not last:
            raise ValueError(f"no files have been loaded into {self.root}")
        return Warehouse(raw=None, fact_sales=self._runs("fact_sales", last).select("sale_id", *FACT_COLUMNS), **self._tables(last))

    def quarantine(self) -> DataFrame:
        return self._runs("quarantine", self.last_run()).drop("run")


def load_in_runs(spark: SparkSession, drop_folder: str, root: str, max_files: int | None = None) -> DataFrame:
    """Load everything in the drop folder, ``max_files`` a run, and return the load log."""
    warehouse = IncrementalWarehouse(spark, root)
    while warehouse.load_new_files(drop_folder, max_files):
        pass
    return warehouse.log()

"""Reading a drop folder of CSV sales files.

A sales file is named ``MOCK_DATA*.csv`` (case-sensitive); its first line is a header of
field names and each following record holds one sale. Fields are quoted when they contain a
comma, a quote, a line break or outer spaces, or are empty text; inside quotes a doubled quote
is one quote and line breaks continue the record. An unquoted empty field is missing.

The reader keeps each record's file and first physical line, which Spark's CSV source does not
expose, so it works in three Spark steps:

1. the picked files are read with the splittable line reader, so a large file spreads over
   many tasks; each line keeps its file split and its position inside the split;
2. a record starts on a line before which the file has an even number of quote characters.
   Lines and quotes are counted per split, the splits of a file are chained through a small
   table of one row per split, and every line learns its line number and the first line of
   its record; a record on one line is complete as it stands, and only the lines of records
   spanning several lines are grouped back together;
3. each record is counted (commas outside quoted sections) and parsed with ``from_csv``.

Everything runs in the JVM; no record passes through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from starforge.functions.numbers import decimal_from_text, int_from_text
from starforge.operators.evaluation import with_column_once
from starforge.operators.ordering import number_rows
from starforge.schemas import SALE_FIELDS, SALE_NAMES, T
from starforge.session import ensure_checkpoint_dir

SALES_PREFIX = "MOCK_DATA"
SALES_SUFFIX = ".csv"
# A quoted section: a quote, then any text in which quotes only appear doubled, then a quote.
UNCLOSED = -1  # number of fields of a line in quotes that the file does not close
QUOTED_SECTION = r'"[^"]*(?:""[^"]*)*"'
# Stands for "missing" while parsing, so that a quoted empty field stays empty text.
_MISSING = "\u0000"


def _name_of(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def _picked(name: Column) -> Column:
    return name.startswith(SALES_PREFIX) & name.endswith(SALES_SUFFIX)


def discover(spark: SparkSession, folder: str) -> DataFrame:
    """The sales files of ``folder`` with ``file_order`` 1..N in code-point order of their names.

    Only the listing is read (no file contents). A folder without sales files gives no rows.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", f"{SALES_PREFIX}*{SALES_SUFFIX}")
               .load(folder).select(_name_of(F.col("path")).alias("file_name")))
    picked = listing.filter(_picked(F.col("file_name"))).distinct()
    return number_rows(picked, ["file_name"], "file_order").select("file_name", F.col("file_order").cast("int").alias("file_order"))


def physical_lines(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """(file_name, block_start, seq, line) for every line of every sales file of a folder or list of paths.

    Files are read with Spark's splittable line reader, so one large file is spread over many
    tasks like any other input. ``block_start`` is the byte offset of the file split that holds
    the line and ``seq`` grows with the line's position inside its split; ``records`` turns
    the two into line numbers. Lines end at a line feed only.
    """
    scan = (spark.read.option("lineSep", "\n").option("pathGlobFilter", f"{SALES_PREFIX}*{SALES_SUFFIX}")
            .text(folder))
    # The scan reports file names URL-encoded; "+" is a plain character in them.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    lines = scan.select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("block_start"),
                        F.monotonically_increasing_id().alias("seq"), F.col("value").alias("line"))
    return lines.filter(_picked(F.col("file_name")))


def records(lines: DataFrame) -> DataFrame:
    """Join physical lines into CSV records: (file_name, source_line, record, field_count).

    A record starts on a line before which its file holds an even number of quote characters.
    Counting lines and quotes is done per file split (a window bounded by the split size), and
    the splits of a file are chained through a table with one row per split, so no task ever
    holds a whole file. Each line then carries its record's first line number, and the lines of
    records spanning several lines are grouped back together. If a file ends inside quotes, each line
    of its last record is returned alone, with ``UNCLOSED`` for its number of fields.
    """
    quotes = F.length("line") - F.length(F.regexp_replace("line", '"', ""))
    split_key = ["file_name", "block_start"]
    in_split = Window.partitionBy(*split_key).orderBy("seq")
    upto = in_split.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.coalesce(F.sum("q").over(in_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    local = (lines.withColumn("q", quotes)
             .withColumn("idx", F.row_number().over(in_split).cast("long"))
             .withColumn("even", (before % 2) == 0))
    # The line that starts the latest record so far, under each parity of the quotes before the
    # split: with an even count a line starts a record when ``even``, with an odd count when not.
    local = (local.withColumn("last_if_even", F.max(F.when(F.col("even"), F.col("idx"))).over(upto))
             .withColumn("last_if_odd", F.max(F.when(~F.col("even"), F.col("idx"))).over(upto)))

    # One row per file split: its lines, quotes and latest record starts, chained in file order.
    splits = local.groupBy(*split_key).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("q").alias("n_quotes"),
        F.max(F.when(F.col("even"), F.col("idx"))).alias("split_last_even"),
        F.max(F.when(~F.col("even"), F.col("idx"))).alias("split_last_odd"))
    by_file = Window.partitionBy("file_name").orderBy("block_start")
    earlier = by_file.rowsBetween(Window.unboundedPreceding, -1)
    chained = (splits.withColumn("lines_before", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)))
               .withColumn("odd_before", F.coalesce(F.sum("n_quotes").over(earlier), F.lit(0)) % 2 == 1))
    last_start = F.when(F.col("odd_before"), F.col("split_last_odd")).otherwise(F.col("split_last_even"))
    chained = chained.withColumn("split_last_start", F.col("lines_before") + last_start)
    chained = chained.select(*split_key, "lines_before", "odd_before",
                             F.max("split_last_start").over(earlier).alias("carried_start"))

    placed = local.join(chained, split_key)
    own_start = F.when(F.col("odd_before"), F.col("last_if_odd")).otherwise(F.col("last_if_even"))
    ensure_checkpoint_dir(lines.sparkSession)
    # Stored once: headers, records on one line and records over several lines are all read from it.
    assigned = placed.select(
        "file_name", (F.col("lines_before") + F.col("idx")).alias("line_no"), "line", "q",
        F.coalesce(F.col("lines_before") + own_start, F.col("carried_start")).alias("source_line")).checkpoint()
    # A line that starts a record and holds an even number of quotes is the whole record, which
    # is the usual case; only the lines of records that span several lines are shuffled to be
    # joined back together.
    whole = F.coalesce((F.col("source_line") == F.col("line_no")) & (F.col("q") % 2 == 0), F.lit(False))
    single = assigned.filter(whole).select("file_name", "source_line", F.col("line").alias("record"))
    grouped = assigned.filter(~whole).groupBy("file_name", "source_line").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"), (F.sum("q") % 2 == 1).alias("open"))
    text = F.array_join(F.transform("parts", lambda p: p["line"]), "\n")
    out = single.unionByName(grouped.filter("not open").select("file_name", "source_line", text.alias("record")))
    unquoted = F.regexp_replace("record", QUOTED_SECTION, "")
    out = out.withColumn("field_count", F.size(F.split(unquoted, ",", -1)))
    # Where a file ends inside quotes, nobody knows where the record should have ended.
    lost = grouped.filter("open").select("file_name", F.inline("parts"))
    return out.unionByName(lost.select("file_name", F.col("line_no").alias("source_line"), F.col("line").alias("record"), F.lit(UNCLOSED).alias("field_count")))


def _parse(record: Column, width: int) -> Column:
    schema = ", ".join(f"f{i} string" for i in range(width))
    # The parser allocates its read buffer for every record it parses; the default of one
    # million characters turns each row into megabytes of garbage. Longer records still parse
    # whole: the buffer is refilled, it does not cap the record.
    return F.from_csv(record, schema, {"nullValue": _MISSING, "escape": '"', "quote": '"',
                                       "ignoreLeadingWhiteSpace": "false",
                                       "ignoreTrailingWhiteSpace": "false",
                                       "inputBufferSize": "8192"})


def _fields(parsed: str, width: int) -> list[Column]:
    return [F.col(parsed)[f"f{i}"] for i in range(width)]


def _split_header(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first record of each file is its header."""
    header = recs.filter(F.col("source_line") == 1)
    body = recs.filter(F.col("source_line") > 1)
    return header, body


def records_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, source_line, fields) of every record that has as many fields as its file's header.

    ``fields`` maps the names of the file's own header, in its order, to text; empty fields,
    quoted or not, are empty text. Of columns with the same name, the last one counts. Records
    with another field count are left out.
    """
    header, body = _split_header(records(physical_lines(spark, folder)))
    width = header.agg(F.max("field_count")).first()[0] or 1
    names = F.slice(F.array(*[F.coalesce(c, F.lit("")) for c in _fields("h", width)]), 1, F.col("field_count"))
    places = F.transform("names", lambda name, i: F.struct(name.alias("name"), i.alias("at")))
    last = F.filter(places, lambda p: ~F.exists(places, lambda q: (q["name"] == p["name"]) & (q["at"] > p["at"])))
    heads = (header.withColumn("h", _parse(F.col("record"), width)).withColumn("names", names)
             .select("file_name", F.col("field_count").alias("header_count"), last.alias("columns")))
    joined = body.join(heads, "file_name").filter(F.col("field_count") == F.col("header_count"))
    parsed = with_column_once(joined, "p", _parse(F.col("record"), width))
    values = F.array(*[F.coalesce(c, F.lit("")) for c in _fields("p", width)])
    fields = F.map_from_arrays(F.col("columns")["name"], F.transform(F.col("columns")["at"], lambda i: F.get("values", i)))
    # Inside the function below, the array would be built again for each of its own fields.
    return with_column_once(parsed, "values", values).select(F.col("file_name").alias("source_file"), "source_line", fields.alias("fields"))


def read_text_by_header(spark: SparkSession, folder: str, names: Sequence[str] = SALE_NAMES) -> DataFrame:
    """The columns ``names`` of every record as text, bound by its file's header.

    A column that a file lacks is empty text. See ``records_by_header``.
    """
    recs = with_column_once(records_by_header(spark, folder), "m", F.col("fields"))
    return recs.select("source_file", "source_line", *[F.coalesce(F.element_at("m", n), F.lit("")).alias(n) for n in names])


def _convert(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, converts) for a text field; an empty or missing field is NULL and passes."""
    present = text.isNotNull() & (text != "")
    if isinstance(dtype, T.IntegerType):
        value = int_from_text(text)
    elif isinstance(dtype, T.DecimalType):
        value = decimal_from_text(text, dtype.precision, dtype.scale)
    else:
        return text, F.lit(True)
    return F.when(present, value), ~present | value.isNotNull()


def load_typed(spark: SparkSession, folder: str | list[str], strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed positional load of every sales record: (rows, quarantine).

    Fields bind by position to the 50 declared names and types. A record with another field
    count, or with a numeric field that is neither empty nor convertible, goes to the
    quarantine with its file, first line and reason. With ``strict`` the job fails on the
    first such record instead, as a bulk load does.
    """
    recs = records(physical_lines(spark, folder))
    _, body = _split_header(recs)
    width = len(SALE_FIELDS)
    # The checks of many fields below read the parse; it is computed once per record.
    parsed = with_column_once(body, "p", F.when(F.col("field_count") == width, _parse(F.col("record"), width)))
    typed, checks = [], []
    for i, (name, dtype) in enumerate(SALE_FIELDS):
        value, ok = _convert(F.col("p")[f"f{i}"], dtype)
        typed.append(value.alias(name))
        if dtype != T.StringType():
            checks.append(F.when(~ok, F.lit(name)))
    bad_fields = F.filter(F.array(*checks), lambda x: x.isNotNull())
    reason = (F.when(F.col("field_count") == UNCLOSED, F.lit("in a quoted field that never ends")).when(F.col("field_count") != width,
                     F.concat(F.lit("expected 50 fields, found "), F.col("field_count").cast("string")))
              .when(F.size("bad") > 0, F.concat(F.lit("not a number: "), F.array_join("bad", ", "))))
    staged = parsed.select("file_name", "source_line", "record", F.col("field_count"),
                           bad_fields.alias("bad"), *typed).withColumn("reason", reason)
    if strict:
        staged = staged.withColumn("reason", F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("malformed record "), F.col("file_name"), F.lit(":"),
                                   F.col("source_line").cast("string"), F.lit(": "), F.col("reason")))))
    rows = staged.filter(F.col("reason").isNull()).select(
        F.col("file_name").alias("source_file"), "source_line", *SALE_NAMES)
    quarantine = staged.filter(F.col("reason").isNotNull()).select(
        F.col("file_name").alias("source_file"), "source_line", F.col("record").alias("raw_record"), "reason")
    return rows, quarantine


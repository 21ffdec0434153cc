"""The CSV drop-folder reader on small files built here, checked against Python's csv module."""

from __future__ import annotations

import csv
import io
import json
import os
import tempfile

from pyspark.sql import functions as F
from starforge.schemas import SALE_NAMES
from starforge.sources import csv_folder


def _record(i: int, **over) -> list[str]:
    row = {n: f"{n[:4]}{i}" for n in SALE_NAMES}
    row.update(id=str(i), customer_age="30", product_price="1.50", product_quantity="4", sale_customer_id="7",
               sale_seller_id="8", sale_product_id="9", sale_quantity="2", sale_total_price="3.00",
               product_weight="0.50", product_rating="4.5", product_reviews="12", sale_date="3/7/2021")
    row.update(over)
    return [row[n] for n in SALE_NAMES]


QUOTED_EMPTY = "<quoted-empty>"


def _write(folder: str, name: str, header: list[str], rows: list[list[str]]) -> None:
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n", quoting=csv.QUOTE_MINIMAL)
    w.writerow(header)
    for r in rows:
        w.writerow(r)
    text = buf.getvalue().replace(QUOTED_EMPTY, '""')
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def _folder() -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    tricky = [
        _record(1, product_description='says "hi", then\nbreaks a line'),
        _record(2, customer_first_name=QUOTED_EMPTY, store_city=QUOTED_EMPTY, customer_last_name=""),
        _record(3, customer_first_name="Ünïcødé 日本"),
        _record(4, product_price="abc"),
        _record(5, product_description="a,b,c\n\nend"),
    ]
    _write(folder, "MOCK_DATA (1).csv", SALE_NAMES, tricky)
    ragged = _record(6)[:-1]
    _write(folder, "MOCK_DATA.csv", SALE_NAMES, [_record(7), ragged, _record(8) + ["extra"]])
    reordered = list(reversed(SALE_NAMES))
    _write(folder, "MOCK_DATA (2).csv", reordered, [list(reversed(_record(9)))])
    for other in ("other_1.csv", "MOCK_DATA (3).csv.bak", "mock_data (4).csv"):
        _write(folder, other, SALE_NAMES, [_record(99)])
    return folder


def test_discover_picks_sales_files_in_name_order(spark):
    got = [tuple(r) for r in csv_folder.discover(spark, _folder()).orderBy("file_order").collect()]
    assert got == [("MOCK_DATA (1).csv", 1), ("MOCK_DATA (2).csv", 2), ("MOCK_DATA.csv", 3)]


def test_discover_empty_folder(spark):
    assert csv_folder.discover(spark, tempfile.mkdtemp(prefix="csv-empty-")).count() == 0


def test_text_records_match_python_csv(spark):
    folder = _folder()
    got = csv_folder.read_text_by_header(spark, folder)
    expected = []
    for name in ("MOCK_DATA (1).csv", "MOCK_DATA (2).csv", "MOCK_DATA.csv"):
        with open(os.path.join(folder, name), encoding="utf-8", newline="") as f:
            rows = list(csv.reader(f))
        header = rows[0]
        for r in rows[1:]:
            if len(r) == len(header):
                d = dict(zip(header, r))
                expected.append(tuple(d[n] for n in SALE_NAMES))
    have = sorted(tuple(r) for r in got.select(*SALE_NAMES).collect())
    assert have == sorted(expected)
    lines = {(r.source_file, r.source_line) for r in got.select("source_file", "source_line").collect()}
    assert ("MOCK_DATA (1).csv", 4) in lines  # after a record spanning lines 2-3


def test_typed_load_quarantines_and_keeps_empty_text(spark):
    rows, quarantine = csv_folder.load_typed(spark, _folder())
    reasons = {(r.source_file, r.source_line): r.reason for r in quarantine.collect()}
    assert any("not a number: product_price" in v for v in reasons.values())
    assert any("found 49" in v for v in reasons.values()) and any("found 51" in v for v in reasons.values())
    two = rows.filter(F.col("id") == 2).first()
    assert two.customer_first_name == "" and two.store_city == "" and two.customer_last_name is None
    one = rows.filter(F.col("id") == 1).first()
    assert one.product_description == 'says "hi", then\nbreaks a line'
    assert one.product_price is not None and str(one.product_rating) == "4.5"


def test_strict_load_fails_on_a_malformed_record(spark):
    import pytest
    rows, _ = csv_folder.load_typed(spark, _folder(), strict=True)
    with pytest.raises(Exception):
        rows.count()


def _expected_with_lines(folder: str, name: str) -> list[tuple]:
    """(first line, fields) of every record of a file whose field count matches its header."""
    with open(os.path.join(folder, name), encoding="utf-8", newline="") as f:
        reader = csv.reader(f)
        out, start = [], 1
        header = next(reader)
        start = reader.line_num + 1
        for r in reader:
            if len(r) == len(header):
                d = dict(zip(header, r))
                out.append((start, tuple(d[n] for n in SALE_NAMES)))
            start = reader.line_num + 1
    return out


def test_small_file_splits_keep_records_and_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="csv-splits-")
    rows = []
    for i in range(40):
        text = f'line one of {i}\n"quoted" part, with comma\n\nlast' if i % 3 == 0 else f"plain {i}"
        rows.append(_record(i, product_description=text, store_name=f'q"{i}"' if i % 4 == 0 else f"s{i}"))
    _write(folder, "MOCK_DATA.csv", SALE_NAMES, rows)
    _write(folder, "MOCK_DATA (1).csv", SALE_NAMES, rows[:5])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        got = csv_folder.read_text_by_header(spark, folder)
        assert got.rdd.getNumPartitions() >= 1
        have = sorted((r.source_file, r.source_line, tuple(r[n] for n in SALE_NAMES)) for r in got.collect())
        splits = spark.read.text(os.path.join(folder, "MOCK_DATA.csv")).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert splits > 10
    expected = sorted((name, line, fields) for name in ("MOCK_DATA.csv", "MOCK_DATA (1).csv")
                      for line, fields in _expected_with_lines(folder, name))
    assert have == expected


def test_a_quote_left_open_rejects_each_line_by_itself(spark):
    folder = tempfile.mkdtemp(prefix="open-")
    _write(folder, "MOCK_DATA.csv", SALE_NAMES, [_record(1), _record(2, product_description="two\nlines")])
    good = ",".join(_record(3))
    with open(os.path.join(folder, "MOCK_DATA.csv"), "a", encoding="utf-8") as f:  # made up: the quote before "open" is never closed
        f.write(f'4,"open\n{good}\n\nlast\n')
    rows, rejected = csv_folder.load_typed(spark, folder)
    assert sorted(r.id for r in rows.collect()) == [1, 2]
    found = rejected.orderBy("source_line").collect()
    assert [(r.source_line, r.raw_record) for r in found] == [(5, '4,"open'), (6, good), (7, ""), (8, "last")]
    assert {r.reason for r in found} == {"in a quoted field that never ends"}


def test_a_record_is_unpacked_once(spark, tmp_path):
    (tmp_path / "MOCK_DATA.csv").write_text("id,name\n1,a\n2,b\n")
    rows = csv_folder.records_by_header(spark, str(tmp_path))
    lookup = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "map_from_arrays" in line]
    assert lookup and not any("coalesce" in line for line in lookup)
    assert sorted((r.fields for r in rows.collect()), key=lambda f: f["id"]) == [{"id": "1", "name": "a"}, {"id": "2", "name": "b"}]

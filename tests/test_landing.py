"""Landing CSV ingest, checked against Python's csv module on the same lines."""

from __future__ import annotations

import csv
import decimal
import os
import re

import pytest
from pyspark.sql import functions as F

from shoplens.sources import landing
from shoplens.sources.tables import read_table

INTEGER = re.compile(r"-?[0-9]+")
DECIMAL = re.compile(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def plain_parse(rows):
    """Plain-Python reading of landing lines: header check per file, then per-line rules."""
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append(r)
    accepted = {}
    for name, lines in by_file.items():
        lines.sort(key=lambda r: r["line_no"])
        if lines[0]["line_no"] != 1 or lines[0]["line"].rstrip("\r") != landing.HEADER:
            continue
        for r in lines[1:]:
            fields = next(csv.reader([r["line"][:-1] if r["line"].endswith("\r") else r["line"]]))
            if len(fields) != 18:
                continue
            f = [x.strip() for x in fields]
            if not INTEGER.fullmatch(f[0]):
                continue
            if f[15] and not INTEGER.fullmatch(f[15]):
                continue
            if any(f[i] and not DECIMAL.fullmatch(f[i]) for i in (14, 17)) or not DECIMAL.fullmatch(f[16]):
                continue
            money = [decimal.Decimal(x).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP) if x else None
                     for x in (f[14], f[16], f[17])]
            accepted[(name, r["line_no"])] = (int(f[0]), *[x or None for x in f[1:14]], money[0],
                                              int(f[15]) if f[15] else None, money[1], money[2])
    return accepted


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_plain_reader_and_rerun_adds_nothing(spark, tmp_path, folder):
    d = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    lines = read_table(spark, d, "export_lines")
    want = plain_parse([r.asDict() for r in lines.collect()])
    staging = str(tmp_path / "staging")
    landing.ingest(lines, staging)
    got_df = landing.read_staging(spark, staging)
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in got_df.collect()}
    assert got == want
    quarantined = landing.read_staging(spark, staging, "quarantine")
    good_headers = lines.where("line_no = 1").where(
        lines.line.rlike("^" + re.escape(landing.HEADER) + "\r?$")).count()
    # Every line is accepted, quarantined, or the header of an accepted file.
    assert got_df.count() + quarantined.count() + good_headers == lines.count()
    landing.ingest(lines, staging)
    assert landing.read_staging(spark, staging).count() == len(want)
    report = landing.load_report(landing.read_staging(spark, staging))
    assert report["row_count"] == len(want)
    assert [c for c, _ in report["columns"]] == landing.STAGING_SCHEMA.fieldNames()
    assert len(report["preview"]) == 10


def test_odd_lines_quarantined_with_reasons(spark):
    # Made-up landing lines for the test: quoted commas, doubled quotes, padding, bad numbers.
    header = landing.HEADER
    good = '7,SO-1,3/1/2025," Ann, ""A"" ",Consumer,US,Oslo,ST,01234,West,P-1,Pen,Office,Paper,12.50,2,0.2,-1.5\r'
    rows = [("a.csv", 1, header), ("a.csv", 2, good),
            ("a.csv", 3, good.replace("12.50", "$12.50")),
            ("a.csv", 4, good.replace(",2,0.2,", ",two,0.2,")),
            ("a.csv", 5, "8,SO-2,3/1/2025,Bo"),
            ("a.csv", 6, good.replace("12.50,2,0.2,-1.5", ",,0,")),
            ("b.csv", 1, header.replace("Profit", "Profit Margin")), ("b.csv", 2, good),
            ("c.csv", 1, header)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    accepted, quarantine = landing.parse_lines(lines)
    got = {(r.file_name, r.line_no): r for r in accepted.collect()}
    assert set(got) == {("a.csv", 2), ("a.csv", 6)}
    first = got[("a.csv", 2)]
    assert first.customer_name == 'Ann, "A"' and first.postal_code == "01234"
    assert first.sales == decimal.Decimal("12.50") and first.profit == decimal.Decimal("-1.50")
    empty = got[("a.csv", 6)]
    assert empty.sales is None and empty.quantity is None and empty.profit is None
    reasons = {(r.file_name, r.line_no): r.reason for r in quarantine.collect()}
    assert reasons == {("a.csv", 3): "bad_sales", ("a.csv", 4): "bad_quantity", ("a.csv", 5): "field_count",
                       ("b.csv", 1): "bad_header", ("b.csv", 2): "bad_header"}


def test_load_of_header_only_files_reads_back_empty(spark, tmp_path):
    lines = spark.createDataFrame([("h.csv", 1, landing.HEADER)], "file_name string, line_no long, line string")
    staging = str(tmp_path / "staging")
    landing.ingest(lines, staging)
    assert landing.read_staging(spark, staging).count() == 0
    assert landing.read_staging(spark, staging, "quarantine").count() == 0


def test_long_quoted_fields(spark):
    # Made-up lines: many doubled quotes, and a quote that is never closed.
    fields = [str(i) for i in range(17)]
    lines = [",".join(['"' + '""' * 100_000 + '"', *fields]), ",".join(['"' + "x" * 100_000, *fields])]
    df = spark.createDataFrame([(line, i) for i, line in enumerate([landing.HEADER, *lines], 1)],
                               "line string, line_no long")
    found = landing.classify_lines(df.withColumn("file_name", F.lit("a.csv"))).orderBy("line_no").collect()
    assert [r.reason for r in found] == ["bad_row_id", "bad_row_id"]

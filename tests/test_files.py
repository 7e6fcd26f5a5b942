"""CSV import, table helpers, file copy and audit on small files written by the test."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import types as T

from shoplens.sources import files
from shoplens.sources.tables import describe_table, insert_rows, preview, save_table

HEADER = "Row ID,Order ID,Customer Name,Postal Code,Sub-Category,Sales"


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_import_csv_keeps_text_and_types_on_request(spark, tmp_path):
    # Made-up export rows: quoted comma, doubled quote, leading zero, padding, text in a number.
    _write(tmp_path / "in" / "a.csv", HEADER + "\n"
           '1,X-1,"Ann, ""A""",01234,Paper,12.50\n'
           '2,X-2,  Bo  ,00042,Binders,two\n')
    df = files.import_csv(spark, str(tmp_path / "in"))
    assert df.columns == ["row_id", "order_id", "customer_name", "postal_code", "sub_category", "sales"]
    rows = {r.row_id: r for r in df.collect()}
    assert rows["1"].customer_name == 'Ann, "A"' and rows["1"].postal_code == "01234"
    assert rows["2"].customer_name == "  Bo  "
    schema = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("sales", T.DecimalType(10, 2)),
                           T.StructField("discount", T.DecimalType(4, 2))])
    typed = {r.row_id: r for r in files.import_csv(spark, str(tmp_path / "in"), schema).collect()}
    assert typed[1].sales == decimal.Decimal("12.50") and typed[2].sales is None
    assert typed[1].discount is None


def test_import_csv_rejects_colliding_headers(spark, tmp_path):
    _write(tmp_path / "c.csv", "Sub-Category,sub category\nx,y\n")
    with pytest.raises(ValueError):
        files.import_csv(spark, str(tmp_path / "c.csv"))


def test_append_csv_maps_columns(spark, tmp_path):
    target = spark.createDataFrame([(1, "a", None)], "id long, name string, note string")
    _write(tmp_path / "n.csv", "Id,Full Name\n2,b\n")
    out = files.append_csv(target, spark, str(tmp_path / "n.csv"), {"full_name": "name"})
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", None), (2, "b", None)]


def test_copy_validates_and_audits_every_file(spark, tmp_path):
    src, dst = tmp_path / "src", tmp_path / "dst"
    _write(src / "day1" / "a.csv", HEADER + "\r\n1,X,Ann,01234,Paper,1.00\r\n2,X,Ann,01234,Paper,1.00\r\n")
    _write(src / "day1" / "b.csv", HEADER.replace("Sales", "Revenue") + "\n3,Y,Bo,1,Paper,2\n")
    _write(src / "day2" / "c.csv", HEADER + "\n")
    _write(src / "day2" / "empty.csv", "")
    report = {r.file_name: r for r in files.copy_and_audit(spark, str(src), str(dst), HEADER).collect()}
    assert set(report) == {"day1/a.csv", "day1/b.csv", "day2/c.csv", "day2/empty.csv"}
    empty = report["day2/empty.csv"]
    assert (empty.size, empty.line_count, empty.header_ok, empty.copied_rows) == (0, 0, False, 0)
    a, b, c = report["day1/a.csv"], report["day1/b.csv"], report["day2/c.csv"]
    assert (a.line_count, a.data_rows, a.header_ok, a.copied_rows, a.missing_rows, a.extra_rows) == (
        3, 2, True, 2, 0, 0)
    assert (b.header_ok, b.copied_rows) == (False, 1)
    assert (c.line_count, c.data_rows, c.copied_rows) == (1, 0, 0)
    for name in report:
        assert (dst / name).read_bytes() == (src / name).read_bytes()
    assert a.size == (src / "day1" / "a.csv").stat().st_size


def test_audit_finds_missing_and_extra_lines(spark, tmp_path):
    _write(tmp_path / "s" / "a.csv", "h\nx\nx\ny\n")
    _write(tmp_path / "d" / "a.csv", "h\nx\ny\nz\n")
    row = files.audit_copy(spark, str(tmp_path / "s"), str(tmp_path / "d")).collect()[0]
    assert (row.missing_rows, row.extra_rows, row.read_back_lines) == (1, 1, 4)


def test_table_helpers(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", dt.date(2024, 1, 1))], "id long, name string, day date")
    described = [tuple(r) for r in describe_table(df).collect()]
    assert described == [(1, "id", "bigint", True), (2, "name", "string", True), (3, "day", "date", True)]
    grown = insert_rows(df, spark.createDataFrame([(2, "b")], "id int, name string"))
    assert sorted(tuple(r) for r in grown.collect()) == [(1, "a", dt.date(2024, 1, 1)), (2, "b", None)]
    assert [r.id for r in preview(grown, 1, ["id"]).collect()] == [1]
    name = save_table(grown, "shop_test", "things", str(tmp_path / "wh"))
    assert spark.table(name).count() == 2


def test_validate_files_without_copying(spark, tmp_path):
    _write(tmp_path / "v" / "a.csv", HEADER + "\n1,X,Ann,01234,Paper,1.00\n")
    _write(tmp_path / "v" / "b.csv", "wrong\n")
    _write(tmp_path / "v" / "c.csv", "")
    report = {r.file_name: r for r in files.validate_files(spark, str(tmp_path / "v"), HEADER).collect()}
    assert (report["c.csv"].non_empty, report["c.csv"].line_count) == (False, 0)
    meta = {r.file_name: r.size for r in files.file_metadata(spark, str(tmp_path / "v")).collect()}
    assert meta["c.csv"] == 0 and meta["b.csv"] == 6
    assert (report["a.csv"].header_ok, report["a.csv"].data_rows, report["a.csv"].non_empty) == (True, 1, True)
    assert (report["b.csv"].header_ok, report["b.csv"].line_count) == (False, 1)


def test_dataset_copy_round_trips_exactly(spark, tmp_path):
    # Made-up rows with padding, empty text, NULLs, commas, quotes and a timestamp.
    rows = [(1, " Ann ", "", decimal.Decimal("1.50"), dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
            (2, None, 'a,"b"', None, None), (2, None, 'a,"b"', None, None)]
    src = tmp_path / "src"
    spark.createDataFrame(rows, "id long, name string, note string, amount decimal(10,2), at timestamp") \
        .write.parquet(str(src))
    report = files.copy_dataset(spark, str(src), str(tmp_path / "out"), "parquet", "csv").first()
    assert (report.rows_read, report.rows_written, report.rows_read_back) == (3, 3, 3)
    assert (report.missing_rows, report.extra_rows) == (0, 0)


def test_row_audit_counts_differences(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(1,), (3,)], "x int")
    row = files.audit_rows(a, b).first()
    assert (row.rows_read_back, row.missing_rows, row.extra_rows) == (2, 2, 1)


def test_header_found_across_chunk_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_CHUNK", 7)
    _write(tmp_path / "w" / "a.csv", HEADER + "\n1,X,Ann,01234,Paper,1.00\n")
    row = files.validate_files(spark, str(tmp_path / "w"), HEADER).first()
    assert (row.header_ok, row.line_count) == (True, 2)


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    # Made-up exports with swapped and renamed columns.
    _write(tmp_path / "h" / "a.csv", "City,State,Sales\nRome,Lazio,1.5\n")
    _write(tmp_path / "h" / "b.csv", 'State,City,Total\r\nTexas,"Austin, ""TX""",2\r\n\r\nTexas\r\n')
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("city", "state", "sales")])
    rows = sorted(map(str, files.import_csv(spark, str(tmp_path / "h"), schema).collect()))
    assert rows == sorted(["Row(city='Rome', state='Lazio', sales='1.5')",
                           "Row(city='Austin, \"TX\"', state='Texas', sales=None)",
                           "Row(city=None, state='Texas', sales=None)"])


def test_unusual_file_names_and_lost_line_ends(spark, tmp_path):
    names = ["_hidden.csv", ".dot.csv", "a b.csv", "sub/100%25 ü.csv"]
    for name in names:
        _write(tmp_path / "s" / name, HEADER + "\r\nx\r\n")
    report = files.copy_and_audit(spark, str(tmp_path / "s"), str(tmp_path / "d"), HEADER).collect()
    assert sorted(r.file_name for r in report) == sorted(names)
    assert all((r.header_ok, r.copied_rows, r.missing_rows, r.extra_rows) == (True, 1, 0, 0) for r in report)
    (tmp_path / "d" / "a b.csv").write_bytes(HEADER.encode() + b"\nx\n")
    audit = {r.file_name: (r.missing_rows, r.extra_rows) for r in
             files.audit_copy(spark, str(tmp_path / "s"), str(tmp_path / "d")).collect()}
    assert audit["a b.csv"] == (2, 2) and audit["_hidden.csv"] == (0, 0)


@pytest.mark.parametrize("range_bytes", [1, 5, 7, 1000])
def test_lines_read_in_ranges(spark, tmp_path, monkeypatch, range_bytes):
    monkeypatch.setattr(files, "_CHUNK", 3)
    _write(tmp_path / "r" / "a.txt", "abcd\n\nlonger line\nz")
    rows = files.file_lines(spark, str(tmp_path / "r"), range_bytes).orderBy("start").collect()
    assert [(r.start, bytes(r.line)) for r in rows] == [(0, b"abcd"), (5, b""), (6, b"longer line"), (18, b"z")]


def test_store_names_in_tasks():
    assert files.task_location("s3a://bucket/in") == "s3://bucket/in"
    assert files.task_location("wasbs://box@store.blob.core.windows.net/in") == "abfss://box@store.dfs.core.windows.net/in"

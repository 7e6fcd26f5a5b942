"""CSV files: import into typed tables, copy whole files, and audit a copy.

A copy is run on demand for a source folder and a destination folder.  It
lists the files with their metadata (name, size, modification time), copies
every file byte for byte in parallel tasks (one task handles a slice of the
file list and streams each file in chunks, so no file passes through the
driver), validates each file (non-empty, expected header, row count), and
audits the result by reading source and destination back with Spark and
comparing their lines as multisets per file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.differences import differing_buckets, differing_rows
from shoplens.session import materialize
from shoplens.sources.headers import header_names, rows_by_header, typed_text

_CHUNK = 8 << 20


def import_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Load CSV files with a header row, each by its own header; columns get snake_case names.

    A field goes to the column that its file's header names, wherever it
    stands.  Every field is text (inference would turn ``01234`` into 1234),
    quoted fields may hold commas and doubled quotes, surrounding spaces are
    kept and empty text is NULL.  With ``schema`` other columns are left out
    and values are typed, so a bad one becomes NULL instead of failing the load.
    Without it, raises when two headers of a file map to the same name.
    """
    lines = file_lines(spark, path).select("file_name", (F.col("start") == 0).alias("is_header"),
                                           F.col("line").cast("string").alias("line"))
    if schema is None:
        lines = materialize(lines, "csv_lines")
        headers = [row.names for row in header_names(lines).groupBy("names").agg(
            F.min("file_name").alias("first")).orderBy("first").select("names").collect()]
        if any(len(set(names)) < len(names) for names in headers):
            raise ValueError(f"headers collide after renaming: {headers}")
        schema = T.StructType([T.StructField(name, T.StringType())
                               for name in dict.fromkeys(name for names in headers for name in names)])
    return rows_by_header(lines, schema).select(*schema.fieldNames())


def append_csv(target: DataFrame, spark: SparkSession, path: str,
               column_map: dict[str, str] | None = None) -> DataFrame:
    """``target`` plus the rows of the CSV at ``path``, mapped onto its columns.

    ``column_map`` maps CSV headers (after snake_case) to target columns;
    unmapped target columns are NULL.  Values that do not fit a column are NULL.
    """
    rows = import_csv(spark, path)
    if column_map:
        rows = rows.withColumnsRenamed(column_map)
    typed = rows.select(*[typed_text(F.col(f.name), f.dataType).alias(f.name) for f in target.schema.fields
                          if f.name in rows.columns])
    return target.unionByName(typed, allowMissingColumns=True)


def task_location(path: str) -> str:
    """``path`` with the scheme that tasks know the same store by."""
    path = re.sub(r"^s3[an]://", "s3://", path)
    if path.startswith("wasb"):
        path = re.sub(r"^wasb(s?)://([^/]+)\.blob\.", r"abfs\1://\2.dfs.", path)
    return path


def open_folder(spark: SparkSession, path: str):
    """``(connect, only)``: ``connect()`` opens the folder ``path`` in a task as file system and base path.

    If ``path`` is a file, the folder is its parent and ``only`` the file's name.
    Tasks need only pandas and pyarrow for this.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    full, only = system.makeQualified(hadoop_path), None
    if system.exists(full) and system.getFileStatus(full).isFile():
        full, only = full.getParent(), full.getName()
    scheme, store, folder = re.fullmatch(r"([a-z0-9]+):(?://([^/]*))?(/.*)", task_location(full.toString())).groups()

    def connect():
        from pyarrow import fs

        opened, base = fs.FileSystem.from_uri(f"{scheme}://{store or ''}/")
        return opened, base.rstrip("/") + folder.rstrip("/")

    return connect, only


def file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` as ``file_name`` (relative), ``size`` and ``modified_at``.

    Empty files and names that start with a dot or an underscore are included.
    Folders are listed in the tasks, so the list never passes through the driver.
    """
    connect, only = open_folder(spark, path)

    def list_top(batches):
        import pandas as pd
        from pyarrow import fs

        for _ in batches:
            system, base = connect()
            names = [only] if only else [info.base_name for info in system.get_file_info(fs.FileSelector(base))]
            yield pd.DataFrame({"name": names})

    def list_below(batches):
        import pandas as pd
        from pyarrow import fs

        system, base = connect()
        for batch in batches:
            for name in batch["name"]:
                found = system.get_file_info(f"{base}/{name}")
                infos = [found] if found.is_file else system.get_file_info(fs.FileSelector(found.path, recursive=True))
                yield pd.DataFrame([(info.path[len(base) + 1:], info.size, info.mtime) for info in infos if info.is_file],
                                   columns=["file_name", "size", "modified_at"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (spark.range(0, 1, 1, 1).mapInPandas(list_top, "name string").repartition(tasks, "name")
            .mapInPandas(list_below, _STAT_SCHEMA))


_STAT_SCHEMA = "file_name string, size long, modified_at timestamp"


def _read_files(spark: SparkSession, source: str, dest: str | None, header: str, tasks: int | None) -> DataFrame:
    """Stream each file once, copying it if ``dest`` is set: its metadata, bytes, lines and whether its header fits."""
    from_source = open_folder(spark, source)[0]
    to_dest = open_folder(spark, dest)[0] if dest else None
    chunk_size, expected = _CHUNK, header.encode()

    def run(batches):
        import contextlib

        import pandas as pd

        src_fs, src_base = from_source()
        dst_fs, dst_base = to_dest() if to_dest else (None, None)
        for batch in batches:
            out = []
            for name in batch["file_name"]:
                sink = contextlib.nullcontext()
                if dst_fs:
                    target = f"{dst_base}/{name}"
                    dst_fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    sink = dst_fs.open_output_stream(target)
                size, newlines, first, last = 0, 0, b"", b""
                with src_fs.open_input_stream(f"{src_base}/{name}") as src, sink as dst:
                    while chunk := src.read(chunk_size):
                        if dst:
                            dst.write(chunk)
                        # A first line that goes on beyond the expected header and its line end differs from it.
                        first += chunk[:len(expected) + 2 - len(first)]
                        size += len(chunk)
                        newlines += chunk.count(b"\n")
                        last = chunk[-1:]
                fits = size > 0 and first.split(b"\n", 1)[0].removesuffix(b"\r") == expected
                out.append((name, size, newlines + (size > 0 and last != b"\n"), fits))
            yield pd.DataFrame(out, columns=["name", "copied_bytes", "line_count", "header_ok"])

    files = materialize(file_metadata(spark, source), "files")
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    read = files.select("file_name").repartition(n, "file_name").mapInPandas(
        run, "name string, copied_bytes long, line_count long, header_ok boolean")
    return files.join(read, F.col("file_name") == F.col("name")).drop("name")


def copy_files(spark: SparkSession, source: str, dest: str, header: str = "", tasks: int | None = None) -> DataFrame:
    """Copy every file under ``source`` to the same relative path under ``dest``.

    Returns one row per file: ``file_name`` (relative path), ``size``,
    ``modified_at``, ``copied_bytes``, ``line_count`` and ``header_ok``.
    The files are spread over ``tasks`` tasks (default: the shuffle
    partition count).  The copy runs when this function is called, once; the
    per-file results are kept for later actions.
    """
    return materialize(_read_files(spark, source, dest, header, tasks), "copied_files")


def validate_files(spark: SparkSession, path: str, header: str, tasks: int | None = None) -> DataFrame:
    """Check every file under ``path`` without copying it.

    One row per file: ``file_name``, ``size``, ``modified_at``, ``non_empty``,
    ``line_count``, ``data_rows`` (lines after the header) and ``header_ok``
    (first line, without a trailing carriage return, equals ``header``).
    """
    return _read_files(spark, path, None, header, tasks).select(
        "file_name", "size", "modified_at", (F.col("size") > 0).alias("non_empty"), "line_count",
        F.greatest(F.col("line_count") - 1, F.lit(0)).alias("data_rows"), "header_ok")


def file_lines(spark: SparkSession, path: str, range_bytes: int = 128 << 20) -> DataFrame:
    """Every line under ``path`` as ``file_name``, ``start`` (its first byte's place) and ``line``.

    Lines are bytes and end at line feeds only, so a carriage return stays.
    Large files are read in ranges by several tasks.
    """
    connect, _ = open_folder(spark, path)
    chunk_size = _CHUNK

    def read(batches):
        import pandas as pd

        system, base = connect()
        for batch in batches:
            for name, begin in zip(batch["file_name"], batch["begin"], strict=True):
                # A range has the lines that start in it.  The byte before it tells whether one starts at its first byte.
                at, rest, partial = max(begin - 1, 0), b"", begin > 0
                with system.open_input_file(f"{base}/{name}") as file:
                    file.seek(at)
                    while at < begin + range_bytes:
                        chunk = file.read(chunk_size)
                        lines = (rest + chunk).split(b"\n")
                        rest = lines.pop()
                        if not chunk and rest:
                            lines.append(rest)
                        found = []
                        for line in lines:
                            if not partial and at < begin + range_bytes:
                                found.append((name, at, line))
                            partial = False
                            at += len(line) + 1
                        yield pd.DataFrame(found, columns=["file_name", "start", "line"])
                        if not chunk:
                            break

    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long")))
    ranges = file_metadata(spark, path).where("size > 0").select("file_name", begins.alias("begin"))
    return (ranges.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file_name", "begin")
            .mapInPandas(read, "file_name string, start long, line binary"))


def audit_copy(spark: SparkSession, source: str, dest: str) -> DataFrame:
    """Per file: lines read from the copy, and lines missing from or extra in it.

    Lines are compared byte for byte as multisets per file; a correct copy has
    no missing and no extra lines.
    """
    both = (file_lines(spark, source).withColumn("copied", F.lit(0))
            .unionByName(file_lines(spark, dest).withColumn("copied", F.lit(1))))
    return _differences(both, ["file_name", "line"]).groupBy("file_name").agg(
        F.sum("dst").alias("read_back_lines"), F.sum("missing").alias("missing_rows"), F.sum("extra").alias("extra_rows"))


def _differences(both: DataFrame, keys: list[str]) -> DataFrame:
    """Per distinct ``keys``: copies in the copy (``copied`` is 1), and how many are missing from or extra in it."""
    counts = both.groupBy(*keys).agg(F.sum("copied").alias("dst"), F.sum(1 - F.col("copied")).alias("src"))
    return counts.withColumns({"missing": F.greatest(F.col("src") - F.col("dst"), F.lit(0)),
                               "extra": F.greatest(F.col("dst") - F.col("src"), F.lit(0))})


def copy_and_audit(spark: SparkSession, source: str, dest: str, header: str) -> DataFrame:
    """Copy every file, validate it and audit the copy; one report row per file.

    ``header_ok`` is true when the file's first line (without a trailing
    carriage return) equals ``header``; every file is copied whatever its
    validation.  ``data_rows`` and ``copied_rows`` exclude the header line.
    The audit counts the header like any other line.
    """
    report = copy_files(spark, source, dest, header).join(audit_copy(spark, source, dest), "file_name", "left")
    return report.select(
        "file_name", "size", "modified_at", "line_count",
        F.greatest(F.col("line_count") - 1, F.lit(0)).alias("data_rows"), "header_ok",
        F.greatest(F.coalesce("read_back_lines", F.lit(0)) - 1, F.lit(0)).alias("copied_rows"),
        F.coalesce("missing_rows", F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce("extra_rows", F.lit(0)).cast("bigint").alias("extra_rows"))


# Writer and reader options that make a CSV copy exact: spaces kept, NULL written as \N so that
# empty text (written as "") stays apart from it, timestamps to the microsecond.
_CSV_EXACT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N",
              "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def copy_dataset(spark: SparkSession, source: str, sink: str, source_format: str = "parquet",
                 sink_format: str = "csv", schema: T.StructType | None = None) -> DataFrame:
    """Copy a dataset to another location (and format), then audit the copy.

    The copy is one distributed read and write.  Rows written are counted as they
    pass to the writer, rows read by a count of the source on its own.  The sink is read back
    with the source's schema and compared as a multiset of rows both ways.
    Returns one row: ``rows_read``, ``rows_written``, ``rows_read_back``,
    ``missing_rows`` (source rows absent from the copy) and ``extra_rows``.
    """
    def reader(fmt: str):
        r = spark.read.format(fmt)
        if fmt == "csv":
            r = r.options(**_CSV_EXACT)
        return r.schema(schema) if schema is not None else r

    src = reader(source_format).load(source)
    watch = Observation("copy")
    observed = src.observe(watch, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.format(sink_format).mode("errorifexists")
    if sink_format == "csv":
        writer = writer.options(**_CSV_EXACT)
    writer.save(sink)
    rows_written = watch.get["rows"]
    back = reader(sink_format).schema(src.schema).load(sink)
    return audit_rows(src, back).select(F.lit(src.count()).cast("bigint").alias("rows_read"),
                                        F.lit(rows_written).cast("bigint").alias("rows_written"),
                                        "rows_read_back", "missing_rows", "extra_rows")


def audit_rows(source: DataFrame, copy: DataFrame) -> DataFrame:
    """One row: rows in ``copy``, and rows missing from or extra in it, as multisets of whole rows.

    NULL equals NULL.  Only where checksums differ are rows compared, so auditing a
    good copy shuffles hardly anything.
    """
    copy = copy.select(*source.columns)
    buckets = materialize(differing_buckets(source, copy), "audited_buckets")
    wrong = differing_rows(source, copy, buckets).groupBy().agg(
        *[F.coalesce(F.sum(part), F.lit(0)).cast("bigint").alias(f"{part}_rows") for part in ("missing", "extra")])
    read = buckets.groupBy().agg(F.coalesce(F.sum("copy_rows"), F.lit(0)).cast("bigint").alias("rows_read_back"))
    return read.join(F.broadcast(wrong)).select("rows_read_back", "missing_rows", "extra_rows")

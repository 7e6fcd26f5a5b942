"""Copy one very large file in byte ranges, and prove every range by checksum.

Each range is a task of its own, so a large file is copied as fast as many small
ones, and a lost task repeats only its range.  On file systems that all machines
mount, the tasks write to their places in one new file.  Elsewhere each writes a
part, and the store joins the parts without reading them.  The copy gets its name
only after it was read back and found equal.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import materialize
from shoplens.sources.files import open_folder

RANGE_BYTES = 128 << 20
_CHUNK = 8 << 20
#: Most tasks for one file; beyond it, a task takes several ranges.
MAX_TASKS = 20_000


def _each_range(spark: SparkSession, size: int, range_bytes: int, work, columns: str, name: str) -> DataFrame:
    """``work(range_no, start, count)`` for every range, in tasks of their own; its values become ``columns``."""
    count = -(-size // range_bytes)

    def run(batches):
        import pandas as pd

        for batch in batches:
            for number in batch["id"]:
                start = int(number) * range_bytes
                yield pd.DataFrame([(number, *work(number, start, min(range_bytes, size - start)))])

    names = ["range_no", *[part.split()[0] for part in columns.split(", ")]]
    ranges = spark.range(0, count, 1, max(min(count, MAX_TASKS), 1))
    return materialize(ranges.mapInPandas(lambda batches: (found.set_axis(names, axis=1) for found in run(batches)),
                                          f"range_no long, {columns}"), name)


def _join_parts(spark: SparkSession, system, folder: str, parts: list[str], target) -> None:
    """Let the store join ``parts`` in order to the empty file ``target``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    paths = spark.sparkContext._gateway.new_array(path, len(parts))
    for place, part in enumerate(parts):
        paths[place] = path(f"{folder}/{part}")
    system.concat(target, paths)
    for part in paths:  # most stores have moved them into the target
        system.delete(part, False)


def copy_large_file(spark: SparkSession, source: str, target: str, range_bytes: int = RANGE_BYTES,
                    in_place: bool | None = None) -> DataFrame:
    """Copy the file ``source`` to the new file ``target``; return the checksums of every range.

    Columns: ``range_no`` (from 0), ``start_byte``, ``byte_count``,
    ``source_sha256`` and ``copy_sha256``, the latter of the range as read back.
    Ranges that differ are an error, and then ``target`` doesn't appear.
    ``in_place`` says whether the tasks can write to one file together; by default
    they do for ``file:`` paths.  Other stores must be able to join files, as HDFS
    can.  An empty file has no ranges.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    source_path, final = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    system = final.getFileSystem(conf)
    if system.exists(final):
        raise ValueError(f"{target} exists already")
    size = source_path.getFileSystem(conf).getFileStatus(source_path).getLen()
    if in_place is None:
        in_place = system.getScheme() == "file"
    folder = final.getParent().toString()
    system.mkdirs(final.getParent())
    from_source, source_name = open_folder(spark, source)
    to_target = open_folder(spark, folder)[0]
    work_name = f".{final.getName()}.{uuid.uuid4().hex}"
    unfinished = jvm.org.apache.hadoop.fs.Path(f"{folder}/{work_name}")
    system.create(unfinished).close()
    chunk_size = _CHUNK

    def pass_on(read, count, write=None):
        """Read ``count`` bytes, hand them to ``write``, and return their checksum."""
        import hashlib

        found = hashlib.sha256()
        while count:
            chunk = read(min(chunk_size, count))
            if not chunk:
                raise OSError("the file ended before its range did")
            found.update(chunk)
            if write:
                write(chunk)
            count -= len(chunk)
        return found.hexdigest()

    def copy(number, start, count):
        import os
        import uuid

        source_system, source_base = from_source()
        target_system, target_base = to_target()
        part = f"{work_name}-{number}-{uuid.uuid4().hex}"
        if in_place:
            sink = os.fdopen(os.open(f"{target_base}/{work_name}", os.O_WRONLY), "wb")
            sink.seek(start)
        else:
            sink = target_system.open_output_stream(f"{target_base}/{part}")
        with source_system.open_input_file(f"{source_base}/{source_name}") as file, sink:
            file.seek(start)
            return start, count, pass_on(file.read, count, sink.write), part

    def read_back(number, start, count):
        target_system, target_base = to_target()
        with target_system.open_input_file(f"{target_base}/{work_name}") as file:
            file.seek(start)
            return (pass_on(file.read, count),)

    copied = _each_range(spark, size, range_bytes, copy, "start_byte long, byte_count long, source_sha256 string, part string",
                         "copied_ranges")
    if not in_place and size:
        _join_parts(spark, system, folder, [row.part for row in copied.orderBy("range_no").select("part").collect()], unfinished)
    found = _each_range(spark, size, range_bytes, read_back, "copy_sha256 string", "read_ranges")
    report = copied.drop("part").join(found, "range_no")
    wrong = report.where(F.col("source_sha256") != F.col("copy_sha256")).count()
    if wrong or system.getFileStatus(unfinished).getLen() != size:
        raise RuntimeError(f"{wrong} ranges of {source} were not copied right; see {unfinished.toString()}")
    if not system.rename(unfinished, final):
        raise RuntimeError(f"the finished copy {unfinished.toString()} could not be renamed to {target}")
    return report

"""Copying one file in ranges: every byte in place, whatever the range length."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from shoplens.sources.large_files import copy_large_file


@pytest.fixture(params=[True, False], ids=["in place", "parts"])
def in_place(spark, request):
    """Without writing in place, the local file system has to join files, which its unchecked form can."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    if not request.param:
        conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        conf.set("fs.file.impl.disable.cache", "true")
    yield request.param
    conf.unset("fs.file.impl")
    conf.unset("fs.file.impl.disable.cache")


@pytest.mark.parametrize("size", [0, 1, 1000, 1001, 30_000])
def test_copy_is_equal(spark, tmp_path, in_place, size):
    data = random.Random(size).randbytes(size)
    (tmp_path / "source file.csv").write_bytes(data)
    target = tmp_path / "new" / "copy.csv"
    report = copy_large_file(spark, str(tmp_path / "source file.csv"), str(target), 1000, in_place)
    assert target.read_bytes() == data
    assert [name for name in os.listdir(target.parent) if not name.endswith(".crc")] == ["copy.csv"]
    parts = [data[i:i + 1000] for i in range(0, size, 1000)]
    sums = [hashlib.sha256(part).hexdigest() for part in parts]
    assert sorted(map(tuple, report.collect())) == [
        (i, i * 1000, len(part), total, total) for i, (part, total) in enumerate(zip(parts, sums, strict=True))]


def test_existing_files_stay(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).write_text(name)
    with pytest.raises(ValueError):
        copy_large_file(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    assert (tmp_path / "b").read_text() == "b"

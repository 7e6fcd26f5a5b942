"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Most rows that a join side may have to be sent whole to every executor.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A string column as bytes; NULL becomes empty."""
    return [text or b"" for text in batch.column(column).cast(pa.binary()).to_pylist()]


def map_batches(df: DataFrame, convert: Callable[[pa.RecordBatch], dict], schema: str,
                rows: int = 1 << 30) -> DataFrame:
    """Apply ``convert``, which returns the new columns by name, to every Arrow batch, ``rows`` at a time."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def convert_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                made = convert(batch.slice(first, rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made[field.name], field.type) for field in arrow], schema=arrow)

    return df.mapInArrow(convert_all, schema)


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcasting if its counted ``rows`` stay within the bound."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df

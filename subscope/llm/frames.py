"""Helpers that carry rows between Spark and small Python functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from subscope.session import checkpoint_dir

# Rows taken from an Arrow batch at a time, and bytes of values after which a
# result batch is handed on: both bound what a task holds beside its input.
_ROWS = 512
_BYTES = 16 << 20


def map_rows(frame: DataFrame, make: Callable[[], Callable[..., Iterable[tuple]]],
             schema: str) -> DataFrame:
    """Turn each row into any number of rows of ``schema`` with a Python function.

    ``make`` runs once per task and returns the function, which gets the
    row's values in column order; what is costly to build is built there.
    """
    spark_schema = _parse_datatype_string(schema)
    assert isinstance(spark_schema, StructType)
    arrow = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        out: list[tuple] = []
        size = 0

        def batch() -> pa.RecordBatch:
            columns = zip(*out, strict=True) if out else [()] * len(arrow)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                part = whole.slice(start, _ROWS)
                for values in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    for row in function(*values):
                        out.append(row)
                        size += sum(len(v) for v in row if hasattr(v, "__len__"))
                        if size > _BYTES or len(out) >= 50_000:
                            yield batch()
                            out, size = [], 0
        yield batch()

    return frame.mapInArrow(run, spark_schema)


def arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    """Rows of Python values as an Arrow table."""
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


@dataclass
class Marks:
    """Which whole numbers were marked, by their last bits: of fixed size, and now and then too generous."""

    bits: bytearray

    def __contains__(self, number: int) -> bool:
        place = number % (8 * len(self.bits))
        return bool(self.bits[place >> 3] >> (place & 7) & 1)


def marks(numbers: DataFrame, column: str, size: int = 1 << 26) -> Marks:
    """Mark all numbers of a column, to pick rows before a shuffle.  Takes ``size`` bits."""
    found = Marks(bytearray(size >> 3))
    width = 1 << 15  # bits per row of Spark's bitmaps
    place = F.pmod(column, F.lit(size))
    # One row of 4 KB for each 2 ** 15 numbers, at most size / 8 bytes together.
    for row in (numbers.where(F.col(column).isNotNull()).groupBy((place / width).cast("int").alias("part"))
                .agg(F.bitmap_construct_agg(place % width).alias("bits")).toLocalIterator()):
        found.bits[row.part * width >> 3:(row.part + 1) * width >> 3] = row.bits
    return found


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the frame once.
    The table survives lost executors.  It stays, as results may still read it.
    """
    folder = f"{checkpoint_dir(frame.sparkSession).rstrip('/')}/{name}-{uuid4().hex}"
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

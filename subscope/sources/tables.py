"""Read the subscription tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from subscope.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (a Parquet file or folder)."""
    return os.path.join(base_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so types never depend on inference.

    The result is a lazy scan: Catalyst prunes unused columns and pushes
    filters down into the Parquet reader.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, d).fact_subscriptions``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def register_views(spark: SparkSession, base_dir: str, names: list[str] | None = None) -> None:
    """Register the tables under ``base_dir`` as temporary views under their own
    names, with their declared schemas, for SQL users."""
    for name in names or list(SCHEMAS):
        read_table(spark, base_dir, name).createOrReplaceTempView(name)

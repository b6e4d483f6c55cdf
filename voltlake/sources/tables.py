"""Reading the delivered Parquet tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Lazily scan table ``name`` (``<source_dir>/<name>.parquet``).

    Filters and projections applied later are pushed into the Parquet scan.
    """
    return spark.read.parquet(table_path(source_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read an entity stored as Parquet files at ``path`` from an earlier session."""
    return spark.read.parquet(path)

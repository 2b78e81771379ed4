"""Parquet input: the format comparison runs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with its stored schema, keeping every stored row.

    The scan is lazy: filters and column selections applied later are pushed into it.
    """
    return spark.read.parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of the table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a folder of Parquet tables."""
    return read_parquet(spark, table_path(tables_dir, name))

"""Read the input tables from a data folder with one ``<name>.parquet`` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetframe import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, dropping any extra partition columns."""
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
    return df.select(*schemas.column_names(name))


def read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "captures")

"""Parquet tables of a log folder, read with their declared schemas.

A folder holds one ``<name>.parquet`` per table (``listens``, ``profiles``,
``listen_lines`` and the country lookups). Declaring the schema keeps reads cheap
(no footer sampling for inference) and makes the column types explicit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenlab import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder; known tables use their declared schema."""
    reader = spark.read
    schema = schemas.TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listens")


def read_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profiles")


def read_listen_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listen_lines")


def read_country_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_names")


def read_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_codes")


def read_world(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "world")


def read_geocode_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "geocode_responses")

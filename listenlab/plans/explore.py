"""Exploring the log: its declared schema with a short preview, and a sample for local
development."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenlab import schemas
from listenlab.operators.sampling import bernoulli_sample
from listenlab.session import fresh_path
from listenlab.sources import sinks, tables

PREVIEW_ROWS = 10
SAMPLE_FRACTION = 0.2
SAMPLE_SEED = 42


def schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: 1-based position, name, SQL type name, nullable."""
    # One row per column of the schema: bounded by the table's width.
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column string, type string, nullable boolean")


def explore_table(spark: SparkSession, df: DataFrame, preview_path: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Write any ``n`` rows of ``df`` as CSV with a header and return its schema table."""
    sinks.write_csv(df.limit(n), preview_path, header=True)
    return schema_table(spark, df)


def export_sample(df: DataFrame, path: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Write a repeatable Bernoulli sample of the log as CSV with a header and return the
    rows read back from the written files."""
    sinks.write_csv(bernoulli_sample(df, fraction, seed), path, header=True)
    return sinks.read_csv_exact(df.sparkSession, path, df.schema, header=True)


# Runners --------------------------------------------------------------------------------

def explore_table_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Schema of the play log as declared, with a ten-row CSV preview written."""
    path = out_path or fresh_path(spark, "explore_listens")
    return explore_table(spark, tables.read_listens(spark, tables_dir), path)


def export_sample_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """A 20% sample of the play log written as CSV with a header."""
    path = out_path or fresh_path(spark, "listens_sample")
    return export_sample(tables.read_listens(spark, tables_dir), path)


EXPLORE_TABLE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column, 'string' AS type, true AS nullable"
    for i, c in enumerate(schemas.PLAY_COLUMNS))

"""Writers for reports and tables, and the readers that load their output back exactly.

CSV follows RFC 4180: fields holding the separator, a quote or a line break are quoted,
quotes are doubled, white space is kept, NULL is an empty field and an empty string is
``""``. ``read_csv_exact`` reads such files back to the same rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_WRITE = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}
# An unquoted empty field is NULL; a quoted empty field stays an empty string. Any
# nullValue that is not empty keeps the two apart.
# Values may hold line breaks, so a reader can't split a file: its size bounds a task's input.
CSV_FILE_ROWS = 500_000
_CSV_READ = dict(_CSV_WRITE, multiLine=True, nullValue="\u0000")


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists",
              file_rows: int = CSV_FILE_ROWS) -> None:
    """Write a folder of CSV parts in partition order, each of at most ``file_rows`` rows
    (0: one part per partition)."""
    df.write.mode(mode).option("maxRecordsPerFile", file_rows).csv(path, header=header, **_CSV_WRITE)


def read_csv_exact(spark: SparkSession, path: str, schema: T.StructType,
                   header: bool = False) -> DataFrame:
    """Read CSV written by :func:`write_csv` back into the same typed rows."""
    return spark.read.csv(path, schema=schema, header=header, **_CSV_READ)


def write_sorted_csv(df: DataFrame, path: str, order_by: Sequence[Column],
                     header: bool = False, mode: str = "errorifexists") -> None:
    """Write CSV parts whose concatenation in part order is sorted by ``order_by``."""
    write_csv(df.orderBy(*order_by), path, header=header, mode=mode)


def write_single_csv(df: DataFrame, path: str, order_by: Sequence[Column],
                     header: bool = True, mode: str = "errorifexists") -> None:
    """Write a report-sized result as one ordered UTF-8 CSV file.

    Only for results whose size is bounded by the report (one row per week, a top
    list): everything passes through one task."""
    write_csv(df.repartition(1).sortWithinPartitions(*order_by), path, header=header, mode=mode, file_rows=0)


def write_text(df: DataFrame, line: Column, path: str, order_by: Sequence[Column] = (),
               mode: str = "errorifexists") -> None:
    """Write one text line per row; with ``order_by`` the parts concatenate in order."""
    out = df.orderBy(*order_by) if order_by else df
    out.select(line.alias("value")).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Materialise ``df`` as a Parquet table and return the table.

    Later steps read the written files instead of re-running the plan, which also cuts
    the lineage a lost executor would otherwise replay."""
    write_table(df, path, mode=mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line in a ``line`` column."""
    return spark.read.text(path).select(F.col("value").alias("line"))

"""Readers for the delimited text the log and the profile export are delivered as.

Columns are named by position from the declared schemas, never from a header and never
inferred. Quotes mean nothing in tab-separated files: a field opening with an unbalanced
``"`` would otherwise swallow the rest of the line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenlab import schemas

# With an explicit NULL marker, an empty string is exported as two double quotes, the
# form Spark's CSV writer gives it; an empty field itself always reads as NULL.
EXPORTED_EMPTY = '""'


def _tab_separated(lines: DataFrame, columns: list[str], null_value: str = "") -> DataFrame:
    """The fields of each line as text columns, missing ones as NULL.

    Lines are cut here and not by Spark's CSV reader, which skips those that hold only white
    space, though tabs alone are a row of NULLs."""
    fields = F.split("value", "\t")

    def field(i: int) -> Column:
        text = F.get(fields, F.lit(i))
        known = F.when(~text.isin("", null_value), text)
        return F.when(text == EXPORTED_EMPTY, F.lit("")).otherwise(known) if null_value else known

    return lines.select(*(field(i).alias(name) for i, name in enumerate(columns)))


def read_profiles_tsv(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """Profile export: tab-separated with a header line in each file, columns taken by
    position. Every other line gives a row, unless it equals the header.

    ``null_value`` is the field text that means NULL: empty by default. An export that
    marks NULL explicitly (such as ``\\N``) writes an empty string as ``""``, which is
    read back as an empty string, so the two stay apart."""
    lines = spark.read.text(path)
    header = lines.first()
    rows = lines if header is None else lines.where(F.col("value") != header.value)
    return _tab_separated(rows, schemas.PROFILE_COLUMNS, null_value)


def read_plays_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The play log as headerless tab-separated text, six columns by position. Every line
    gives a row, blank ones included."""
    return _tab_separated(spark.read.text(path), schemas.PLAY_COLUMNS)


def read_plays_csv(spark: SparkSession, path: str) -> DataFrame:
    """A comma-separated extract of the log with a header line (such as a written sample),
    columns taken by position whatever the header says."""
    return spark.read.csv(path, schema=schemas.PLAYS, header=True, enforceSchema=True,
                          escape='"', multiLine=True, nullValue="\u0000",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_country_codes(spark: SparkSession, path: str) -> DataFrame:
    """The lookup file of alpha-2 and alpha-3 codes: ``pos`` (place in the file from 1),
    ``iso_a2`` and ``iso_a3``, found by the header names ``Alpha-2 code`` and
    ``Alpha-3 code``.

    Values are quoted and padded after the comma; ``NA`` is a code and empty text stays
    empty. A list of a few hundred codes is one file, which one task reads in order."""
    rows = spark.read.csv(path, header=True, escape='"', nullValue="\u0000", ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True)
    in_file = Window.orderBy(F.monotonically_increasing_id())
    return rows.select(F.row_number().over(in_file).alias("pos"), F.col("Alpha-2 code").alias("iso_a2"), F.col("Alpha-3 code").alias("iso_a3"))


def read_plain_counts(spark: SparkSession, path: str, name_col: str = "age_bucket", count_col: str = "users") -> DataFrame:
    """Headerless ``name,count`` lines as a typed table; the name runs to the last comma.
    Lines of any other shape give NULLs."""
    pair = r"(?s)^(.*),(-?[0-9]+)\r?\z"
    line = F.when(F.col("value").rlike(pair), F.col("value"))
    return spark.read.text(path).select(F.regexp_extract(line, pair, 1).alias(name_col), F.regexp_extract(line, pair, 2).try_cast("long").alias(count_col))


# '"<name>", "<count>"': the name runs to the last '", "' of the line, so commas and
# quotes inside it stay part of it.
_PADDED_PAIR = r'(?s)^"(.*)", *"(-?[0-9]+)"\r?\z'


def parse_padded_counts(lines: DataFrame, line_col: str = "line",
                        name_col: str = "country", count_col: str = "users") -> DataFrame:
    """Parse quoted, space-padded ``"name", "count"`` lines into (name, count).

    The first line is data. ``NA`` and ``None`` stay text. Lines of any other shape give
    NULLs rather than failing the job."""
    line = F.col(line_col)
    ok = line.rlike(_PADDED_PAIR)
    return lines.select(
        F.when(ok, F.regexp_extract(line, _PADDED_PAIR, 1)).alias(name_col),
        F.when(ok, F.regexp_extract(line, _PADDED_PAIR, 2)).try_cast(T.LongType()).alias(count_col),
    )


def read_padded_counts(spark: SparkSession, path: str, name_col: str = "country",
                       count_col: str = "users") -> DataFrame:
    """Read headerless ``"name", "count"`` text files into a typed two-column table."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_padded_counts(lines, "line", name_col, count_col)

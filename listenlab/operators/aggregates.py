"""Counting, labelling and ranking operators shared by the charts and reports.

Counts use ``count(1)`` in a hash aggregate, so each map task combines its rows before the
shuffle and a hot key (one listener with a tenth of all plays) ships one partial count
per task, not its rows.

Display names are picked as the smallest value of a struct of (is-NULL flag, value), so a
NULL name only wins when every name is NULL and the pick is the same on every run. A
``min`` over strings plans as a sort-based aggregate, so it is never run on the raw log:
rows are first reduced by a hash aggregate on (key, names) and only those distinct pairs
are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Most rows, on average, that one task holds when rows are dealt out.
ROWS_PER_PART = 500_000


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def count_rows(df: DataFrame, keys: str | Sequence[str], name: str = "plays") -> DataFrame:
    """Rows per key; a NULL key is its own group unless filtered first."""
    return df.groupBy(*_names(keys)).agg(F.count(F.lit(1)).alias(name))


def not_null(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Rows where every named column is set."""
    cond = F.lit(True)
    for c in _names(cols):
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _pick(labels: Sequence[str]) -> Column:
    """min over struct(label1 IS NULL, label1, ..., pair count).

    The pair count never decides (label tuples are distinct after the first
    aggregate), but reading it keeps the optimizer from folding the hash aggregate on
    (key, labels) into this sort-based one, which would then sort the raw rows."""
    fields = []
    for i, c in enumerate(labels):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return F.min(F.struct(*fields, F.col("_rows").alias("_rows")))


def one_label_per_key(df: DataFrame, key: str | Sequence[str], labels: str | Sequence[str],
                      count_name: str | None = None) -> DataFrame:
    """One row per key with label values taken together from one of its rows.

    With ``count_name`` the key's row count is attached as well, from the same pass."""
    keys, labels = _names(key), _names(labels)
    pairs = df.groupBy(*keys, *labels).agg(F.count(F.lit(1)).alias("_rows"))
    aggs = [_pick(labels).alias("_pick")]
    if count_name:
        aggs.append(F.sum("_rows").alias(count_name))
    reduced = pairs.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    if count_name:
        out.append(F.col(count_name))
    out += [F.col("_pick")[f"v{i}"].alias(c) for i, c in enumerate(labels)]
    return reduced.select(*out)


def deal_out(df: DataFrame, *cols: str, rows: int = 0) -> DataFrame:
    """The same rows with equal ``cols`` together, in as many parts as the session's shuffles,
    or more where ``rows``, about how many there are, would make parts too large for memory.

    Spark would join parts up to a size that is measured compressed. Plays compress so well
    that a task could then hold many millions of them."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(parts, -(-rows // ROWS_PER_PART)), *cols)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in ``order``; planned as a per-partition top-k and one merge."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column],
                    n: int, rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (which must break all ties).

    The row_number filter lets Spark cut each group to n rows on the map side before the
    shuffle, so a huge group costs n rows per task after the exchange."""
    w = Window.partitionBy(*_names(group)).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
              .where(F.col(rank_name) <= n)
              .withColumn(rank_name, F.col(rank_name).cast("int")))


def leaders_with_ties(df: DataFrame, group: str | Sequence[str], value: str) -> DataFrame:
    """Every row whose ``value`` equals its group's maximum."""
    w = Window.partitionBy(*_names(group)).orderBy(F.col(value).desc())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def one_leader_per_group(df: DataFrame, group: str | Sequence[str], value: str,
                         tiebreak: str) -> DataFrame:
    """The group's maximum row, ties broken by the smallest ``tiebreak``."""
    ranked = top_n_per_group(df, group, [F.col(value).desc(), F.col(tiebreak).asc()], 1, "_rank")
    return ranked.drop("_rank")

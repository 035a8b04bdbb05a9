"""Joins of aggregates to profiles, names and lookup tables.

No join here forces a broadcast of a side that grows with the data. Sides whose size is
bounded by construction (a top-k list, a country lookup of a few hundred rows) are
broadcast explicitly; everything else is left to adaptive execution, which switches a
sort-merge join to a broadcast only after measuring the side, and splits skewed
partitions when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_profiles(per_user: DataFrame, profiles: DataFrame, user_col: str = "user_id",
                  keep: tuple[str, ...] = ("gender", "age", "country", "registered")) -> DataFrame:
    """Inner join on ``user_col = profiles.id``: users without a profile drop out, a user
    with k profile rows appears k times. Aggregate per user before calling this, so the
    heaviest listener reaches the join as one row per group, not one per play."""
    prof = profiles.where(F.col("id").isNotNull()).select(F.col("id").alias("_pid"), *keep)
    return per_user.join(prof, per_user[user_col] == prof["_pid"], "inner").drop("_pid")


def attach_bounded(df: DataFrame, bounded: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join ``df`` to a side whose row count is bounded by construction (top-k, lookups)."""
    return df.join(F.broadcast(bounded), on, how)

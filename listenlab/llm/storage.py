"""Tables written between steps, and joins whose small side is measured first."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from listenlab.session import fresh_path

#: Largest side, in bytes of plain values, that is copied to every executor.
BROADCAST_BYTES = 48 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a Parquet table on the session's shared storage.

    Cuts the lineage: a lost executor costs a read, not the steps before."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def measured(small: DataFrame, row_bytes) -> DataFrame:
    """``small`` marked for broadcast if its measured size allows, else unchanged.

    ``row_bytes`` is a Column (or a number) giving the size of a row. Give a written
    table, since it is read once here. Beyond the bound Spark plans a shuffled join."""
    cost = row_bytes if not isinstance(row_bytes, int) else F.lit(row_bytes)
    total = small.agg(F.sum(cost)).first()[0] or 0
    return F.broadcast(small) if total <= BROADCAST_BYTES else small

"""Changelog tables: latest value per key, compaction, point-in-time snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[str],
                   where: Column | None = None) -> DataFrame:
    """Each key's row with the greatest ``order`` tuple, all columns kept.

    Rows with a null key are dropped; ``where`` restricts the candidates
    (for instance to records before an instant).  ``max_by`` is a partial
    aggregate, so every task reduces its own rows first and only one row
    per key and task is shuffled, however hot a key is.  Copies of a row
    are harmless: they tie and carry the same values.
    """
    rows = df.where(F.col(key).isNotNull())
    if where is not None:
        rows = rows.where(where)
    cols = [c for c in df.columns]
    latest = rows.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in order])).alias("_latest"))
    return latest.select("_latest.*")


def table_snapshot(df: DataFrame, key: str = "key", order: Sequence[str] = ("log_offset",),
                   value: str = "value", where: Column | None = None) -> DataFrame:
    """A changelog read as a table: latest record per key, deletes removed.

    A record whose value is null deletes its key.  The delete is chosen as
    the latest record first and only then dropped, so it hides every older
    value of the key.
    """
    return latest_per_key(df, key, order, where).where(F.col(value).isNotNull())

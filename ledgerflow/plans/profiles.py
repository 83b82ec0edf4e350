"""Profile and discount changelogs read as tables.

``profile_changes`` is a changelog of each user's discount profile (plain
text; a null value deletes the profile).  ``discount_changes`` is a small
changelog of the absolute discount per profile (JSON).  "Latest" means the
greatest log offset: a key's records share one log partition, and a late
record appended last still wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.json_codec import DISCOUNT_FIELDS, with_decoded
from ledgerflow.functions.text import utc_instant
from ledgerflow.operators.latest import latest_per_key, table_snapshot
from ledgerflow.operators.sequence import DEFAULT_TIME_BUCKET, previous_value, time_bucket
from ledgerflow.operators.snapshot import create_snapshot, merge_snapshot, read_snapshot
from ledgerflow.plans import duck
from ledgerflow.session import fresh_dir
from ledgerflow.sources.dumps import read_dump
from ledgerflow.sources.sinks import write_table

PROFILES = "profile_changes"
DISCOUNTS = "discount_changes"

DEFAULT_AS_OF = dt.datetime(2026, 2, 15, 0, 0, 0)
DEFAULT_SPLIT = dt.datetime(2026, 2, 16, 0, 0, 0)


def profile_snapshot(changes: DataFrame) -> DataFrame:
    """Current profile per user of a profile changelog."""
    return table_snapshot(changes, key="key", order=["log_offset"], value="value").select(
        F.col("key").alias("user"), F.col("value").alias("profile"), "ts", "log_offset")


def current_profiles(spark: SparkSession, dump_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each user's current profile, stored as a snapshot table keyed by user."""
    path = out_dir or fresh_dir(spark, "current-profiles")
    write_table(profile_snapshot(read_dump(spark, dump_dir, PROFILES)), path)
    return spark.read.parquet(path)


CURRENT_PROFILES_SQL = """
SELECT key AS user, value AS profile, ts, log_offset
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY log_offset DESC) AS rn
      FROM profile_changes WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""


def compact_changelog(spark: SparkSession, dump_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log compaction: each key's latest record, delete markers kept, stored."""
    changes = read_dump(spark, dump_dir, PROFILES)
    path = out_dir or fresh_dir(spark, "compacted-profiles")
    write_table(latest_per_key(changes, "key", ["log_offset"]), path)
    return spark.read.parquet(path)


COMPACT_CHANGELOG_SQL = """
SELECT log_partition, log_offset, ts, key, value
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY log_offset DESC) AS rn
      FROM profile_changes WHERE key IS NOT NULL)
WHERE rn = 1
"""


def profiles_as_of(spark: SparkSession, dump_dir: str,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every user's profile in force at instant ``as_of`` (UTC).

    Records timed after the instant never matter, however early they were
    appended; among records at or before it the latest time wins, then the
    greatest offset.
    """
    changes = read_dump(spark, dump_dir, PROFILES)
    at = utc_instant(as_of)
    return (table_snapshot(changes, key="key", order=["ts", "log_offset"], value="value",
                           where=F.col("ts") <= at)
            .select(F.col("key").alias("user"), F.col("value").alias("profile"), "ts"))


PROFILES_AS_OF_SQL = """
SELECT key AS user, value AS profile, ts
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, log_offset DESC) AS rn
      FROM profile_changes
      WHERE key IS NOT NULL AND ts <= TIMESTAMPTZ '2026-02-15 00:00:00+00')
WHERE rn = 1 AND value IS NOT NULL
"""


# ---------------------------------------------------------------- snapshot merge

def merge_profiles(spark: SparkSession, path: str, changes: DataFrame) -> list[int]:
    """Merge profile changes into the stored snapshot at ``path``; returns the rewritten parts.

    A null profile marks a deleted user, whose offset is kept.  A user's latest change counts only
    if its offset is greater than the stored one.
    """
    return merge_snapshot(spark, path, changes.select(F.col("key").alias("user"), F.col("value").alias("profile"), "log_offset"),
                          key="user", order="log_offset")


def profile_snapshot_upsert(spark: SparkSession, dump_dir: str, out_dir: str | None = None,
                            split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Keep a stored snapshot up to date by merging two batches of changes.

    The first batch holds the changes timed before ``split``, the second all
    others; it is merged twice to show that a repeated merge is a no-op.
    Returns the live rows (non-null profile) after the last merge.
    """
    base = out_dir or fresh_dir(spark, "profile-snapshot")
    changes = read_dump(spark, dump_dir, PROFILES)
    early = F.col("ts") < utc_instant(split)
    create_snapshot(spark, base)
    for batch in (changes.where(early), changes.where(~early), changes.where(~early)):
        merge_profiles(spark, base, batch)
    return read_snapshot(spark, base, "user string, profile string, log_offset bigint").where(F.col("profile").isNotNull())


PROFILE_SNAPSHOT_UPSERT_SQL = """
SELECT key AS user, value AS profile, log_offset
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY log_offset DESC) AS rn
      FROM profile_changes WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""


# ---------------------------------------------------------------- discounts

def valid_discount_changes(changes: DataFrame) -> DataFrame:
    """Changes that count, with their content ``_d``: a null value (delete) or a decodable ``{profile, amount}``.

    Anything else neither updates nor deletes.
    """
    return (with_decoded(changes, DISCOUNT_FIELDS)
            .where(F.col("value").isNull() | F.col("_d").isNotNull()))


def discount_snapshot(changes: DataFrame) -> DataFrame:
    """Current discount per profile key of a discount changelog."""
    latest = latest_per_key(valid_discount_changes(changes), "key", ["log_offset"])
    return latest.where(F.col("_d").isNotNull()).select(
        F.col("key").alias("profile_key"), F.col("_d.profile").alias("profile"),
        F.col("_d.amount").alias("amount"))


def current_discounts(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Current discount amount per profile, small enough for a broadcast lookup."""
    return discount_snapshot(read_dump(spark, dump_dir, DISCOUNTS))


DISCOUNT_OK = f"({duck.is_string('$.profile')} AND {duck.is_number('$.amount')})"

CURRENT_DISCOUNTS_SQL = f"""
SELECT key AS profile_key, {duck.string('$.profile')} AS profile, {duck.number('$.amount')} AS amount
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY log_offset DESC) AS rn
      FROM discount_changes
      WHERE key IS NOT NULL AND (value IS NULL OR {DISCOUNT_OK}))
WHERE rn = 1 AND value IS NOT NULL
"""


def profile_history(spark: SparkSession, dump_dir: str, bucket_seconds: int = DEFAULT_TIME_BUCKET) -> DataFrame:
    """Every period during which a user had a profile: from when, and until when it was replaced or deleted.

    A late record takes effect at its own time; of several at one time the last appended counts.
    Both neighbour lookups are split by time bucket, so a user with very many changes spreads out.
    """
    changes = (read_dump(spark, dump_dir, PROFILES).where(F.col("key").isNotNull()).groupBy("key", "ts")
               .agg(F.max_by(F.struct("value"), "log_offset").alias("_last")).select("key", "ts", "_last.value"))
    before = previous_value(changes, key="key", order=["ts"], value="value", bucket=time_bucket(F.col("ts"), bucket_seconds))
    turns = (before.where(F.col("prev").isNull() | ~F.col("value").eqNullSafe(F.col("prev.value")))
             .select("key", "ts", "value", (-F.unix_micros("ts")).alias("_back")))
    # Backwards in time, the preceding row is the next change.
    after = previous_value(turns, key="key", order=["_back"], value="ts", prev="next",
                           bucket=F.floor(F.col("_back") / (bucket_seconds * 1_000_000)))
    return after.where(F.col("value").isNotNull()).select(
        F.col("key").alias("user"), F.col("value").alias("profile"), F.col("ts").alias("valid_from"), F.col("next.value").alias("valid_to"))


PROFILE_HISTORY_SQL = """
WITH c AS (SELECT key, ts, value FROM profile_changes WHERE key IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY key, ts ORDER BY log_offset DESC) = 1),
t AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts) = 1
                           OR value IS DISTINCT FROM lag(value) OVER (PARTITION BY key ORDER BY ts))
SELECT key AS user, value AS profile, ts AS valid_from, next AS valid_to
FROM (SELECT *, lead(ts) OVER (PARTITION BY key ORDER BY ts) AS next FROM t)
WHERE value IS NOT NULL
"""

"""Colour jobs: free-text ``user,colour`` lines to the number of users per colour.

A line parses when it has a comma and a non-empty second field; user and
colour are the first two fields, lower-cased and not trimmed.  Lines apply
per user in ``(ts, log_partition, log_offset)`` order; a user's current
colour is that of their last parsed line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import colour_fields
from ledgerflow.operators.latest import latest_per_key
from ledgerflow.operators.sequence import DEFAULT_TIME_BUCKET, previous_value, time_bucket
from ledgerflow.plans import duck
from ledgerflow.session import fresh_dir
from ledgerflow.sources.dumps import RECORD_ID, distinct_records, read_dump
from ledgerflow.sources.sinks import write_table

LINES = "colour_lines"
APPLY_ORDER = ["ts", "log_partition", "log_offset"]


def parse_lines(lines: DataFrame, deny: Sequence[str] = ()) -> DataFrame:
    """Parsed colour changes ``(log_partition, log_offset, ts, user, colour)``.

    The record key is ignored.  Colours in ``deny`` (compared exactly, after
    lower-casing) are dropped; the default list is empty.
    """
    user, colour = colour_fields(F.col("value"))
    parsed = lines.select(*RECORD_ID, "ts", user.alias("user"), colour.alias("colour"))
    parsed = parsed.where(F.col("colour").isNotNull())
    if deny:
        parsed = parsed.where(~F.col("colour").isin(list(deny)))
    return distinct_records(parsed)


def parsed_changes(spark: SparkSession, dump_dir: str, deny: Sequence[str] = ()) -> DataFrame:
    return parse_lines(read_dump(spark, dump_dir, LINES), deny)


def parse_user_colour(spark: SparkSession, dump_dir: str, out_dir: str | None = None,
                      deny: Sequence[str] = ()) -> DataFrame:
    """Parsed (user, colour) changes stored as a changelog table keyed by user."""
    path = out_dir or fresh_dir(spark, "colour-changes")
    write_table(parsed_changes(spark, dump_dir, deny), path)
    return spark.read.parquet(path)


_PARTS = "string_split(value, ',')"
PARSED_SQL = f"""
SELECT log_partition, log_offset, ts, lower({_PARTS}[1]) AS user, lower({_PARTS}[2]) AS colour
FROM {duck.distinct_records(LINES)}
WHERE len({_PARTS}) >= 2 AND {_PARTS}[2] <> ''
"""
PARSE_USER_COLOUR_SQL = PARSED_SQL


def current_colours(changes: DataFrame) -> DataFrame:
    """Each user's colour after their last parsed line (a partial aggregate per user)."""
    return latest_per_key(changes, "user", APPLY_ORDER).select("user", "colour", "ts")


def current_colour_per_user(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Each user's current colour: the table the colour counts are built on."""
    return current_colours(parsed_changes(spark, dump_dir))


CURRENT_COLOUR_PER_USER_SQL = f"""
SELECT user, colour, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user ORDER BY ts DESC, log_partition DESC,
                                                  log_offset DESC) AS rn
  FROM ({PARSED_SQL}))
WHERE rn = 1
"""


def count_users(changes: DataFrame) -> DataFrame:
    """Users per colour, with a zero row for every colour some user once had.

    Every parsed line made its colour some user's current colour when it
    was applied, so the colours to report are exactly the distinct parsed
    colours.  Both sides are small aggregates; no window is needed.
    """
    counts = current_colours(changes).groupBy("colour").agg(F.count("*").alias("users"))
    seen = changes.select("colour").distinct()
    return (seen.join(counts, "colour", "left")
            .select("colour", F.coalesce(F.col("users"), F.lit(0).cast("long")).alias("users")))


def colour_counts(spark: SparkSession, dump_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number of users whose current colour is each colour, zeros included.

    The parsed changes are persisted as a changelog table first; the counts
    are computed from that table and stored keyed by colour.
    """
    base = out_dir or fresh_dir(spark, "colour-counts")
    changelog = write_table(parsed_changes(spark, dump_dir), f"{base}/changes")
    counts = count_users(spark.read.parquet(changelog))
    write_table(counts, f"{base}/counts")
    return spark.read.parquet(f"{base}/counts")


COLOUR_COUNTS_SQL = f"""
WITH p AS ({PARSED_SQL}), cur AS ({CURRENT_COLOUR_PER_USER_SQL}),
c AS (SELECT colour, count(*) AS users FROM cur GROUP BY colour)
SELECT s.colour, coalesce(c.users, 0) AS users
FROM (SELECT DISTINCT colour FROM p) s LEFT JOIN c USING (colour)
"""


def change_deltas(changes: DataFrame, bucket_seconds: int = DEFAULT_TIME_BUCKET) -> DataFrame:
    """Signed count changes per colour as users move between colours.

    Each parsed line adds +1 to its colour and, when the user had an earlier
    line, -1 to that line's colour (even if it is the same colour).  The
    predecessor lookup is split by time bucket so a hot user spreads out.
    """
    with_prev = previous_value(changes, key="user", order=APPLY_ORDER, value="colour",
                               bucket=time_bucket(F.col("ts"), bucket_seconds))
    plus = with_prev.select(*RECORD_ID, F.lit(1).alias("delta"), "user", "colour")
    minus = with_prev.where(F.col("prev").isNotNull()).select(
        *RECORD_ID, F.lit(-1).alias("delta"), "user", F.col("prev.value").alias("colour"))
    return plus.unionByName(minus)


def colour_change_deltas(spark: SparkSession, dump_dir: str,
                         bucket_seconds: int = DEFAULT_TIME_BUCKET) -> DataFrame:
    """The retraction stream behind the colour counts."""
    return change_deltas(parsed_changes(spark, dump_dir), bucket_seconds)


COLOUR_CHANGE_DELTAS_SQL = f"""
WITH p AS (SELECT *, lag(colour) OVER (PARTITION BY user ORDER BY ts, log_partition, log_offset)
                       AS prev,
                  row_number() OVER (PARTITION BY user ORDER BY ts, log_partition, log_offset)
                       AS rn
           FROM ({PARSED_SQL}))
SELECT log_partition, log_offset, 1 AS delta, user, colour FROM p
UNION ALL
SELECT log_partition, log_offset, -1 AS delta, user, prev AS colour FROM p WHERE rn > 1
"""


def colour_counts_by_key(spark: SparkSession, dump_dir: str) -> DataFrame:
    """For each colour, the record keys and the users whose current colour it is.

    Only lines with a record key count.  Keys are exact text, users are the lines' own, so the two
    counts show how far keys and users agree.
    """
    user, colour = colour_fields(F.col("value"))
    lines = distinct_records(read_dump(spark, dump_dir, LINES).where(F.col("key").isNotNull())
                             .select(*RECORD_ID, "ts", "key", user.alias("user"), colour.alias("colour"))
                             .where(F.col("colour").isNotNull()))

    def marked(rows: DataFrame, keys: int, users: int) -> DataFrame:
        return rows.select("colour", F.lit(keys).alias("keys"), F.lit(users).alias("users"))

    return (marked(lines, 0, 0).union(marked(latest_per_key(lines, "key", APPLY_ORDER), 1, 0))
            .union(marked(latest_per_key(lines, "user", APPLY_ORDER), 0, 1))
            .groupBy("colour").agg(F.sum("keys").alias("keys"), F.sum("users").alias("users")))


COLOUR_COUNTS_BY_KEY_SQL = f"""
WITH p AS (SELECT key, ts, log_partition, log_offset, lower({_PARTS}[1]) AS user, lower({_PARTS}[2]) AS colour
           FROM {duck.distinct_records(LINES)}
           WHERE key IS NOT NULL AND len({_PARTS}) >= 2 AND {_PARTS}[2] <> ''),
k AS (SELECT arg_max(colour, (ts, log_partition, log_offset)) AS colour FROM p GROUP BY key),
u AS (SELECT arg_max(colour, (ts, log_partition, log_offset)) AS colour FROM p GROUP BY user)
SELECT colour, (SELECT count(*) FROM k WHERE k.colour = s.colour) AS keys,
       (SELECT count(*) FROM u WHERE u.colour = s.colour) AS users
FROM (SELECT DISTINCT colour FROM p) s
"""

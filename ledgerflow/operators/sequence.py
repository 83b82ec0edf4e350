"""Order-sensitive operators per key, split into ordered buckets.

A plain window partitioned by key puts all of one key's rows into one task;
a key holding a third of the log would then hold a third of the work.  Each
operator here therefore also partitions by a bucket column (a range of
record times or log offsets) and carries a small per-bucket summary into
the next bucket: the last table row for an as-of lookup, the last value for
a predecessor, the exact subtotal for a running sum.  The summaries are
computed from a per-(key, bucket) aggregate, which is partial and tiny, and
enter each bucket as one extra "carry" row sorted first.  The big data is
shuffled once, by (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import EXACT, combine, exact_part, spill_part

# Default bucket widths: an hour of record time, 2^18 log offsets.
DEFAULT_TIME_BUCKET = 3_600
DEFAULT_OFFSET_BUCKET = 1 << 18


def time_bucket(ts: Column, seconds: int) -> Column:
    """Index of the ``seconds``-wide slice of time that ``ts`` falls in."""
    width = F.lit(int(seconds) * 1_000_000)
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, width)) / width).cast("long")


def offset_bucket(offset: Column, size: int = DEFAULT_OFFSET_BUCKET) -> Column:
    """Index of the ``size``-wide slice of log offsets that ``offset`` falls in."""
    width = F.lit(int(size))
    return ((offset - F.pmod(offset, width)) / width).cast("long")


_ROWS_TO_HERE = (Window.unboundedPreceding, Window.currentRow)


def asof_lookup(left: DataFrame, right: DataFrame, *, left_key: str, right_key: str,
                left_time: str, right_time: str, right_order: str,
                payload: Sequence[str], bucket_seconds: int = DEFAULT_TIME_BUCKET,
                match: str = "match") -> DataFrame:
    """For each left row, the latest right row of its key at or before its time.

    "Latest" is the greatest ``(right_time, right_order)``; a right row at
    exactly the left row's time applies.  The result is ``left`` with one
    extra struct column ``match`` holding ``right_time``, ``right_order`` and
    ``payload`` of that row, or null when the key has none so far.  Null
    payload values are kept, so a delete marker in a changelog is a match
    whose value is null, not a fall-back to an older version.
    """
    lk, rk = F.col(left_key), F.col(right_key)
    r_struct = F.struct(F.col(right_time).alias(right_time), F.col(right_order).alias(right_order),
                        *[F.col(c) for c in payload])
    r_rows = (right.where(rk.isNotNull())
              .select(rk.alias("_k"), time_bucket(F.col(right_time), bucket_seconds).alias("_b"),
                      F.col(right_time).alias("_t"), F.lit(0).alias("_side"),
                      F.col(right_order).cast("long").alias("_o"), r_struct.alias("_r")))
    l_rows = left.select(lk.alias("_k"), time_bucket(F.col(left_time), bucket_seconds).alias("_b"),
                         F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
                         F.lit(None).cast("long").alias("_o"),
                         F.struct(*[F.col(c) for c in left.columns]).alias("_l"))

    # Last right row of every (key, bucket), then for every bucket holding
    # left rows the last right row of the buckets before it.
    last_in_bucket = r_rows.groupBy("_k", "_b").agg(
        F.max_by("_r", F.struct("_t", "_o")).alias("_r"))
    wanted = l_rows.select("_k", "_b").distinct()
    by_key = Window.partitionBy("_k").orderBy("_b", "_side").rowsBetween(*_ROWS_TO_HERE)
    carry = (wanted.select("_k", "_b", F.lit(0).alias("_side"), F.lit(None).alias("_r"))
             .unionByName(last_in_bucket.select("_k", "_b", F.lit(1).alias("_side"), "_r"))
             .withColumn("_c", F.last("_r", ignorenulls=True).over(by_key))
             .where((F.col("_side") == 0) & F.col("_c").isNotNull())
             .select("_k", "_b", F.lit(None).cast("timestamp").alias("_t"), F.lit(0).alias("_side"),
                     F.lit(None).cast("long").alias("_o"), F.col("_c").alias("_r")))

    l_type = l_rows.schema["_l"].dataType
    r_type = r_rows.schema["_r"].dataType
    frame = (r_rows.withColumn("_l", F.lit(None).cast(l_type))
             .unionByName(carry.withColumn("_l", F.lit(None).cast(l_type)))
             .unionByName(l_rows.withColumn("_r", F.lit(None).cast(r_type))))
    in_bucket = (Window.partitionBy("_k", "_b")
                 .orderBy(F.col("_t").asc_nulls_first(), "_side", "_o")
                 .rowsBetween(*_ROWS_TO_HERE))
    return (frame.withColumn(match, F.last("_r", ignorenulls=True).over(in_bucket))
            .where(F.col("_side") == 1)
            .select("_l.*", match))


def previous_value(df: DataFrame, *, key: str, order: Sequence[str], value: str,
                   bucket: Column, prev: str = "prev") -> DataFrame:
    """``df`` plus ``prev``: the ``value`` of the key's preceding row, in ``order``.

    ``prev`` is a struct ``{value}`` so that "no earlier row" (null struct)
    differs from "an earlier row whose value was null".  Rows with a null key
    have no predecessor.
    """
    o = F.struct(*[F.col(c) for c in order])
    rows = df.select(F.col(key).alias("_k"), bucket.alias("_b"), o.alias("_o"),
                     F.struct(F.col(value).alias("value")).alias("_v"),
                     F.lit(False).alias("_carry"),
                     F.struct(*[F.col(c) for c in df.columns]).alias("_row"))
    keyed = rows.where(F.col("_k").isNotNull())
    last_in_bucket = keyed.groupBy("_k", "_b").agg(F.max_by("_v", "_o").alias("_v"))
    by_key = Window.partitionBy("_k").orderBy("_b")
    carry = (last_in_bucket.withColumn("_c", F.lag("_v").over(by_key))
             .where(F.col("_c").isNotNull())
             .select("_k", "_b", F.lit(None).cast(rows.schema["_o"].dataType).alias("_o"),
                     F.col("_c").alias("_v"), F.lit(True).alias("_carry"),
                     F.lit(None).cast(rows.schema["_row"].dataType).alias("_row")))
    in_bucket = Window.partitionBy("_k", "_b").orderBy(F.col("_o").asc_nulls_first())
    out = (keyed.unionByName(carry)
           .withColumn(prev, F.lag("_v").over(in_bucket))
           .where(~F.col("_carry"))
           .select("_row.*", prev))
    nulls = rows.where(F.col("_k").isNull()).select(
        "_row.*", F.lit(None).cast(rows.schema["_v"].dataType).alias(prev))
    return out.unionByName(nulls)


def running_total(df: DataFrame, *, key: str, order: str, amount: str, bucket: Column,
                  total: str = "running", exact: str | None = None) -> DataFrame:
    """``df`` plus ``total``: the key's exact sum of ``amount`` up to each row.

    Rows are ordered by ``order`` within a key (unique per key).  The sum
    is kept as an exact decimal (plus a double part for amounts too large
    for it) and turned into a double once, so the last running total of a
    key equals its grand total bit for bit.  ``exact`` optionally names an
    extra output column with the decimal part, for exact comparisons.
    """
    rows = df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), bucket.alias("_b"), F.col(order).alias("_o"),
        exact_part(F.col(amount)).alias("_x"), spill_part(F.col(amount)).alias("_s"),
        F.lit(False).alias("_carry"), F.struct(*[F.col(c) for c in df.columns]).alias("_row"))
    subtotal = rows.groupBy("_k", "_b").agg(F.sum("_x").alias("_x"), F.sum("_s").alias("_s"))
    before = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (subtotal.select("_k", "_b", F.sum("_x").over(before).alias("_x"),
                             F.sum("_s").over(before).alias("_s"))
             .where(F.col("_x").isNotNull() | F.col("_s").isNotNull())
             .select("_k", "_b", F.lit(None).cast(rows.schema["_o"].dataType).alias("_o"),
                     F.col("_x").cast(EXACT).alias("_x"), "_s", F.lit(True).alias("_carry"),
                     F.lit(None).cast(rows.schema["_row"].dataType).alias("_row")))
    in_bucket = (Window.partitionBy("_k", "_b").orderBy(F.col("_o").asc_nulls_first())
                 .rowsBetween(*_ROWS_TO_HERE))
    out = (rows.unionByName(carry)
           .withColumn("_rx", F.sum("_x").over(in_bucket))
           .withColumn("_rs", F.sum("_s").over(in_bucket))
           .where(~F.col("_carry")))
    cols = ["_row.*", combine(F.col("_rx"), F.col("_rs")).alias(total)]
    if exact:
        cols.append(F.coalesce(F.col("_rx"), F.lit(0).cast(EXACT)).alias(exact))
    return out.select(*cols)


def join_by_place(df: DataFrame, values: DataFrame, *, key: str, place: Sequence[str], bucket: Column) -> DataFrame:
    """``df`` with the columns of ``values``, which has one row per key.

    A key's rows are dealt by ``place`` and ``bucket``, and only its places are joined by the key alone, so a key
    that holds much of ``df`` spreads over tasks.
    """
    placed = df.withColumn("_b", bucket)
    at = [key, *place, "_b"]
    return placed.join(placed.select(*at).distinct().join(values, key), at).drop("_b")


def exact_median(df: DataFrame, *, key: str, value: str, out: str = "median", width: float = 10.0) -> DataFrame:
    """Each key's exact median of ``value``: the middle value, or the mean of the two middle ones.

    Equal values are counted first.  Counts for ranges of ``width`` tell the one or two ranges that hold the middle, and only
    their values are put in order, so neither a key's rows nor its distinct values gather in one task.  Rows with a null value don't count.
    """
    counts = (df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
              .groupBy(key, F.floor(F.col(value) / width).alias("_b"), value).agg(F.count("*").alias("_n")))
    by_key, in_range = Window.partitionBy(key), Window.partitionBy(key, "_b")
    first, last = F.floor((F.col("_all") + 1) / 2), F.ceil((F.col("_all") + 1) / 2)
    ranges = (counts.groupBy(key, "_b").agg(F.sum("_n").alias("_in"))
              .withColumn("_upto", F.sum("_in").over(by_key.orderBy("_b").rowsBetween(*_ROWS_TO_HERE)))
              .withColumn("_all", F.sum("_in").over(by_key))
              .where((F.col("_upto") >= first) & (F.col("_upto") - F.col("_in") < last))
              .select(key, "_b", (F.col("_upto") - F.col("_in")).alias("_before"), "_all"))
    upto = F.col("_before") + F.sum("_n").over(in_range.orderBy(value).rowsBetween(*_ROWS_TO_HERE))
    return (counts.join(ranges, [key, "_b"]).withColumn("_upto", upto)
            .where((F.col("_upto") >= first) & (F.col("_upto") - F.col("_n") < last)).groupBy(key)
            .agg(((F.min(value) + F.max(value)) / 2).alias(out)))

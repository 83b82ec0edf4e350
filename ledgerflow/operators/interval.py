"""Interval join: equal keys and the right time within a window of the left time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.sequence import time_bucket


def interval_join(left: DataFrame, right: DataFrame, *, left_key: str, right_key: str,
                  left_time: str, right_time: str, before_seconds: int, after_seconds: int,
                  bucket_seconds: int | None = None) -> DataFrame:
    """Inner join of rows with equal keys and
    ``left_time - before <= right_time <= left_time + after`` (both ends included).

    Every pair in the window is returned; nothing is de-duplicated.  Besides
    the key, both sides are joined on a time bucket: a left row sits in the
    bucket of its time, and a right row is copied into each bucket whose
    left rows it can match (at most two when the bucket is at least as wide
    as the window).  A key with many rows spread over time is thereby split
    into many join groups, and each pair is still found exactly once.
    Column names of the two sides must not clash.
    """
    width = bucket_seconds or max(before_seconds + after_seconds, 1)
    lt, rt = F.col(left_time), F.col(right_time)
    lo = time_bucket(rt - F.make_dt_interval(secs=F.lit(after_seconds)), width)
    hi = time_bucket(rt + F.make_dt_interval(secs=F.lit(before_seconds)), width)
    l_side = left.where(F.col(left_key).isNotNull()).withColumn("_jb", time_bucket(lt, width))
    r_side = (right.where(F.col(right_key).isNotNull())
              .withColumn("_jb", F.explode(F.sequence(lo, hi))))
    cond = ((l_side[left_key] == r_side[right_key]) & (l_side["_jb"] == r_side["_jb"])
            & (rt >= lt - F.make_dt_interval(secs=F.lit(before_seconds)))
            & (rt <= lt + F.make_dt_interval(secs=F.lit(after_seconds))))
    return l_side.join(r_side, cond, "inner").drop(l_side["_jb"]).drop(r_side["_jb"])

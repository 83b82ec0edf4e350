"""Groups of values that links tie together, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import shared_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """``(member, first)`` for every value in the columns ``a`` and ``b``: the smallest value that it is tied to, or itself.

    Links without a null count in both directions.  Every round hangs each value and its neighbours on the smallest of them, until all hang
    on one value directly; paths shrink fast, so rounds are few.  The smallest neighbour is a partial aggregate,
    and the join back is left to adaptive execution to split, so a value with very many links is no single task's work.
    """
    shared_dir(links.sparkSession)
    links = links.select("a", "b").where("a is not null and b is not null").checkpoint()
    now, seen = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), None
    while True:
        both = now.union(now.select("b", "a")).toDF("member", "other")
        first = both.groupBy("member").agg(F.min("other").alias("first")).withColumn("first", F.least("member", "first"))
        now = (both.join(first, "member").select(F.col("first").alias("a"), F.explode(F.array("member", "other")).alias("b"))
               .where("a < b").distinct().checkpoint())
        # Equal counts and sums of hashes mean that the round changed nothing.
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    members = links.select("a").union(links.select("b")).distinct().toDF("member")
    return (members.join(now.select(F.col("b").alias("member"), F.col("a").alias("first")), "member", "left")
            .select("member", F.coalesce("first", "member").alias("first")))

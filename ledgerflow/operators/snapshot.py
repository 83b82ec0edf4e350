"""Stored tables of the latest row per key, kept up to date by merges.

The rows are split by a hash of their key.  A merge writes new files for the parts that its changes
touch and leaves the others as they are, so a small merge into a large table stays small.  A merge log
names each part's valid files; it is written last, so a merge that breaks off changes nothing.
Merges into one table must not run at the same time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGES = "merge long, part int, files string"


def create_snapshot(spark: SparkSession, path: str, parts: int = 64) -> None:
    """Start an empty table below ``path``; choose ``parts`` so that a part fits in one task."""
    (spark.range(parts, numPartitions=1).selectExpr("0L as merge", "cast(id as int) as part", "cast(null as string) as files")
     .write.parquet(f"{path}/merges"))


def _parts(spark: SparkSession, path: str) -> tuple[int, dict[int, str | None]]:
    """Number of the last merge, and each part's valid files (None if it never had a row)."""
    newest = (spark.read.schema(MERGES).parquet(f"{path}/merges").groupBy("part")
              .agg(F.max(F.struct("merge", "files")).alias("last")).select("part", "last.*").collect())
    return max(r["merge"] for r in newest), {r["part"]: r["files"] for r in newest}


def merge_snapshot(spark: SparkSession, path: str, changes: DataFrame, key: str, order: str) -> list[int]:
    """Merge ``changes`` into the table: a row replaces the stored one of its key if its ``order`` is greater.

    So merging the same changes again alters nothing.  All merges have the same columns; rows with a null key are left
    out.  Returns the parts that were rewritten.
    """
    last, files = _parts(spark, path)
    part = F.pmod(F.xxhash64(key), F.lit(len(files))).cast("int")

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key).agg(F.max_by(F.struct(*changes.columns), order).alias("_row")).select("_row.*")

    latest = newest(changes.where(F.col(key).isNotNull())).persist()
    try:
        touched = sorted(r["part"] for r in latest.select(part.alias("part")).distinct().collect())
        if touched:
            stored = [files[p] for p in touched if files[p]]
            rows = newest(latest.unionByName(spark.read.schema(changes.schema).parquet(*stored))) if stored else latest
            new = f"{path}/rows-{uuid.uuid4().hex}"
            rows.withColumn("_part", part).repartition("_part").write.partitionBy("_part").parquet(new)
            named = [(last + 1, p, f"{new}/_part={p}") for p in touched]
            spark.createDataFrame(named, MERGES).coalesce(1).write.mode("append").parquet(f"{path}/merges")
    finally:
        latest.unpersist()
    return touched


def read_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table's rows after its last complete merge."""
    stored = [f for f in _parts(spark, path)[1].values() if f]
    return spark.read.schema(schema).parquet(*stored) if stored else spark.createDataFrame([], schema)

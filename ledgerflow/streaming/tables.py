"""Changelog tables maintained continuously: current profiles and colour counts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from ledgerflow.functions.text import colour_fields
from ledgerflow.sources.dumps import RECORD_ID, read_dump_stream
from ledgerflow.streaming.common import (
    KEY_GROUPS,
    batch_writer,
    drop_replayed,
    last_emitted,
    pack,
    run_available,
    unpack,
    use_rocksdb_state,
)


def current_profiles(spark: SparkSession, source: str, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Latest profile per user, emitting each touched user's value after every batch.

    A streaming ``max_by`` over the log offset in update mode: the state is
    one row per user, and a delete is emitted as a null profile.
    """
    changes = read_dump_stream(spark, source, "profile_changes", max_files_per_trigger)
    latest = (changes.where(F.col("key").isNotNull())
              .groupBy(F.col("key").alias("user"))
              .agg(F.max_by(F.struct("value", "log_offset", "ts"), "log_offset").alias("_l")))
    emitted = latest.select("user", F.col("_l.value").alias("profile"),
                            F.col("_l.log_offset").alias("log_offset"), F.col("_l.ts").alias("ts"))
    use_rocksdb_state(spark)
    writer = (emitted.writeStream.outputMode("update").foreachBatch(batch_writer(out))
              .option("checkpointLocation", checkpoint))
    return run_available(writer)


def final_profiles(spark: SparkSession, out: str) -> DataFrame:
    """Users whose last emitted row holds a profile, with that profile."""
    return (last_emitted(spark, out, "user").where(F.col("profile").isNotNull())
            .select("user", "profile"))


_DELTA_SCHEMA = T.StructType([
    T.StructField("colour", T.StringType()),
    T.StructField("delta", T.LongType()),
])


_PLACE = ["ts", "log_partition", "log_offset"]


class ColourMoves(StatefulProcessor):
    """Per group of users: turns colour lines into signed count changes.

    The state is a table of the users' current colours.  Of one batch's lines a user's last in ``(ts, log_partition,
    log_offset)`` order decides; copies of lines are removed before.  The user leaves the
    old colour (-1) and joins the new one (+1); colours held only in between are
    emitted with 0, as they are counted too.  Lines are read chunk by chunk, so a busy user's are never gathered.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.current = handle.getValueState("current", "users binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        last, met = None, set()
        for lines in rows:
            met.update(lines["colour"])
            last = pd.concat([last, lines]).sort_values(_PLACE).drop_duplicates("user", keep="last")
        now, moves = last[["user", "colour"]], [pd.Series(0, sorted(met)), last["colour"].value_counts()]
        if self.current.exists():
            before = unpack(self.current.get()[0])
            moved = before["user"].isin(now["user"])
            moves.append(-before.loc[moved, "colour"].value_counts())
            now = pd.concat([before[~moved], now])
        self.current.update((pack(now),))
        delta = pd.concat(moves).groupby(level=0).sum()
        yield pd.DataFrame({"colour": delta.index.astype(object), "delta": delta.to_numpy("int64")})

    def close(self) -> None:
        pass


def colour_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                  max_files_per_trigger: int | None = 1, user_groups: int = KEY_GROUPS) -> StreamingQuery:
    """Users per colour, retracting a user from the old colour when it changes.

    Spark does not count over a latest-per-key table in one streaming
    query, so the moves are made explicit: a stateful step over groups of users emits
    signed deltas (append), and a streaming sum per colour in update mode
    turns them into counts.  Each batch emits the colours it changed, zeros
    included.  Users are dealt over ``user_groups`` groups, fixed for a checkpoint's life.
    """
    lines = drop_replayed(read_dump_stream(spark, source, "colour_lines", max_files_per_trigger)
                          .select(*RECORD_ID, "ts", "value"))
    user, colour = colour_fields(F.col("value"))
    parsed = (lines.select(*RECORD_ID, "ts", user.alias("user"), colour.alias("colour"))
              .where(F.col("colour").isNotNull()))
    use_rocksdb_state(spark)
    group = F.pmod(F.xxhash64("user"), F.lit(int(user_groups))).cast("int")
    moves = parsed.withColumn("_group", group).groupBy("_group").transformWithStateInPandas(
        statefulProcessor=ColourMoves(), outputStructType=_DELTA_SCHEMA,
        outputMode="Append", timeMode="None")
    counts = moves.groupBy("colour").agg(F.sum("delta").alias("users"))
    use_rocksdb_state(spark)
    writer = (counts.writeStream.outputMode("update").foreachBatch(batch_writer(out))
              .option("checkpointLocation", checkpoint))
    return run_available(writer)


def final_counts(spark: SparkSession, out: str) -> DataFrame:
    """The last count emitted for every colour."""
    return last_emitted(spark, out, "colour").select("colour", F.col("users").cast("long"))

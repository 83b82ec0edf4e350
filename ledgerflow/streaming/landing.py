"""Landing and de-duplicating record logs continuously."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from ledgerflow.sources.dumps import RECORD_ID, read_dump_stream
from ledgerflow.streaming.common import (
    drop_replayed,
    keep_late_rows,
    run_available,
    use_rocksdb_state,
)

DEFAULT_DEDUPE_DELAY_SECONDS = 600
SEND_BUCKET = 1 << 10


def land_records(spark: SparkSession, source: str, table: str, checkpoint: str,
                 log: str = "bank_records", max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Append every new record of a dump folder to a stored table, each log position once.

    Spark's file sink records the files of each committed batch in its own
    log, so a batch replayed after a crash is not written twice; replayed
    and copied records are dropped before the sink by their log position.
    """
    stream = read_dump_stream(spark, source, log, max_files_per_trigger)
    use_rocksdb_state(spark)
    writer = (drop_replayed(stream).writeStream.format("parquet")
              .option("path", table).option("checkpointLocation", checkpoint))
    return run_available(writer)


class FirstSends(StatefulProcessor):
    """Passes on every send of a producer's range of send counters once: of one batch's copies, the earliest-positioned.

    The state is a bitmap of the counters already passed on.  A timer drops it once the watermark has passed
    the range's last record, so nothing stays of producers that went quiet or moved on.
    """

    def __init__(self, columns: list[str], bucket: int, delay_seconds: int) -> None:
        self.columns, self.bucket, self.delay = columns, bucket, delay_seconds * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.passed = handle.getValueState("passed", "bits binary, due_ms long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        bits, due = np.zeros(self.bucket, np.uint8), None
        if self.passed.exists():
            packed, due = self.passed.get()
            bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        first, latest = None, 0
        for chunk in rows:
            latest = max(latest, int(chunk["ts"].max().value // 1_000_000))
            chunk = chunk[bits[chunk["producer_seq"].to_numpy() % self.bucket] == 0]
            first = (pd.concat([first, chunk]).sort_values(RECORD_ID).drop_duplicates("producer_seq"))
        bits[first["producer_seq"].to_numpy() % self.bucket] = 1
        if due is None or latest + self.delay > due:
            if due is not None:
                self.handle.deleteTimer(due)
            due = latest + self.delay
            self.handle.registerTimer(due)
        self.passed.update((np.packbits(bits).tobytes(), due))
        yield first[self.columns]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.passed.clear()
        return iter([])

    def close(self) -> None:
        pass


def dedupe_sends(spark: SparkSession, source: str, table: str, checkpoint: str,
                 delay_seconds: int = DEFAULT_DEDUPE_DELAY_SECONDS, max_files_per_trigger: int | None = 1,
                 bucket: int = SEND_BUCKET) -> StreamingQuery:
    """Append each producer send to a table once, remembering sends only for ``delay_seconds`` of record time.

    Retries come at later offsets with the same producer and send counter.  One that comes after the delay may pass again.
    ``bucket``, a multiple of 8, is how many send counters share one state entry.
    """
    stream = read_dump_stream(spark, source, "bank_records", max_files_per_trigger)
    stream = keep_late_rows(stream.withWatermark("ts", f"{int(delay_seconds)} seconds"))
    use_rocksdb_state(spark)
    width = F.lit(int(bucket))
    group = ((F.col("producer_seq") - F.pmod("producer_seq", width)) / width).cast("long")
    sends = stream.withColumn("_bucket", group).groupBy("producer_id", "_bucket").transformWithStateInPandas(
        statefulProcessor=FirstSends(stream.columns, int(bucket), int(delay_seconds)), outputStructType=stream.schema,
        outputMode="Append", timeMode="EventTime")
    return run_available(sends.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint))

"""Shared pieces of the streaming jobs: replay filtering, per-batch outputs, runs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

BATCH_COLUMN, ATTEMPT_COLUMN = "batch_id", "attempt"


# Runs of so many offsets are dealt in turn to so many state entries per log partition.
REPLAY_BUCKET, REPLAY_LANES = 1 << 13, 32


class ReplayFilter(StatefulProcessor):
    """Passes every log position on once, whatever order files and records arrive in.

    A log partition's offsets are dealt over a fixed number of lanes, so a busy partition spreads over many groups.  A
    lane's state is the sorted edges of the ranges already passed on: it grows with the gaps in the log, not with
    its length.  Rows are streamed through, never gathered.
    """

    def __init__(self, columns: list[str], bucket: int, lanes: int) -> None:
        self.columns, self.bucket, self.lanes = columns, bucket, lanes

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.passed = handle.getValueState("ranges", T.StructType([T.StructField("edges", T.BinaryType())]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        edges = np.frombuffer(self.passed.get()[0], np.int64) if self.passed.exists() else np.zeros(0, np.int64)
        for chunk in rows:
            chunk = chunk.drop_duplicates(subset=["log_offset"])
            offsets = chunk["log_offset"].to_numpy(dtype="int64")
            # Places within the lane: its runs of offsets follow each other without a gap.
            places = offsets // (self.bucket * self.lanes) * self.bucket + offsets % self.bucket
            # A place lies in a range if an odd number of edges is at or before it.
            new = np.searchsorted(edges, places, side="right") % 2 == 0
            # Where one range ends and the next begins, the edge occurs twice and goes.
            values, times = np.unique(np.concatenate([edges, places[new], places[new] + 1]), return_counts=True)
            edges = values[times % 2 == 1]
            if new.any():
                yield chunk.loc[new, self.columns]
        self.passed.update((edges.tobytes(),))

    def close(self) -> None:
        pass


# Keys are dealt over so many groups where a state entry for each key would cost more than the work on it.
KEY_GROUPS = 256


def pack(rows: pd.DataFrame) -> bytes:
    """Rows as one binary state value."""
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(value: bytes) -> pd.DataFrame:
    """The rows that :func:`pack` stored."""
    return pa.ipc.open_stream(value).read_pandas()


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB: it spills to disk, and the per-key
    stateful processors need its multiple column families.  The provider is
    fixed in a query's checkpoint when the query first starts."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def drop_replayed(stream: DataFrame, bucket: int = REPLAY_BUCKET, lanes: int = REPLAY_LANES) -> DataFrame:
    """``stream`` without records whose log position was already delivered.

    ``bucket`` and ``lanes`` stay as they are for the life of a checkpoint.
    """
    use_rocksdb_state(stream.sparkSession)
    lane = F.pmod(F.floor(F.col("log_offset") / F.lit(int(bucket))), F.lit(int(lanes))).cast("int")
    return stream.withColumn("_lane", lane).groupBy("log_partition", "_lane").transformWithStateInPandas(
        statefulProcessor=ReplayFilter(list(stream.columns), int(bucket), int(lanes)), outputStructType=stream.schema,
        outputMode="Append", timeMode="None")


def keep_late_rows(stream: DataFrame, time: str = "ts") -> DataFrame:
    """``stream`` whose watermark still moves timers, but no longer makes Spark drop rows behind it.

    Spark drops them where a stateful operator reads the watermarked column itself; a computed copy isn't one.
    """
    return stream.withColumn(time, F.timestamp_micros(F.unix_micros(time)))


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch once, whatever breaks off and is replayed.

    Every attempt writes a folder of its own, ``path/batch_id=N/attempt=X``.  Only when it is complete does the small file
    ``path/_commits/N`` name it, and :func:`read_emitted` reads nothing else, so what a broken-off write left is never seen.
    A replayed batch that is named already writes nothing.  It is still run to the end (into Spark's
    no-op sink), so the stateful operators before it commit their state for that batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, base = batch.sparkSession, path.rstrip("/")
        commit = f"{base}/_commits/{batch_id}"
        if _file_system(spark, commit).exists(_hadoop_path(spark, commit)):
            consume(batch)
            return
        attempt = f"{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={uuid.uuid4().hex}"
        batch.write.parquet(f"{base}/{attempt}")
        # Creating the file fails if another attempt was named in the meantime.
        named = _file_system(spark, commit).create(_hadoop_path(spark, commit), False)
        named.write(bytearray(attempt, "utf-8"))
        named.close()
    return write


def fan_out(outputs: dict[str, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that computes each batch once and stores a selection of it at every path.

    Each path is written like :func:`batch_writer` does, so a replay after a crash between two of them stores only what is missing.
    """
    writers = [(select, batch_writer(path)) for path, select in outputs.items()]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for select, writer in writers:
                writer(select(batch), batch_id)
        finally:
            batch.unpersist()
    return write


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def consume(batch: DataFrame) -> None:
    """Run a batch to the end without storing anything."""
    batch.write.format("noop").mode("overwrite").save()


def read_emitted(spark: SparkSession, path: str) -> DataFrame:
    """All batches that :func:`batch_writer` stored completely, each once, with their ``batch_id``."""
    base = path.rstrip("/")
    attempts = [r["value"] for r in spark.read.text(f"{base}/_commits").collect()]
    return spark.read.option("basePath", base).parquet(*[f"{base}/{a}" for a in attempts]).drop(ATTEMPT_COLUMN)


def last_emitted(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The last emitted row per ``key`` of a per-batch output folder."""
    emitted = read_emitted(spark, path)
    latest = emitted.groupBy(key).agg(F.max_by(F.struct(*emitted.columns), BATCH_COLUMN).alias("_l"))
    return latest.select("_l.*")


# State partitions for each core, at most.
PARTITIONS_PER_CORE = 2


def run_available(writer) -> StreamingQuery:
    """Start a query that processes what is available now, and wait for it.

    Every batch opens and uploads every state partition, empty or not, so a query that starts anew gets no more
    of them than keep the cluster's cores busy.  A checkpoint keeps the number it began with.
    """
    spark, name = SparkSession.active(), "spark.sql.shuffle.partitions"
    wanted = spark.conf.get(name)
    spark.conf.set(name, str(min(int(wanted), PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)))
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(name, wanted)
    query.awaitTermination()
    return query

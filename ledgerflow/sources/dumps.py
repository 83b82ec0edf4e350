"""Record-log dumps: one folder (or file) of Parquet per log.

Every dump carries the log position ``(log_partition, log_offset)``, the
producer's record time ``ts``, the record ``key`` and the text ``value``.
The bank log also carries the sending producer and its send counter.  The
sink that wrote the dumps is at-least-once, so a record may appear twice as
two identical rows; :func:`distinct_records` collapses those copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_COLUMNS = [
    T.StructField("log_partition", T.IntegerType(), True),
    T.StructField("log_offset", T.LongType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
]

LOG_SCHEMA = T.StructType(_LOG_COLUMNS)
BANK_SCHEMA = T.StructType(_LOG_COLUMNS + [
    T.StructField("producer_id", T.LongType(), True),
    T.StructField("producer_seq", T.LongType(), True),
])

# The six logs and their declared schemas; nothing is inferred.
DUMP_SCHEMAS: dict[str, T.StructType] = {
    "bank_records": BANK_SCHEMA,
    "user_orders": LOG_SCHEMA,
    "payment_log": LOG_SCHEMA,
    "profile_changes": LOG_SCHEMA,
    "discount_changes": LOG_SCHEMA,
    "colour_lines": LOG_SCHEMA,
}

RECORD_ID = ["log_partition", "log_offset"]


def dump_schema(log: str) -> T.StructType:
    return DUMP_SCHEMAS[log]


def dump_path(base_dir: str, log: str) -> str:
    """Location of one log's dump inside a folder of dumps."""
    return f"{base_dir.rstrip('/')}/{log}.parquet"


def read_dump(spark: SparkSession, base_dir: str, log: str) -> DataFrame:
    """Read one log's dump in batch with its declared schema."""
    return spark.read.schema(dump_schema(log)).parquet(dump_path(base_dir, log))


def read_dump_stream(spark: SparkSession, path: str, log: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder that a log-to-file sink keeps appending to, as a stream."""
    reader = spark.readStream.schema(dump_schema(log))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def distinct_records(df: DataFrame, flags: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """One row per log position: collapse the sink's repeated writes.

    Copies are identical rows, and every column a job derives from a record
    is a function of that record, so a projected copy is still identical.
    The rows are therefore collapsed with a hash aggregate grouped by the
    columns, with a map-side partial step (copies inside one input split
    never reach the shuffle), instead of a sort-based ``first`` per position.

    ``flags`` names fixed-width columns (booleans, numbers) that later
    filters test.  They are carried as aggregate results rather than
    grouping columns, so such a filter stays above the aggregate: pushed
    below it, the optimizer would inline the decoding that produced the
    flag into the filter and run the parse again.
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"distinct_records needs the log position columns, missing {missing}")
    if not flags:
        return df.distinct()
    keys = [c for c in df.columns if c not in flags]
    return df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in flags]).select(*df.columns)


def stream_scan(spark: SparkSession, base_dir: str, log: str = "bank_records") -> DataFrame:
    """A log read as keyed facts: every record once, all columns unchanged."""
    return distinct_records(read_dump(spark, base_dir, log))


# Reference SQL (DuckDB): every bank record once, columns unchanged.
STREAM_SCAN_SQL = """
SELECT DISTINCT ON (log_partition, log_offset)
       log_partition, log_offset, ts, key, value, producer_id, producer_seq
FROM bank_records
"""

"""Building small record-log dumps by hand for tests."""

import datetime as dt
import tempfile

from ledgerflow.sources.dumps import dump_schema


def at(hh, mm=0, ss=0, us=0, day=1):
    return dt.datetime(2026, 2, day, hh, mm, ss, us)


def write_dump(spark, folder, log, rows):
    """Write ``rows`` (tuples in the log's column order) as ``folder/<log>.parquet``."""
    spark.createDataFrame(rows, dump_schema(log)).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/{log}.parquet")


def new_folder():
    return tempfile.mkdtemp(prefix="ledgerflow-dump-")

"""Message-broker records as rows of a log, and rows as records to send.

Spark's Kafka source delivers ``topic``, ``partition``, ``offset``, ``timestamp`` and the bytes of ``key`` and
``value``; its sink takes ``topic``, ``key`` and ``value``.  These functions map between that form and this library's, for
tables and streams alike, wherever the records come from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.dumps import dump_path, dump_schema
from ledgerflow.sources.sinks import write_table


def log_rows(records: DataFrame, topic: str, log: str) -> DataFrame:
    """The records of ``topic`` as rows of ``log``, keys and values read as UTF-8; null stays null.

    What a broker doesn't deliver, such as a producer's send counter, is null.
    """
    rows = records.where(F.col("topic") == topic)
    given = {"log_partition": F.col("partition"), "log_offset": F.col("offset"), "ts": F.col("timestamp"),
             "key": F.col("key"), "value": F.col("value")}
    return rows.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in dump_schema(log).fields])


def topic_records(rows: DataFrame, topic: str, key: Column, value: Column) -> DataFrame:
    """Rows as records to send to ``topic``, with text keys and values as UTF-8 bytes."""
    return rows.select(F.lit(topic).alias("topic"), key.cast("string").cast("binary").alias("key"),
                       value.cast("string").cast("binary").alias("value"))


def land_topics(records: DataFrame, topics: dict[str, str], folder: str) -> str:
    """Store each topic as the dump of a log below ``folder``; ``topics`` maps their names to logs.

    All batch jobs can then read the folder, without asking the broker again.
    """
    for topic, log in topics.items():
        write_table(log_rows(records, topic, log), dump_path(folder, log))
    return folder

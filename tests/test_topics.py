"""Mapping between broker records and log rows."""

from pyspark.sql import functions as F

from ledgerflow.sources.dumps import dump_schema, read_dump
from ledgerflow.sources.topics import land_topics, topic_records
from tests.dumps import at, new_folder

RECORDS = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def test_records_become_log_rows_and_records_again(spark):
    # Made-up records of two topics; one is a delete, one has no key, one is not ASCII.
    rows = [("a", 0, 1, at(1), b"u1", "größe".encode()), ("a", 1, 7, at(2), b"u2", None), ("a", 0, 2, at(3), None, b""),
            ("b", 0, 1, at(1), b"x", b"{}"), ("c", 0, 1, at(1), b"other", b"other")]
    folder = land_topics(spark.createDataFrame([(t, p, o, s, k and bytearray(k), v if v is None else bytearray(v)) for t, p, o, s, k, v in rows], RECORDS),
                         {"a": "profile_changes", "b": "bank_records"}, new_folder() + "/logs")
    landed = read_dump(spark, folder, "profile_changes")
    assert landed.schema == dump_schema("profile_changes")
    assert sorted(map(tuple, landed.drop("ts").collect()), key=str) == [(0, 1, "u1", "größe"), (0, 2, None, ""), (1, 7, "u2", None)]
    assert read_dump(spark, folder, "bank_records").first()["producer_seq"] is None
    sent = topic_records(landed, "a", F.col("key"), F.col("value"))
    assert [c[1] for c in sent.dtypes] == ["string", "binary", "binary"]
    assert {(r["topic"], r["key"] and bytes(r["key"]), r["value"] if r["value"] is None else bytes(r["value"])) for r in sent.collect()} == {
        (t, k, v) for t, _, _, _, k, v in rows if t == "a"}

"""Generated transactions: user rule, amount range and decodability."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.functions.json_codec import BANK_FIELDS, with_decoded
from ledgerflow.plans.generate import generate_transactions, transactions


def test_user_rule_and_amounts(spark):
    ids = spark.range(15).withColumn("clock", F.lit(dt.datetime(2026, 2, 1, 10, 0, 0, 123456)))
    gen = transactions(ids, "id", "clock", F.lit(1).cast("long"), F.col("id"))
    users = [r["key"] for r in gen.orderBy("producer_seq").collect()]
    counts = {u: users.count(u) for u in set(users)}
    assert counts == {"holder-a": 3, "holder-b": 5, "holder-c": 2, "holder-d": 5}
    assert users[0] == "holder-a" and users[3] == "holder-c" and users[2] == "holder-b"
    decoded = with_decoded(gen, BANK_FIELDS).select("key", "_d.*").collect()
    assert all(r["user"] == r["key"] for r in decoded)
    assert all(-10.0 <= r["balance"] < 90.0 for r in decoded)
    assert {r["event_time"] for r in decoded} == {dt.datetime(2026, 2, 1, 10, 0, 0, 123456)}


def test_generated_log_grows_with_the_bank_log(spark, small_dir):
    gen = generate_transactions(spark, small_dir)
    n_positions = spark.read.parquet(f"{small_dir}/bank_records.parquet").select(
        "log_partition", "log_offset").distinct().count()
    assert gen.count() == n_positions
    assert with_decoded(gen, BANK_FIELDS).where(F.col("_d").isNull()).count() == 0
    assert with_decoded(gen, BANK_FIELDS).select("_d.balance").distinct().count() > 0.95 * n_positions
    again = generate_transactions(spark, small_dir)
    assert sorted(map(tuple, gen.collect())) == sorted(map(tuple, again.collect()))

"""Amounts of any size, logs in any file order, and one parse per payload."""

import datetime as dt

import pytest
from ledgerflow.plans import bank, orders
from ledgerflow.sources.dumps import BANK_SCHEMA
from ledgerflow.streaming import landing

START = dt.datetime(2026, 2, 1, 12)


def bank_log(spark, folder, balances, user="ada"):
    """A made-up bank log with one record per balance."""
    rows = [(0, i, START, user, f'{{"user":"{user}","balance":{b!r},"timestamp":"2026-02-01T12:00:00"}}', 1, i)
            for i, b in enumerate(balances)]
    spark.createDataFrame(rows, BANK_SCHEMA).write.parquet(f"{folder}/bank_records.parquet")
    return str(folder)


def test_large_withdrawal_overdraws_and_changes_are_stored(spark, tmp_path):
    folder = bank_log(spark, tmp_path, [5.0, -2e15])
    low = bank.lowest_balance(spark, folder).first()
    assert (low["lowest"], low["at_offset"], low["overdrawn"]) == (5 - 2e15, 1, True)
    bank.balance_changelog(spark, folder, out_dir=f"{tmp_path}/changes")
    stored = {r["log_offset"]: (r["key"], r["value"]) for r in spark.read.parquet(f"{tmp_path}/changes").collect()}
    assert stored[0] == ("ada", "5.0") and float(stored[1][1]) == 5 - 2e15


def test_strict_jobs_succeed_on_a_valid_log(spark, tmp_path):
    folder = bank_log(spark, tmp_path, [5.0, 2.5])
    assert bank.validate_bank_records_strict(spark, folder).count() == 2
    assert [tuple(r)[:2] for r in bank.bank_balances(spark, folder).collect()] == [("ada", 7.5)]


def test_records_land_once_in_any_file_order(spark, tmp_path):
    for name, offsets in (("a", range(10, 20)), ("b", range(10)), ("c", range(5, 15))):
        rows = [(0, i, START, "ada", str(i), 1, i) for i in offsets]
        spark.createDataFrame(rows, BANK_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/log/{name}")
        landing.land_records(spark, f"{tmp_path}/log/*", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert sorted(r["log_offset"] for r in spark.read.parquet(f"{tmp_path}/out").collect()) == list(range(20))


@pytest.mark.parametrize("job, scans", [(orders.expensive_orders, 1), (orders.order_product_lines, 1), (orders.order_payment_matches, 2)])
def test_each_payload_is_parsed_once(spark, small_dir, job, scans):
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("parseJson") + plan.count("try_parse_json") <= scans

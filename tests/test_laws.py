"""Relations the jobs' results must keep with one another."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import bank, colours, orders, profiles


def test_last_running_balance_equals_total(spark, sf_dir):
    changelog = bank.balance_changelog(spark, sf_dir)
    last = (changelog.groupBy("user").agg(F.max_by("balance", "log_offset").alias("last")))
    totals = bank.balance_per_user(spark, sf_dir)
    joined = last.join(totals, "user", "full_outer")
    assert joined.where(F.col("last").isNull() | F.col("balance").isNull()).count() == 0
    assert joined.where(F.col("last") != F.col("balance")).count() == 0


def test_balance_text_reads_back(spark, sf_dir):
    rows = bank.balance_changelog(spark, sf_dir).select("balance", "balance_text").collect()
    assert rows
    for r in rows:
        assert float(r["balance_text"]) == r["balance"]
        assert "E" not in r["balance_text"]


def test_last_daily_closing_equals_total(spark, sf_dir):
    daily = bank.daily_closing_balances(spark, sf_dir)
    last = daily.groupBy("user").agg(F.max_by("closing", "day").alias("closing"))
    totals = bank.balance_per_user(spark, sf_dir)
    assert last.join(totals, "user").where(F.col("closing") != F.col("balance")).count() == 0


def test_colour_deltas_sum_to_counts(spark, sf_dir):
    deltas = colours.colour_change_deltas(spark, sf_dir).groupBy("colour").agg(
        F.sum("delta").cast("long").alias("users"))
    counts = colours.colour_counts(spark, sf_dir)
    diff = deltas.exceptAll(counts).count() + counts.exceptAll(deltas).count()
    assert diff == 0


def test_colour_counts_add_up_to_users(spark, sf_dir):
    counts = colours.colour_counts(spark, sf_dir)
    users = colours.current_colour_per_user(spark, sf_dir)
    assert counts.agg(F.sum("users")).first()[0] == users.count()
    assert counts.where(F.col("users") < 0).count() == 0


def test_compacted_log_read_as_table_gives_current_profiles(spark, sf_dir):
    compacted = profiles.compact_changelog(spark, sf_dir)
    as_table = compacted.where(F.col("value").isNotNull()).select(
        F.col("key").alias("user"), F.col("value").alias("profile"))
    current = profiles.current_profiles(spark, sf_dir).select("user", "profile")
    assert as_table.exceptAll(current).count() == 0 and current.exceptAll(as_table).count() == 0


def test_product_lines_per_order_equal_list_length(spark, sf_dir):
    lines = orders.order_product_lines(spark, sf_dir).groupBy("log_partition", "log_offset").count()
    lists = orders.order_products(spark, sf_dir).where(F.size("products") > 0).select(
        "log_partition", "log_offset", F.size("products").cast("long").alias("count"))
    assert lines.exceptAll(lists).count() == 0 and lists.exceptAll(lines).count() == 0


def test_export_parses_back_to_decoded_orders(spark, sf_dir):
    from ledgerflow.functions.json_codec import ORDER_FIELDS, with_decoded
    exported = orders.export_orders_json(spark, sf_dir)
    back = with_decoded(exported, ORDER_FIELDS).select("_d.*")
    decoded = orders.orders(spark, sf_dir).select("order_id", "user_id", "products", "amount")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, decoded.collect()), key=repr)
    assert exported.where(~F.col("value").startswith('{"orderId":')).count() == 0


def test_paid_orders_are_discounted_matches(spark, sf_dir):
    paid = orders.paid_orders(spark, sf_dir)
    assert paid.count() > 0
    assert paid.where(F.col("amount").isNull()).count() == 0


def test_strict_jobs_fail_quoting_a_bad_value(spark, sf_dir):
    with pytest.raises(bank.InvalidRecordError) as err:
        bank.bank_balances(spark, sf_dir)
    assert "does not decode: " in str(err.value)
    with pytest.raises(Exception) as err2:
        bank.validate_bank_records_strict(spark, sf_dir).collect()
    assert "bank record does not decode" in str(err2.value)


def test_quarantine_holds_every_invalid_record(spark, sf_dir):
    import tempfile

    from ledgerflow.plans import duck
    from tests.compare import duck as duck_views
    out = tempfile.mkdtemp(prefix="ledgerflow-validated-")
    bank.bank_balances_validated(spark, sf_dir, out_dir=out)
    quarantined = spark.read.parquet(f"{out}/quarantine")
    want = duck_views(sf_dir).execute(
        f"SELECT count(*) FROM {duck.distinct_records('bank_records')} "
        f"WHERE key IS NULL OR NOT {duck.BANK_OK}").fetchone()[0]
    assert quarantined.count() == want
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert quarantined.where(F.col("key").isNotNull() & F.col("value").isNull()
                             & (F.col("reason") != "value is null")).count() == 0

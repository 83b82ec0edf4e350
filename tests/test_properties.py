"""Properties: text forms round-trip, results do not depend on partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.text import double_text
from ledgerflow.plans import bank, colours, orders


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=1, max_size=50))
def test_double_text_round_trips_any_double(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for x, text in df.select("x", double_text(F.col("x")).alias("t")).collect():
        assert float(text) == x


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_results_do_not_depend_on_shuffle_partitions(spark, sf_dir):
    jobs = [bank.balance_per_user, bank.balance_changelog, orders.orders_with_profile,
            orders.order_payment_matches, colours.colour_change_deltas]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [_rows(job(spark, sf_dir)) for job in jobs]
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = [_rows(job(spark, sf_dir)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b in zip(few, many):
        assert a == b

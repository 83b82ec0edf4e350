"""Jobs must not depend on the session time zone."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import bank, profiles
from ledgerflow.plans.generate import transactions
from tests.compare import assert_same


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_day_and_instant_jobs_ignore_session_zone(new_york, sf_dir):
    assert_same(bank.daily_closing_balances(new_york, sf_dir), sf_dir, bank.DAILY_CLOSING_BALANCES_SQL,
                columns=["user", "day", "n_day", "closing"])
    got = profiles.profiles_as_of(new_york, sf_dir).select("user", "profile")
    assert_same(got, sf_dir, profiles.PROFILES_AS_OF_SQL, columns=["user", "profile"])


def test_generated_timestamp_text_is_utc(new_york):
    ids = new_york.range(1).withColumn("clock", F.timestamp_micros(F.lit(1_770_000_000_000_000)))
    value = transactions(ids, "id", "clock", F.lit(0).cast("long"), F.col("id")).first()["value"]
    assert '"timestamp":"2026-02-02T02:40:00.000000"' in value

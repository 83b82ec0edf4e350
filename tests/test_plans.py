"""Physical plans: broadcast where bounded, no nested loops, no Python, pruned scans."""

import pytest

from ledgerflow.plans import bank, colours, orders, profiles
from tests.test_jobs_match_sql import JOBS


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_discount_lookup_is_broadcast(spark, sf_dir):
    plan = plan_of(orders.discounted_orders(spark, sf_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_payment_matching_is_an_equi_join(spark, sf_dir):
    for df in (orders.order_payment_matches(spark, sf_dir), orders.paid_order_rows(spark, sf_dir)):
        plan = plan_of(df)
        assert "NestedLoop" not in plan and "Cartesian" not in plan


PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
# Jobs that store their result return a read of the stored table; build their plans from
# the functions that compute what they store instead.
COMPUTED = [bank.decoded, bank.amounts, orders.paid_order_rows, colours.parsed_changes,
            lambda s, d: profiles.profile_snapshot(orders.read_dump(s, d, "profile_changes"))]


@pytest.mark.parametrize("job", [j for j, _ in JOBS] + COMPUTED)
def test_batch_jobs_stay_in_the_jvm(spark, sf_dir, job):
    plan = plan_of(job(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    df = bank.balance_per_user(spark, sf_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "producer_id" not in plan and "producer_seq" not in plan
    assert "IsNotNull(key)" in plan
    matches = plan_of(orders.order_payment_matches(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(key)" in matches

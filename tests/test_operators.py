"""Bucketed keyed operators against brute-force Python on generated rows."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerflow.operators.interval import interval_join
from ledgerflow.operators.sequence import asof_lookup, offset_bucket, previous_value, running_total, time_bucket

T0 = dt.datetime(2026, 2, 1)


def _rows(seed, n, keys):
    rnd = random.Random(seed)
    # One hot key holds about a third of the rows; a null key appears too.
    return [(rnd.choice(keys[:1] * len(keys) + keys + [None]), T0 + dt.timedelta(minutes=rnd.randint(0, 3000)),
             i, round(rnd.uniform(-50, 90), 2)) for i in range(n)]


def test_asof_lookup_matches_brute_force(spark):
    keys = ["hot", "a", "b", "c"]
    left = _rows(1, 300, keys)
    right = [(k, t, o, f"v{o}" if o % 7 else None) for k, t, o, _ in _rows(2, 120, keys)]
    # Some right rows share the exact time of a left row: the right row applies.
    right += [(k, t, 10_000 + o, "tie") for k, t, o, _ in left[:10] if k]
    ldf = spark.createDataFrame(left, "key string, ts timestamp, id long, amount double")
    rdf = spark.createDataFrame(right, "rkey string, rts timestamp, roff long, val string")
    got = asof_lookup(ldf, rdf, left_key="key", right_key="rkey", left_time="ts", right_time="rts",
                      right_order="roff", payload=["val"], bucket_seconds=3600)
    result = {r["id"]: (None if r["match"] is None else (r["match"]["roff"], r["match"]["val"]))
              for r in got.collect()}
    assert len(result) == len(left)
    for k, t, i, _ in left:
        cands = [(rt, ro, v) for rk, rt, ro, v in right if k is not None and rk == k and rt <= t]
        want = None
        if cands:
            best = max(cands, key=lambda c: (c[0], c[1]))
            want = (best[1], best[2])
        assert result[i] == want, (k, t, i)


def test_previous_value_matches_brute_force(spark):
    rows = _rows(3, 400, ["hot", "x", "y"])
    df = spark.createDataFrame(rows, "key string, ts timestamp, id long, amount double")
    got = previous_value(df, key="key", order=["ts", "id"], value="amount",
                         bucket=time_bucket(F.col("ts"), 1800))
    result = {r["id"]: (None if r["prev"] is None else r["prev"]["value"]) for r in got.collect()}
    assert len(result) == len(rows)
    for k, t, i, _ in rows:
        earlier = [(rt, ri, a) for rk, rt, ri, a in rows if k is not None and rk == k and (rt, ri) < (t, i)]
        want = max(earlier)[2] if earlier else None
        assert result[i] == want


def test_running_total_matches_brute_force(spark):
    rows = _rows(4, 500, ["hot", "p", "q"])
    df = spark.createDataFrame(rows, "key string, ts timestamp, id long, amount double")
    got = running_total(df, key="key", order="id", amount="amount",
                        bucket=offset_bucket(F.col("id"), 16), exact="exact")
    result = {r["id"]: r["exact"] for r in got.collect()}
    totals = {}
    for k, _, i, a in sorted(rows, key=lambda r: r[2]):
        if k is None:
            assert i not in result
            continue
        totals[k] = totals.get(k, Decimal(0)) + Decimal(repr(a))
        assert result[i] == totals[k]


def test_interval_join_matches_brute_force(spark):
    rnd = random.Random(5)
    left = [(f"o{rnd.randint(0, 5)}", T0 + dt.timedelta(seconds=rnd.randint(0, 7200)), i) for i in range(200)]
    right = [(f"o{rnd.randint(0, 5)}", T0 + dt.timedelta(seconds=rnd.randint(0, 7200)), j) for j in range(200)]
    right += [(k, t + dt.timedelta(minutes=5), 1000 + i) for k, t, i in left[:20]]
    right += [(k, t - dt.timedelta(minutes=5, microseconds=1), 2000 + i) for k, t, i in left[:20]]
    ldf = spark.createDataFrame(left, "lk string, lt timestamp, li long")
    rdf = spark.createDataFrame(right, "rk string, rt timestamp, rj long")
    got = interval_join(ldf, rdf, left_key="lk", right_key="rk", left_time="lt", right_time="rt",
                        before_seconds=300, after_seconds=300)
    pairs = sorted((r["li"], r["rj"]) for r in got.collect())
    w = dt.timedelta(minutes=5)
    want = sorted((i, j) for k, t, i in left for rk, rt, j in right if rk == k and t - w <= rt <= t + w)
    assert pairs == want


def test_ordered_fold_matches_brute_force(spark):
    from ledgerflow.operators.fold import ordered_fold
    rows = _rows(7, 600, ["hot", "m", "n"])
    df = spark.createDataFrame(rows, "key string, ts timestamp, id long, amount double")
    # A non-associative fold: an exponentially decayed balance.
    got = ordered_fold(df, key="key", order=["id"], value="amount", init=0.0,
                       step=lambda s, v: s * 0.5 + v, partitions=3)
    result = {r["id"]: r["state"] for r in got.collect()}
    state = {}
    for k, _, i, a in sorted(rows, key=lambda r: r[2]):
        if k is None:
            assert i not in result
            continue
        state[k] = state.get(k, 0.0) * 0.5 + a
        assert result[i] == state[k]


def test_sized_broadcast_only_below_the_bound(spark):
    from ledgerflow.operators.lookup import sized_broadcast
    small = spark.range(5).withColumnRenamed("id", "k")
    big = spark.range(100).withColumnRenamed("id", "k")
    facts = spark.range(1000).withColumn("k", F.col("id") % 100)

    def plan(lookup):
        return facts.join(lookup, "k")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan(sized_broadcast(small, max_rows=10)).lower()
    assert "broadcast" not in plan(sized_broadcast(big, max_rows=10)).lower()

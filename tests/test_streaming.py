"""Streaming jobs on hand-built logs appended in slices, with restarts and a replayed batch."""

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerflow.plans import colours, orders
from ledgerflow.sources.dumps import dump_schema
from ledgerflow.streaming import joins, landing, reminders, tables
from ledgerflow.streaming.common import ReplayFilter, batch_writer, read_emitted
from tests.dumps import at, new_folder, write_dump


def _append(spark, folder, log, rows, name):
    spark.createDataFrame(rows, dump_schema(log)).coalesce(1).write.parquet(f"{folder}/{name}")


def _forget_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def _bank_rows():
    # Made-up bank records with copies, a retry, invalid payloads and a null key.
    def rec(user, bal):
        return f'{{"user":"{user}","balance":{bal},"timestamp":"2026-02-01T10:00:00.123456789"}}'
    first = [(0, 0, at(1), "a", rec("a", 1.25), 7, 0), (0, 1, at(2), "b", rec("b", 2), 7, 1),
             (1, 0, at(2), "a", rec("a", -3), 8, 0), (1, 1, at(3), None, rec("x", 5), 8, 1),
             (0, 1, at(2), "b", rec("b", 2), 7, 1)]
    second = [(0, 1, at(2), "b", rec("b", 2), 7, 1), (0, 2, at(4), "b", "{oops", 7, 2),
              (0, 3, at(5), "a", rec("a", 10), 7, 3), (1, 2, at(5), "c", rec("c", 0.1), 8, 2),
              (1, 3, at(5), "c", rec("c", 0.1), 8, 2)]
    return first, second


def test_landing_stores_each_record_once(spark):
    base = new_folder()
    src, table, ck = f"{base}/src", f"{base}/table", f"{base}/ck"
    first, second = _bank_rows()
    _append(spark, src, "bank_records", first, "s0")
    landing.land_records(spark, f"{src}/*", table, ck)
    _forget_last_commit(ck)
    _append(spark, src, "bank_records", second, "s1")
    landing.land_records(spark, f"{src}/*", table, ck)
    stored = spark.read.parquet(table)
    assert stored.count() == stored.select("log_partition", "log_offset").distinct().count() == 8


def test_colour_counts_stream_matches_batch(spark):
    base = new_folder()
    src, out, ck = f"{base}/src", f"{base}/out", f"{base}/ck"
    # Made-up colour lines: a user changes colour across slices and repeats a line.
    lines = ["john,red", "Ann,GREEN,x", "JOHN,Green", "garbage", "bob,BlueG", "eve,", "ann,green",
             "bob,red", "john,red", "bob,red"]
    rows = [(i % 2, i, at(10, i), None, v) for i, v in enumerate(lines)]
    for i, chunk in enumerate((rows[:4], rows[4:7], rows[7:])):
        _append(spark, src, "colour_lines", chunk, f"s{i}")
        tables.colour_counts(spark, f"{src}/*", out, ck)
        if i == 1:
            _forget_last_commit(ck)
    got = {r["colour"]: r["users"] for r in tables.final_counts(spark, out).collect()}
    write_dump(spark, f"{base}/all", "colour_lines", rows)
    want = {r["colour"]: r["users"] for r in colours.colour_counts(spark, f"{base}/all").collect()}
    assert got == want == {"red": 2, "green": 1, "blueg": 0}


def test_colour_counts_share_state_between_users(spark):
    base = new_folder()
    # Made-up lines: forty users, half of whom change colour later.
    rows = [(0, i, at(10, i), None, f"user{i},red") for i in range(40)] + [(0, 40 + i, at(11, i), None, f"user{i},blue") for i in range(20)]
    for i, chunk in enumerate((rows[:40], rows[40:])):
        _append(spark, f"{base}/src", "colour_lines", chunk, f"s{i}")
        query = tables.colour_counts(spark, f"{base}/src/*", f"{base}/out", f"{base}/ck", user_groups=4)
        assert query.lastProgress.stateOperators[1].numRowsTotal <= 4
    assert {r["colour"]: r["users"] for r in tables.final_counts(spark, f"{base}/out").collect()} == {"red": 20, "blue": 20}


def test_order_payment_pairs_come_once_across_batches(spark):
    base = new_folder()

    def order(offset, name, time):
        return 0, offset, time, "u", f'{{"orderId":"{name}","userId":"u","products":["p"],"amount":1.5}}'

    def payment(offset, name, time):
        return 0, offset, time, name, f'{{"orderId":"{name}","status":"PAID"}}'
    # Made-up logs: copies in one batch and across batches, both ends of the window, and records a day and more behind.
    batches = [([order(0, "a", at(10)), order(0, "a", at(10)), order(1, "b", at(10))], [payment(0, "a", at(10, 5)), payment(1, "b", at(10, 5, 1))]),
               ([order(0, "a", at(10)), order(2, "c", at(9, day=3))], [payment(0, "a", at(10, 5)), payment(2, "a", at(9, 55)), payment(3, "z", at(9, day=3))]),
               ([order(0, "a", at(10)), order(3, "d", at(9, day=3))], [payment(2, "a", at(9, 55)), payment(4, "c", at(8, 55, day=3)), payment(5, "d", at(9, day=3))])]
    for i, (placed, paid) in enumerate(batches):
        _append(spark, f"{base}/orders", "user_orders", placed, f"s{i}")
        _append(spark, f"{base}/payments", "payment_log", paid, f"s{i}")
        query = joins.order_payment_matches(spark, f"{base}/orders/*", f"{base}/payments/*", f"{base}/out", f"{base}/ck", id_groups=2)
        assert [s.numRowsTotal <= 2 for s in query.lastProgress.stateOperators] == [True]
        if i == 1:
            _forget_last_commit(f"{base}/ck")
    got = sorted((r["order_offset"], r["payment_offset"]) for r in spark.read.parquet(f"{base}/out").collect())
    assert got == [(0, 0), (0, 2), (2, 4), (3, 5)]


def test_profile_as_of_stream_releases_held_orders(spark):
    base = new_folder()
    osrc, psrc, out, ck = f"{base}/o", f"{base}/p", f"{base}/out", f"{base}/ck"

    def order(i, key, ts):
        return (0, i, ts, key, f'{{"orderId":"o{i}","userId":"{key}","products":[],"amount":{i}}}')
    # Made-up orders and profile changes; one change arrives after the order it applies to.
    o1 = [order(0, "u1", at(10)), order(1, "u1", at(12)), order(2, "u2", at(10))]
    p1 = [(0, 0, at(9), "u1", "gold"), (0, 1, at(11, day=1), "u2", "silver")]
    o2 = [order(3, "u1", at(13)), order(4, "u2", at(14))]
    p2 = [(0, 2, at(11, 30), "u1", None), (0, 3, at(9, 30), "u2", "basic")]

    def run():
        joins.orders_with_profile(spark, f"{osrc}/*", f"{psrc}/*", out, ck, lateness_seconds=3600 * 72)
    _append(spark, osrc, "user_orders", o1, "s0")
    _append(spark, psrc, "profile_changes", p1, "s0")
    run()
    _append(spark, osrc, "user_orders", o2, "s1")
    _append(spark, psrc, "profile_changes", p2, "s1")
    run()
    joins.finish_input(spark, psrc, "profile_changes", run)
    got = sorted((r["order_id"], r["profile"]) for r in spark.read.parquet(out).collect())
    write_dump(spark, f"{base}/all", "user_orders", o1 + o2)
    write_dump(spark, f"{base}/all", "profile_changes", p1 + p2)
    want = sorted((r["order_id"], r["profile"])
                  for r in orders.orders_with_profile(spark, f"{base}/all").collect())
    assert got == want == [("o0", "gold"), ("o2", "basic"), ("o4", "silver")]
    assert spark.read.parquet(out).where(F.col("order_id") == "o0").count() == 1


def test_replay_filter_with_small_buckets(spark):
    from ledgerflow.streaming.common import drop_replayed, run_available
    base = new_folder()
    first, second = _bank_rows()
    _append(spark, f"{base}/src", "bank_records", first, "s0")

    def run():
        stream = spark.readStream.schema(dump_schema("bank_records")).parquet(f"{base}/src/*")
        run_available(drop_replayed(stream, bucket=2).writeStream.format("parquet")
                      .option("path", f"{base}/out").option("checkpointLocation", f"{base}/ck"))
    run()
    _append(spark, f"{base}/src", "bank_records", second, "s1")
    run()
    stored = spark.read.parquet(f"{base}/out")
    assert stored.count() == stored.select("log_partition", "log_offset").distinct().count() == 8


def test_replay_filter_keeps_only_the_edges_of_ranges():
    class Passed:
        """Stands in for Spark's value state."""
        value = None
        def exists(self): return self.value is not None
        def get(self): return self.value
        def update(self, value): self.value = value

    rng, lanes, bucket = np.random.default_rng(0), 3, 4
    filters = [ReplayFilter(["log_offset"], bucket, lanes) for _ in range(lanes)]
    for f in filters:
        f.passed = Passed()
    passed = []
    for offsets in [*np.array_split(rng.permutation(600), 20), rng.integers(0, 600, 300), np.arange(590, 630)]:
        for lane, f in enumerate(filters):
            own = pd.DataFrame({"log_offset": offsets[offsets // bucket % lanes == lane]})
            passed += [x for part in f.handleInputRows(None, iter([own[:5], own[5:]]), None) for x in part["log_offset"]]
    assert sorted(passed) == list(range(630))
    assert all(len(f.passed.value[0]) == 2 * 8 for f in filters)


def test_late_copy_of_a_colour_line_changes_nothing(spark):
    base = new_folder()
    # Made-up colour lines; the second batch repeats the first line.
    first = [(0, 0, at(10), None, "ann,red"), (0, 1, at(11), None, "ann,green")]
    for i, rows in enumerate((first, first[:1])):
        _append(spark, f"{base}/src", "colour_lines", rows, f"s{i}")
        tables.colour_counts(spark, f"{base}/src/*", f"{base}/out", f"{base}/ck")
    assert {r["colour"]: r["users"] for r in tables.final_counts(spark, f"{base}/out").collect()} == {"red": 0, "green": 1}


def test_current_profiles_stream_follows_changes_and_deletes(spark):
    base = new_folder()
    # Made-up profile changes: a late lower offset, a delete and a keyless row.
    slices = [[(0, 1, at(9), "u1", "gold"), (0, 2, at(9), "u2", "basic"), (0, 3, at(9), None, "x")],
              [(0, 0, at(8), "u1", "silver"), (0, 4, at(10), "u2", None), (0, 5, at(10), "u3", "gold")]]
    for i, rows in enumerate(slices):
        _append(spark, f"{base}/src", "profile_changes", rows, f"s{i}")
        tables.current_profiles(spark, f"{base}/src/*", f"{base}/out", f"{base}/ck")
    assert {r["user"]: r["profile"] for r in tables.final_profiles(spark, f"{base}/out").collect()} == {"u1": "gold", "u3": "gold"}


def test_discounts_apply_once_without_success_markers(spark):
    base = new_folder()
    # Made-up orders with their profile, and one discount.
    order = (0, 0, "u1", "o1", "u1", ["p"], 100.0, at(10), "gold", at(9))
    spark.createDataFrame([order, (0, 1, *order[2:8], "bronze", at(9))], joins._ASOF_OUT).write.parquet(f"{base}/src")
    _append(spark, f"{base}/discounts", "discount_changes", [(0, 0, at(8), "gold", '{"profile":"gold","amount":10}')], "s0")
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    settings.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        for _ in range(2):
            joins.discounted_orders(spark, f"{base}/src", f"{base}/discounts/*", f"{base}/out", f"{base}/ck")
            _forget_last_commit(f"{base}/ck")
    finally:
        settings.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert [(r["order_id"], r["amount"]) for r in read_emitted(spark, f"{base}/out").collect()] == [("o1", 90.0)]


def test_half_written_batch_is_never_read(spark):
    base = new_folder()
    batch = spark.range(10)
    write = batch_writer(base)
    # What an attempt leaves that broke off after some of its files: a folder that no commit names.
    batch.limit(5).write.parquet(f"{base}/batch_id=0/attempt=broken")
    for _ in range(2):
        write(batch, 0)
    write(batch.limit(3), 1)
    emitted = read_emitted(spark, base)
    assert {r["batch_id"]: r["count"] for r in emitted.groupBy("batch_id").count().collect()} == {0: 10, 1: 3}


def test_paid_orders_count_orders_of_broken_attempts_once(spark):
    base = new_folder()
    # Made-up discounted order, left by a broken-off attempt and again by the complete one.
    order = (0, 0, "u1", "o1", "u1", ["p"], 100.0, at(10), "gold", at(9))
    discounted = spark.createDataFrame([order], joins._ASOF_OUT).selectExpr("*", "10.0D AS discount")
    discounted.write.parquet(f"{base}/discounted/batch_id=0/attempt=broken")
    batch_writer(f"{base}/discounted")(discounted, 0)
    _append(spark, f"{base}/payments", "payment_log", [(0, 0, at(10, 1), "o1", '{"orderId":"o1","status":"PAID"}')], "s0")
    joins.paid_orders(spark, f"{base}/discounted", f"{base}/payments/*", f"{base}/paid", f"{base}/ck")
    assert [r["order_id"] for r in joins.read_paid_orders(spark, f"{base}/paid").collect()] == ["o1"]


def test_copies_of_a_profile_change_need_no_step_of_their_own(spark):
    base = new_folder()
    # Made-up logs: a profile change and an order, both stored twice.
    change, order = (0, 0, at(9), "u", "gold"), (0, 0, at(10), "u", '{"orderId":"a","userId":"u","products":["p"],"amount":1.5}')
    _append(spark, f"{base}/profiles", "profile_changes", [change, change], "s0")
    _append(spark, f"{base}/orders", "user_orders", [order, order], "s0")
    steps = []

    def run():
        query = joins.orders_with_profile(spark, f"{base}/orders/*", f"{base}/profiles/*", f"{base}/out", f"{base}/ck")
        steps.append(len(query.lastProgress.stateOperators))
    joins.finish_input(spark, f"{base}/profiles", "profile_changes", run)
    assert steps == [2, 2]
    assert [(r["order_id"], r["profile"]) for r in spark.read.parquet(f"{base}/out").collect()] == [("a", "gold")]


def test_very_late_order_gets_the_profile_of_its_time(spark):
    base = new_folder()

    def run():
        joins.orders_with_profile(spark, f"{base}/o/*", f"{base}/p/*", f"{base}/out", f"{base}/ck", lateness_seconds=3600)

    def order(i, ts):
        return (0, i, ts, "u1", f'{{"orderId":"o{i}","userId":"u1","products":["a"],"amount":{i}}}')
    # Made-up log: the last order arrives 17 days late, long after the watermark has passed it.
    changes = [(0, 0, at(8), "u1", "gold"), (0, 1, at(9, day=3), "u1", "silver"), (0, 2, at(9, day=19), "u1", "basic")]
    _append(spark, f"{base}/p", "profile_changes", changes, "s0")
    _append(spark, f"{base}/o", "user_orders", [order(0, at(10)), order(1, at(10, day=20))], "s0")
    run()
    _append(spark, f"{base}/o", "user_orders", [order(2, at(11, day=20))], "s1")
    run()
    _append(spark, f"{base}/o", "user_orders", [order(3, at(10, day=3)), order(4, at(7))], "s2")
    run()
    got = {r["order_id"]: r["profile"] for r in spark.read.parquet(f"{base}/out").collect()}
    assert got == {"o0": "gold", "o3": "silver"}
    joins.finish_input(spark, f"{base}/p", "profile_changes", run)
    got = sorted((r["order_id"], r["profile"]) for r in spark.read.parquet(f"{base}/out").collect())
    assert got == [("o0", "gold"), ("o1", "basic"), ("o2", "basic"), ("o3", "silver")]


def test_streamed_sends_are_stored_once_and_forgotten(spark):
    base = new_folder()

    def send(offset, ts, producer, seq):
        return (0, offset, ts, "a", "{}", producer, seq)
    # Made-up sends: retries in the same batch, in the next one, and long after the delay.
    slices = [[send(1, at(10, 1), 7, 0), send(0, at(10), 7, 0), send(2, at(10, 2), 7, 1), send(3, at(10, 2), 8, 5000)],
              [send(4, at(10, 2), 7, 1), send(5, at(10, 3), 7, 2)], [send(6, at(15), 9, 0)], [send(7, at(15, 1), 9, 1)],
              [send(8, at(15, 2), 7, 0), send(9, at(15, 2), 9, 0)]]
    for i, rows in enumerate(slices):
        _append(spark, f"{base}/src", "bank_records", rows, f"s{i}")
        landing.dedupe_sends(spark, f"{base}/src/*", f"{base}/out", f"{base}/ck")
        if i == 1:
            _forget_last_commit(f"{base}/ck")
    # The retry at offset 8 passes: its first send was forgotten after ten minutes.
    assert sorted(r["log_offset"] for r in spark.read.parquet(f"{base}/out").collect()) == [0, 2, 3, 5, 6, 7, 8]


def test_unpaid_orders_get_one_reminder_each(spark):
    base = new_folder()

    def run():
        reminders.payment_reminders(spark, f"{base}/o/*", f"{base}/p/*", f"{base}/out", f"{base}/ck")

    def order(offset, name, ts):
        return (0, offset, ts, "u1", f'{{"orderId":"{name}","userId":"u1","products":["a"],"amount":1}}')

    def payment(offset, name, ts, status="PAID"):
        return (0, offset, ts, name, f'{{"orderId":"{name}","status":"{status}"}}')
    # Made-up logs. "early" is paid before it is placed, "edge" exactly a day later, "over" a microsecond after that; "again" is
    # repeated after its reminder, "moved" turns out to be older than first seen, and the payment of "late" comes two days late.
    orders_ = [[order(0, "early", at(10)), order(1, "edge", at(10)), order(2, "over", at(10)), order(3, "again", at(10)),
                order(4, "failed", at(10)), order(5, "late", at(10)), order(6, "moved", at(12)), (0, 7, at(10), "u1", "{oops")],
               [order(8, "moved", at(9)), order(8, "moved", at(9)), order(9, "new", at(10, day=4))],
               [order(10, "again", at(11, day=3))], [order(11, "last", at(12, day=5))]]
    payments_ = [[payment(0, "early", at(8)), payment(1, "failed", at(11), "REJECTED")],
                 [payment(2, "edge", at(10, day=2)), payment(3, "over", at(10, us=1, day=2)), payment(4, "moved", at(11, day=2))],
                 [payment(5, "late", at(12)), payment(6, "nobody", at(10, day=5, ss=1))], [payment(7, "last", at(13, day=5))]]
    reminded = []
    for i, (o, p) in enumerate(zip(orders_, payments_, strict=True)):
        _append(spark, f"{base}/o", "user_orders", o, f"s{i}")
        _append(spark, f"{base}/p", "payment_log", p, f"s{i}")
        run()
        if i == 1:
            _forget_last_commit(f"{base}/ck")
        reminded.append(spark.read.schema("order_id string").parquet(f"{base}/out").count())
    assert reminded == [0, 0, 4, 4]
    joins.finish_input(spark, f"{base}/p", "payment_log", run)
    got = {tuple(r) for r in spark.read.parquet(f"{base}/out").collect()}
    assert got == {("over", at(10), at(10, day=2)), ("again", at(10), at(10, day=2)), ("failed", at(10), at(10, day=2)),
                   ("moved", at(9), at(9, day=2)), ("new", at(10, day=4), at(10, day=5))}
    assert spark.read.parquet(f"{base}/out").count() == 5


def test_state_has_no_more_partitions_than_cores_need(spark):
    base = new_folder()
    _append(spark, f"{base}/src", "bank_records", _bank_rows()[0], "s0")
    wanted = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        query = landing.land_records(spark, f"{base}/src/*", f"{base}/table", f"{base}/ck")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", wanted)
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2 * spark.sparkContext.defaultParallelism


def test_users_share_the_state_that_holds_their_orders(spark):
    base = new_folder()
    users = [f"user{i}" for i in range(60)]
    _append(spark, f"{base}/changes", "profile_changes", [(0, i, at(1), u, "gold") for i, u in enumerate(users)], "s0")
    _append(spark, f"{base}/orders", "user_orders", [
        (0, i, at(2), u, f'{{"orderId":"o{i}","userId":"{u}","products":["p"],"amount":5.0}}') for i, u in enumerate(users)], "s0")
    query = joins.orders_with_profile(spark, f"{base}/orders/*", f"{base}/changes/*", f"{base}/out", f"{base}/ck", user_groups=2)
    held = next(o for o in query.recentProgress[0].stateOperators if o.customMetrics.get("numRegisteredTimers"))
    assert held.customMetrics["numRegisteredTimers"] == 2


def test_order_ids_share_the_state_of_reminders(spark):
    base = new_folder()
    _append(spark, f"{base}/payments", "payment_log", [(0, 0, at(1), "o0", '{"orderId":"o0","status":"PAID"}')], "s0")
    _append(spark, f"{base}/orders", "user_orders", [
        (0, i, at(2), "u", f'{{"orderId":"o{i}","userId":"u","products":["p"],"amount":5.0}}') for i in range(60)], "s0")
    query = reminders.payment_reminders(spark, f"{base}/orders/*", f"{base}/payments/*", f"{base}/out", f"{base}/ck", order_groups=2)
    waiting = next(o for o in query.recentProgress[0].stateOperators if o.customMetrics.get("numRegisteredTimers"))
    assert waiting.customMetrics["numRegisteredTimers"] == 2

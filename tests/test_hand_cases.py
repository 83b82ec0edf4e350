"""Jobs on small hand-built dumps with the tricky cases spelled out."""

from pyspark.sql import functions as F

from ledgerflow.plans import bank, colours, orders
from tests.dumps import at, new_folder, write_dump


def _order(oid, user, amount, products=("p1",)):
    items = ",".join(f'"{p}"' for p in products)
    return f'{{"orderId":"{oid}","userId":"{user}","products":[{items}],"amount":{amount}}}'


def test_paid_orders_cases(spark):
    # Made-up orders, profiles, discounts and payments covering window edges and ties.
    folder = new_folder()
    discounts = [(0, 0, at(0, day=1), "gold", '{"profile":"gold","amount":10}'),
                 (0, 1, at(0, 1, day=1), "silver", '{"profile":"silver","amount":5}')]
    profiles = [(0, 0, at(9), "u1", "gold"), (0, 1, at(11), "u1", "silver"),
                (0, 2, at(12), "u1", None), (1, 0, at(9), "u2", "bronze")]
    order_rows = [
        ("o1", "u1", at(10), 100), ("o2", "u1", at(10), 100), ("o3", "u1", at(10), 100),
        ("o4", "u1", at(10), 100), ("o5", "u1", at(10), 100), ("o6", "u1", at(11), 3),
        ("o7", "u1", at(12, 30), 100), ("o8", "u1", at(8), 100), ("o9", "u2", at(10), 100),
        ("o10", None, at(10), 100)]
    user_orders = [(0, i, ts, key, _order(oid, key or "u0", amount))
                   for i, (oid, key, ts, amount) in enumerate(order_rows)]
    user_orders.append(user_orders[0])  # the sink wrote o1 twice
    pays = [("o1", "PAID", at(10, 5)), ("o2", "PAID", at(9, 55)), ("o3", "PAID", at(10, 5, 0, 1000)),
            ("o4", "PAID", at(10, 1)), ("o4", "PAID", at(10, 2)), ("o5", "paid", at(10, 1)),
            ("o5", "PENDING", at(10, 2)), ("o6", "PAID", at(11)), ("o7", "PAID", at(12, 30)),
            ("o8", "PAID", at(8)), ("o9", "PAID", at(10)), ("o10", "PAID", at(10))]
    payment_log = [(0, i, ts, oid, f'{{"orderId":"{oid}","status":"{st}"}}')
                   for i, (oid, st, ts) in enumerate(pays)]
    write_dump(spark, folder, "discount_changes", discounts)
    write_dump(spark, folder, "profile_changes", profiles)
    write_dump(spark, folder, "user_orders", user_orders)
    write_dump(spark, folder, "payment_log", payment_log)
    got = sorted((r["order_id"], r["amount"]) for r in orders.paid_orders(spark, folder).collect())
    assert got == [("o1", 90.0), ("o2", 90.0), ("o4", 90.0), ("o4", 90.0), ("o6", -2.0)]


def test_bank_balances_group_by_key(spark):
    # Made-up bank records: the JSON user differs from the key in one of them.
    folder = new_folder()

    def rec(user, bal):
        return f'{{"user":"{user}","balance":{bal},"timestamp":"2026-02-01T10:00:00"}}'
    rows = [(0, 0, at(10), "a", rec("a", 10.5), 1, 0), (0, 1, at(10), "b", rec("b", -4), 1, 1),
            (0, 2, at(11), "a", rec("b", -0.5), 1, 2), (0, 3, at(11), None, rec("a", 99), 1, 3),
            (0, 2, at(11), "a", rec("b", -0.5), 1, 2)]
    write_dump(spark, folder, "bank_records", rows)
    got = {r["user"]: (r["balance"], r["n"]) for r in bank.balance_per_user(spark, folder).collect()}
    assert got == {"a": (10.0, 2), "b": (-4.0, 1)}
    log = sorted((r["user"], r["log_offset"], r["balance_text"])
                 for r in bank.balance_changelog(spark, folder).collect())
    assert log == [("a", 0, "10.5"), ("a", 2, "10.0"), ("b", 1, "-4.0")]
    low = {r["user"]: (r["lowest"], r["at_offset"], r["overdrawn"])
           for r in bank.lowest_balance(spark, folder).collect()}
    assert low == {"a": (0.0, None, False), "b": (-4.0, 1, True)}


def test_colour_counts_cases(spark):
    # Made-up colour lines; the deny list is empty by default, so mixed case never drops a line.
    folder = new_folder()
    lines = ["john,red", "Ann,GREEN,x", "JOHN,Green", "garbage", "bob,BlueG", "eve,", "ann,green"]
    rows = [(0, i, at(10, i), None, v) for i, v in enumerate(lines)]
    write_dump(spark, folder, "colour_lines", rows)
    got = {r["colour"]: r["users"] for r in colours.colour_counts(spark, folder).collect()}
    assert got == {"red": 0, "green": 2, "blueg": 1}
    deltas = colours.colour_change_deltas(spark, folder).groupBy("colour").agg(F.sum("delta")).collect()
    assert {r[0]: r[1] for r in deltas} == got
    denied = colours.parse_lines(spark.read.parquet(f"{folder}/colour_lines.parquet"), deny=["green"])
    assert sorted(r["colour"] for r in denied.collect()) == ["blueg", "red"]


def test_expensive_orders_threshold(spark):
    # Made-up orders around the threshold, including NaN and a null key.
    folder = new_folder()
    rows = [(0, 0, at(1), "u1", _order("o1", "u1", 1000)), (0, 1, at(1), "u1", _order("o2", "u1", "1000.0")),
            (0, 2, at(1), None, _order("o3", "u1", 1000.01)), (0, 3, at(1), "u1", _order("o4", "u1", '"2000"'))]
    write_dump(spark, folder, "user_orders", rows)
    got = [r["order_id"] for r in orders.expensive_orders(spark, folder).collect()]
    assert got == ["o3"]


def test_lowest_balance_is_reached_first_where_later_ones_equal_it(spark):
    folder = new_folder()
    # Made-up amounts: two exact halves around zero, then the same lowest balance again in smaller steps.
    amounts = [-2e10, 2e10, *[-1e9] * 20]
    write_dump(spark, folder, "bank_records", [
        (0, i, at(1), "a", f'{{"user":"a","balance":{x},"timestamp":"2026-02-01T10:00:00"}}', 1, i) for i, x in enumerate(amounts)])
    assert tuple(bank.lowest_balance(spark, folder).first()) == ("a", -2e10, 0, True)


def test_a_busy_users_unusual_transactions_come_from_many_tasks(spark):
    base = new_folder()
    # Made-up records of one user, far apart in the log; every fourth amount is unusual.
    amounts = [1000 + i if i % 4 == 0 else i % 4 for i in range(40)]
    rows = [(0, i << 17, at(1), "busy", f'{{"user":"busy","balance":{amount},"timestamp":"2026-02-01T10:00:00"}}', 1, i)
            for i, amount in enumerate(amounts)]
    write_dump(spark, base, "bank_records", rows)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = bank.unusual_transactions(spark, base).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sorted(r["amount"] for r in found) == [1000.0 + i for i in range(0, 40, 4)]
    assert {(r["usual"], r["spread"]) for r in found} == {(2.5, 1.0)}
    assert len({r["task"] for r in found}) > 1

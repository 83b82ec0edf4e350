"""Streaming payment reminders for orders that stay unpaid."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from ledgerflow.functions.json_codec import ORDER_FIELDS, PAYMENT_FIELDS, with_decoded
from ledgerflow.plans.orders import ORDERS_SQL, PAYMENTS_SQL
from ledgerflow.sources.dumps import read_dump_stream
from ledgerflow.streaming.common import KEY_GROUPS, drop_replayed, pack, run_available, unpack, use_rocksdb_state

DEFAULT_DUE_SECONDS = 24 * 3600
DEFAULT_LATENESS_SECONDS = 72 * 3600


class UnpaidOrders(StatefulProcessor):
    """Per group of order ids: waits until an order is due and no payment in time can still arrive, then judges it once.

    The state is a table with one row for each order id: the order's earliest time, its earliest payment, the latest time of any
    of its records and whether it was judged.  One timer per group is set for the row that must next be judged or, once judged, removed.
    All times are microseconds; timers take milliseconds.
    """

    def __init__(self, due_seconds: int, lateness_seconds: int) -> None:
        self.due, self.lateness = due_seconds * 1_000_000, lateness_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", "orders binary, timer_ms long")

    def _next_timers(self, seen: pd.DataFrame) -> pd.Series:
        """First millisecond after each order is due or, once judged, after its records can have no more company."""
        due, forget = seen["placed"] + self.due, seen["latest"] + self.lateness
        waits = seen["placed"].notna() & ~seen["judged"]
        # An id without an order has no due time, so only its latest record counts.
        return due.where(waits, pd.concat([forget, due], axis=1).max(axis=1)).astype("int64") // 1000 + 1

    def _remember(self, seen: pd.DataFrame, timer: int | None) -> None:
        due = int(self._next_timers(seen).min()) if len(seen) else None
        if due != timer:
            if timer is not None:
                self.handle.deleteTimer(timer)
            if due is not None:
                self.handle.registerTimer(due)
        if due is None:
            self.seen.clear()
        else:
            self.seen.update((pack(seen), due))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known, timer = self.seen.get() if self.seen.exists() else (None, None)
        seen = None if known is None else unpack(known)
        for chunk in rows:
            at, is_order = chunk["at"].astype("Int64"), chunk["is_order"].astype(bool)
            new = pd.DataFrame({"order_id": chunk["order_id"], "placed": at.where(is_order), "paid": at.where(~is_order),
                                "latest": at, "judged": False})
            seen = (new if seen is None else pd.concat([seen, new])).groupby("order_id", as_index=False).agg(
                {"placed": "min", "paid": "min", "latest": "max", "judged": "max"})
        self._remember(seen, timer)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        seen, passed = unpack(self.seen.get()[0]), timerValues.getCurrentWatermarkInMs()
        over = (self._next_timers(seen) <= passed) & ~seen["judged"]
        in_time = (seen["paid"] <= seen["placed"] + self.due).fillna(False).astype(bool)
        unpaid = seen[over & seen["placed"].notna() & ~in_time]
        if len(unpaid):
            yield unpaid[["order_id", "placed"]].astype({"placed": "int64"})
        seen["judged"] |= over
        self._remember(seen[self._next_timers(seen) > passed], None)

    def close(self) -> None:
        pass


def _events(spark: SparkSession, orders_source: str, payments_source: str, max_files: int | None) -> DataFrame:
    """Orders and PAID payments by order id; all other records keep only their time, which moves the watermark."""
    placed = with_decoded(drop_replayed(read_dump_stream(spark, orders_source, "user_orders", max_files)), ORDER_FIELDS)
    paid = with_decoded(drop_replayed(read_dump_stream(spark, payments_source, "payment_log", max_files)), PAYMENT_FIELDS)
    return (placed.select("ts", F.col("_d.order_id").alias("order_id"), F.lit(True).alias("is_order"))
            .union(paid.select("ts", F.when(F.col("_d.status") == "PAID", F.col("key")), F.lit(False))))


def payment_reminders(spark: SparkSession, orders_source: str, payments_source: str, out: str, checkpoint: str,
                      due_seconds: int = DEFAULT_DUE_SECONDS, lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
                      max_files_per_trigger: int | None = None, order_groups: int = KEY_GROUPS) -> StreamingQuery:
    """One reminder for every order without a PAID payment ``due_seconds`` after it was placed.

    Records that share an order id are one order, placed at the earliest of their times; a payment may also come before
    its order.  A reminder can't be taken back, so it waits until both logs together are ``lateness_seconds`` past the time it is due.
    Reminders (``order_id``, ``placed_at``, ``due_at``) are appended to the table at ``out``, each once across restarts.
    Order ids are dealt over ``order_groups`` groups, fixed for a checkpoint's life, that each keep their state in one entry.
    When the logs end, :func:`ledgerflow.streaming.joins.finish_input` on the payments has the waiting orders judged.
    """
    use_rocksdb_state(spark)
    events = (_events(spark, orders_source, payments_source, max_files_per_trigger)
              .withWatermark("ts", f"{int(lateness_seconds)} seconds"))
    # The condition reads the time as well, so the optimizer can't move it below the watermark.
    # The time goes on as a number: Spark would drop late rows by the watermarked column itself.
    known = (events.where(F.when(F.col("order_id").isNotNull(), F.col("ts")).isNotNull())
             .select("order_id", "is_order", F.unix_micros("ts").alias("at")))
    group = F.pmod(F.xxhash64("order_id"), F.lit(int(order_groups))).cast("int")
    unpaid = known.withColumn("_group", group).groupBy("_group").transformWithStateInPandas(
        statefulProcessor=UnpaidOrders(int(due_seconds), int(lateness_seconds)),
        outputStructType="order_id string, placed long", outputMode="Append", timeMode="EventTime")
    reminders = unpaid.select("order_id", F.timestamp_micros("placed").alias("placed_at"),
                              F.timestamp_micros(F.col("placed") + int(due_seconds) * 1_000_000).alias("due_at"))
    return run_available(reminders.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint))


# The reminders of complete logs in which nothing came too late.
PAYMENT_REMINDERS_SQL = f"""
WITH o AS (SELECT order_id, min(ts) AS placed_at FROM ({ORDERS_SQL}) GROUP BY order_id),
p AS (SELECT key, min(ts) AS paid_at FROM ({PAYMENTS_SQL}) WHERE status = 'PAID' GROUP BY key)
SELECT order_id, placed_at, placed_at + INTERVAL 24 HOUR AS due_at
FROM o LEFT JOIN p ON order_id = key
WHERE paid_at IS NULL OR paid_at > placed_at + INTERVAL 24 HOUR
"""

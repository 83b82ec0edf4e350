"""Streaming joins: as-of profile lookup, order-payment matching, paid orders."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from ledgerflow.functions.json_codec import ORDER_FIELDS as ORDER_PAYLOAD, PAYMENT_FIELDS, with_decoded
from ledgerflow.plans.orders import ORDER_FIELDS, paid_order_records, with_discount
from ledgerflow.plans.profiles import discount_snapshot
from ledgerflow.sources.dumps import RECORD_ID, dump_schema, read_dump_stream
from ledgerflow.streaming.common import KEY_GROUPS, batch_writer, drop_replayed, pack, run_available, unpack, use_rocksdb_state

DEFAULT_LATENESS_SECONDS = 72 * 3600
DEFAULT_GRACE_SECONDS = 24 * 3600
MATCH_WINDOW_SECONDS = 300

# Record time of the end-of-input marker: far enough ahead that the
# watermark passes every real record, releasing all held state, and still
# inside the range of nanosecond timestamps that pandas can hold.
END_OF_INPUT = dt.datetime(2200, 1, 1)


def write_end_marker(spark: SparkSession, folder: str, log: str, name: str = "end-of-input") -> None:
    """Append an end-of-input marker to a dump folder read as a stream.

    The marker is a record with no key and no value, log partition -1 and a
    record time far in the future.  Jobs ignore it as data, but it moves the
    event-time watermark past everything, so operators that hold records
    until no late change can arrive release them all.
    """
    schema = dump_schema(log)
    row = {f.name: None for f in schema.fields}
    row.update(log_partition=-1, log_offset=0, ts=END_OF_INPUT)
    if "producer_id" in row:
        row.update(producer_id=-1, producer_seq=0)
    (spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema)
     .coalesce(1).write.mode("append").parquet(f"{folder.rstrip('/')}/{name}"))


def finish_input(spark: SparkSession, folder: str, log: str, run) -> None:
    """Tell a held-state job its input has ended and let it release everything.

    A batch applies the watermark computed by the batches before it, so the
    far-future marker moves the watermark for the *next* batch; a second
    marker file starts that batch, in which every held record is released.
    ``run`` runs the job until it has caught up.
    """
    for name in ("end-of-input", "end-of-input-release"):
        write_end_marker(spark, folder, log, name)
        run()


def _orders(stream: DataFrame) -> DataFrame:
    rows = with_decoded(stream, ORDER_PAYLOAD)
    return rows.select(*RECORD_ID, "ts", "key", *[F.col(f"_d.{c}").alias(c) for c in ORDER_FIELDS],
                       F.col("_d").isNotNull().alias("_ok"))


# ---------------------------------------------------------------- as-of lookup

_ASOF_OUT = T.StructType([
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("products", T.ArrayType(T.StringType())),
    T.StructField("amount", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("profile", T.StringType()),
    T.StructField("profile_ts", T.TimestampType()),
])

_HELD = ["log_partition", "log_offset", "key", "order_id", "user_id", "products", "amount", "at"]
_CHUNK = 10_000


class ProfileAsOf(StatefulProcessor):
    """Per group of users: holds orders until no applicable profile change can still arrive.

    Held orders lie in the state in chunks sorted by time, and a small index tells which times a chunk spans.  The group has one
    timer, for its earliest order.  When the watermark passes it, every change that could apply to the orders before the
    watermark has arrived (or is later than the allowed lateness): they get the latest version of their key at or before their time
    (greatest time, then offset; deletes included).  Chunks of later orders are neither read nor written.  A late order's timer
    is due at once, so it is resolved in the batch that brings it.  As orders may come however late, all
    profile versions stay; the state grows with profile changes, not with orders.  All times are microseconds; timers take milliseconds.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.versions = handle.getListState("versions", "changes binary")
        self.held = handle.getMapState("held", "chunk long", "orders binary")
        self.index = handle.getValueState("index", "timer_ms long, chunks array<struct<chunk: long, first: long, last: long>>")

    def _hold(self, orders: pd.DataFrame, chunks: list[tuple]) -> None:
        orders = orders.sort_values("at")
        for start in range(0, len(orders), _CHUNK):
            part = orders.iloc[start:start + _CHUNK]
            number = max((c[0] for c in chunks), default=-1) + 1
            self.held.updateValue((number,), (pack(part),))
            chunks.append((number, int(part["at"].iloc[0]), int(part["at"].iloc[-1])))

    def _remember(self, timer: int | None, chunks: list[tuple]) -> None:
        """Store the index and move the group's timer to just after its earliest order."""
        due = min(c[1] for c in chunks) // 1000 + 1 if chunks else None
        if due != timer:
            if timer is not None:
                self.handle.deleteTimer(timer)
            if due is not None:
                self.handle.registerTimer(due)
        self.index.update((due, chunks))

    def _known(self) -> tuple[int | None, list[tuple]]:
        timer, chunks = self.index.get() if self.index.exists() else (None, [])
        return timer, [tuple(c) for c in chunks]

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        timer, chunks = self._known()
        for batch in rows:
            batch = batch[batch["key"].notna()]
            changes = batch.loc[batch["kind"] == 0, ["key", "at", "log_offset", "value"]]
            if len(changes):
                self.versions.appendValue((pack(changes),))
            placed = batch.loc[batch["kind"] == 1, _HELD]
            if len(placed):
                self._hold(placed, chunks)
        self._remember(timer, chunks)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        _, chunks = self._known()
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        stored = [unpack(v[0]) for v in self.versions.get()] if self.versions.exists() else []
        versions = pd.concat(stored).sort_values(["at", "log_offset"]).drop(columns="log_offset") if stored else None
        kept = [c for c in chunks if c[1] >= passed]
        for number, first, last in chunks:
            if first >= passed:
                continue
            orders = unpack(self.held.getValue((number,))[0])
            due = orders[orders["at"] < passed]
            if last >= passed:
                rest = orders[orders["at"] >= passed]
                self.held.updateValue((number,), (pack(rest),))
                kept.append((number, int(rest["at"].iloc[0]), last))
            else:
                self.held.removeKey((number,))
            if versions is not None:
                found = pd.merge_asof(due, versions.assign(profile_at=versions["at"]), on="at", by="key")
                found = found[found["value"].notna()]
                if len(found):
                    yield found.astype({"profile_at": "int64"})[[*_HELD, "value", "profile_at"]]
        self._remember(None, kept)

    def close(self) -> None:
        pass


def orders_with_profile(spark: SparkSession, orders_source: str, profiles_source: str,
                        out: str, checkpoint: str,
                        lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
                        max_files_per_trigger: int | None = None, user_groups: int = KEY_GROUPS) -> StreamingQuery:
    """As-of profile lookup over two streams, released when late changes can no longer arrive.

    Orders and profile changes are unioned, a watermark of ``lateness``
    is set on the union (so a quiet profile log cannot stall it), and a
    stateful step holds each order until the watermark passes its time.
    Orders behind the watermark are kept too.  Released orders are appended to the table at ``out``.
    Users are dealt over ``user_groups`` groups, fixed for a checkpoint's life, that each keep their state in a few large entries.
    """
    orders = _orders(drop_replayed(read_dump_stream(spark, orders_source, "user_orders", max_files_per_trigger)))
    # Copies of a profile change may stay: a lookup takes one version, whichever copy it is.
    changes = read_dump_stream(spark, profiles_source, "profile_changes", max_files_per_trigger)
    none = F.lit(None)
    order_rows = orders.where(F.col("_ok")).select(
        F.lit(1).alias("kind"), *RECORD_ID, "ts", "key", "order_id", "user_id", "products", "amount",
        none.cast("string").alias("value"))
    change_rows = changes.select(
        F.lit(0).alias("kind"), *RECORD_ID, "ts", "key", none.cast("string").alias("order_id"),
        none.cast("string").alias("user_id"), none.cast("array<string>").alias("products"),
        none.cast("double").alias("amount"), "value")
    # Keyless rows are not filtered out here: the optimizer would push such a
    # filter below the watermark, and keyless end-of-input markers must move
    # it.  The stateful step ignores them instead, spread over the groups.
    # The time goes on as a number: Spark would drop late rows by the watermarked column itself.
    both = order_rows.unionByName(change_rows).withWatermark("ts", f"{int(lateness_seconds)} seconds")
    both = both.withColumn("at", F.unix_micros("ts")).drop("ts")
    use_rocksdb_state(spark)
    group = F.pmod(F.xxhash64(F.coalesce("key", F.col("log_offset").cast("string"))), F.lit(int(user_groups))).cast("int")
    released = both.withColumn("_group", group).groupBy("_group").transformWithStateInPandas(
        statefulProcessor=ProfileAsOf(), outputMode="Append", timeMode="EventTime",
        outputStructType="log_partition int, log_offset long, key string, order_id string, user_id string, "
                         "products array<string>, amount double, at long, value string, profile_at long")
    released = (released.withColumn("ts", F.timestamp_micros("at")).withColumn("profile", F.col("value"))
                .withColumn("profile_ts", F.timestamp_micros("profile_at")).select(*_ASOF_OUT.names))
    writer = (released.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint))
    return run_available(writer)


# ---------------------------------------------------------------- interval join

_RECORD = ["kind", *RECORD_ID]


class WindowMatches(StatefulProcessor):
    """Per group of order ids: pairs every order with the payments of its id within the window, each pair once.

    The state is a table of the records that a coming one can still match.  Records behind the watermark are dropped on
    arrival.  All others of the same time are still held, so a copy of one is known by its log position.
    One timer per group clears the state once the watermark has passed all of it.  All times are microseconds; timers take milliseconds.
    """

    def __init__(self, window_seconds: int) -> None:
        self.window = window_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getValueState("held", "records binary, timer_ms long")

    def _pairs(self, records: pd.DataFrame) -> pd.DataFrame:
        """Pairs with a new record.  Slots of time keep an id with many records from being paired with itself throughout."""
        slot = 2 * self.window + 1
        orders, payments = records[records["kind"] == 1], records[records["kind"] == 0]
        first, last = (payments["at"] - self.window) // slot, (payments["at"] + self.window) // slot
        payments = pd.concat([payments.assign(slot=first), payments.assign(slot=last)[last > first]])
        pairs = orders.drop(columns="status").assign(slot=orders["at"] // slot).merge(
            payments[[*RECORD_ID, "order_id", "status", "at", "new", "slot"]], on=["order_id", "slot"], suffixes=("", "_paid"))
        return pairs[(pairs["new"] | pairs["new_paid"]) & ((pairs["at"] - pairs["at_paid"]).abs() <= self.window)]

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        records = pd.concat([chunk[chunk["at"] >= passed] for chunk in rows]).assign(new=True)
        timer = None
        if self.held.exists():
            held, timer = self.held.get()
            records = pd.concat([unpack(held).assign(new=False), records])
        records = records.drop_duplicates(_RECORD)
        pairs = self._pairs(records)
        if len(pairs):
            yield pairs.rename(columns=_PAIR)[[*_PAIR.values(), *ORDER_FIELDS, "status"]]
        kept = records[records["at"] + self.window >= passed].drop(columns="new")
        due = int(kept["at"].max() + self.window) // 1000 + 1 if len(kept) else None
        if due != timer:
            if timer is not None:
                self.handle.deleteTimer(timer)
            if due is not None:
                self.handle.registerTimer(due)
        if due is None:
            self.held.clear()
        else:
            self.held.update((pack(kept), due))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.held.clear()
        return iter([])

    def close(self) -> None:
        pass


_PAIR = {"log_partition": "order_partition", "log_offset": "order_offset", "log_partition_paid": "payment_partition",
         "log_offset_paid": "payment_offset", "at": "order_at", "at_paid": "payment_at"}
_PAIR_TYPE = ("order_partition int, order_offset long, payment_partition int, payment_offset long, order_at long, payment_at long, "
              "order_id string, user_id string, products array<string>, amount double, status string")


def _window_matches(orders: DataFrame, payments: DataFrame, grace_seconds: int, window_seconds: int, id_groups: int) -> DataFrame:
    """Pairs of orders and payments (``key``, ``status``) with times at most ``window`` apart, over two streams.

    Each side has a watermark of ``grace``; the one further behind counts, so a stream that lags as a whole loses nothing.
    """
    grace = f"{int(grace_seconds)} seconds"
    none = {c: F.lit(None) for c in ("user_id", "products", "amount", "status")}
    orders = orders.withWatermark("ts", grace).select(
        F.lit(1).alias("kind"), *RECORD_ID, F.unix_micros("ts").alias("at"), *ORDER_FIELDS, none["status"].cast("string").alias("status"))
    payments = payments.withWatermark("ts", grace).select(
        F.lit(0).alias("kind"), *RECORD_ID, F.unix_micros("ts").alias("at"), F.col("key").alias("order_id"),
        none["user_id"].cast("string").alias("user_id"), none["products"].cast("array<string>").alias("products"),
        none["amount"].cast("double").alias("amount"), "status")
    use_rocksdb_state(orders.sparkSession)
    group = F.pmod(F.xxhash64("order_id"), F.lit(int(id_groups))).cast("int")
    pairs = orders.unionByName(payments).withColumn("_group", group).groupBy("_group").transformWithStateInPandas(
        statefulProcessor=WindowMatches(int(window_seconds)), outputStructType=_PAIR_TYPE, outputMode="Append", timeMode="EventTime")
    return (pairs.withColumn("order_ts", F.timestamp_micros("order_at")).withColumn("payment_ts", F.timestamp_micros("payment_at"))
            .withColumn("ts", F.greatest("order_ts", "payment_ts")))


def _payments(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    stream = read_dump_stream(spark, source, "payment_log", max_files)
    return (with_decoded(stream.where(F.col("key").isNotNull()), PAYMENT_FIELDS).where(F.col("_d").isNotNull())
            .select(*RECORD_ID, "ts", "key", F.col("_d.status").alias("status")))


def order_payment_matches(spark: SparkSession, orders_source: str, payments_source: str,
                          out: str, checkpoint: str, grace_seconds: int = DEFAULT_GRACE_SECONDS,
                          window_seconds: int = MATCH_WINDOW_SECONDS,
                          max_files_per_trigger: int | None = None, id_groups: int = KEY_GROUPS) -> StreamingQuery:
    """Order-payment pairs within the window, over two streams, state bounded by the grace.

    Records more than ``grace`` behind are dropped, and so is state that none of the others can match.
    Pairs are appended to the table at ``out`` through the file sink, which commits each batch once.
    Order ids are dealt over ``id_groups`` groups, fixed for a checkpoint's life, that each keep their state in one entry.
    """
    orders = _orders(read_dump_stream(spark, orders_source, "user_orders", max_files_per_trigger)).where("_ok")
    # Pairs name the order only, so nothing else of it is kept.
    orders = orders.select(*RECORD_ID, "ts", "order_id", F.lit(None).cast("string").alias("user_id"),
                           F.lit(None).cast("array<string>").alias("products"), F.lit(None).cast("double").alias("amount"))
    pairs = _window_matches(orders, _payments(spark, payments_source, max_files_per_trigger), grace_seconds, window_seconds, id_groups)
    result = pairs.select("order_partition", "order_offset", "payment_partition", "payment_offset",
                          "order_id", "status", "order_ts", "payment_ts", "ts")
    writer = (result.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint))
    return run_available(writer)


# ---------------------------------------------------------------- discounts and paid orders

def discounted_orders(spark: SparkSession, enriched_source: str, discounts_source: str,
                      out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Discount enriched orders continuously against the discount table as it is now.

    A static DataFrame keeps the file listing it was built with, so the
    discount changelog is re-read and reduced to its snapshot in every
    micro-batch; each batch sees every discount change written before it
    started.  Each batch's rows count once (:func:`ledgerflow.streaming.common.read_emitted`).
    """
    reader = spark.readStream.schema(_ASOF_OUT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    enriched = reader.parquet(enriched_source)

    write = batch_writer(out)

    def process(batch: DataFrame, batch_id: int) -> None:
        discounts = discount_snapshot(
            spark.read.schema(dump_schema("discount_changes")).parquet(discounts_source))
        write(with_discount(batch, discounts), batch_id)

    writer = enriched.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return run_available(writer)


def paid_orders(spark: SparkSession, discounted_source: str, payments_source: str,
                out: str, checkpoint: str, grace_seconds: int = DEFAULT_GRACE_SECONDS,
                window_seconds: int = MATCH_WINDOW_SECONDS, status: str = "PAID",
                max_files_per_trigger: int | None = None, id_groups: int = KEY_GROUPS) -> StreamingQuery:
    """Match discounted orders to payments with ``status`` within the window; store keyed JSON.

    The last stage of the continuous paid-orders job: discounted orders
    (written per batch by :func:`discounted_orders`) and payments are
    joined like in :func:`order_payment_matches`, and each pair is appended as ``(key = order id, value = order JSON, ts)``
    through the file sink.
    """
    disc_schema = T.StructType(_ASOF_OUT.fields + [T.StructField("discount", T.DoubleType())])
    reader = spark.readStream.schema(disc_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream sees the files of broken-off attempts as well; each order counts once, from whichever comes first.
    orders = reader.parquet(f"{discounted_source.rstrip('/')}/*/attempt=*").select(*RECORD_ID, "ts", *ORDER_FIELDS)
    payments = _payments(spark, payments_source, max_files_per_trigger).where(F.col("status") == status)
    paid = _window_matches(orders, payments, grace_seconds, window_seconds, id_groups).select(*ORDER_FIELDS, "ts")
    writer = (paid_order_records(paid).writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint))
    return run_available(writer)


def read_paid_orders(spark: SparkSession, out: str) -> DataFrame:
    """Stored paid-order records decoded back into columns."""
    stored = spark.read.parquet(out)
    back = with_decoded(stored, ORDER_PAYLOAD)
    return back.select(*[F.col(f"_d.{c}").alias(c) for c in ORDER_FIELDS], "ts")


"""Order jobs: decoding, products, profile and discount enrichment, payment matching.

Orders are keyed by the ordering user; payments by order id.  Joins use the
record keys, never the payload ids, except where an order is re-keyed by its
``orderId`` to meet its payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.json_codec import (
    ORDER_FIELDS as ORDER_PAYLOAD,
    PAYMENT_FIELDS,
    encode_compact,
    with_decoded,
)
from ledgerflow.functions.money import exact_sum
from ledgerflow.functions.text import utc_date
from ledgerflow.operators.interval import interval_join
from ledgerflow.operators.lookup import sized_broadcast
from ledgerflow.operators.sequence import DEFAULT_TIME_BUCKET, asof_lookup
from ledgerflow.plans import duck
from ledgerflow.plans.profiles import (
    CURRENT_DISCOUNTS_SQL,
    DISCOUNT_OK,
    DISCOUNTS,
    PROFILES,
    discount_snapshot,
    valid_discount_changes,
)
from ledgerflow.session import fresh_dir
from ledgerflow.sources.dumps import RECORD_ID, distinct_records, read_dump
from ledgerflow.sources.sinks import write_table

ORDERS = "user_orders"
PAYMENTS = "payment_log"
DEFAULT_THRESHOLD = 1000.0
MATCH_WINDOW_SECONDS = 300
ORDER_FIELDS = ["order_id", "user_id", "products", "amount"]


def decoded_orders(spark: SparkSession, dump_dir: str,
                   fields: list[str] | tuple[str, ...] = tuple(ORDER_FIELDS)) -> DataFrame:
    """Every order record once, with decoded ``fields`` (all null when it fails).

    Only the requested fields are kept before the de-duplication, which
    groups by the columns: an unneeded product list is never shuffled.
    """
    raw = read_dump(spark, dump_dir, ORDERS)
    rows = with_decoded(raw.select(*RECORD_ID, "ts", "key", "value"), ORDER_PAYLOAD)
    return distinct_records(rows.select(*RECORD_ID, "ts", "key",
                                        *[F.col(f"_d.{c}").alias(c) for c in fields],
                                        F.col("_d").isNotNull().alias("_ok")), flags=["_ok"])


def _valid(rows: DataFrame, fields: list[str] | tuple[str, ...]) -> DataFrame:
    """Rows that decoded.

    Their fields are null unless ``_ok``, an aggregate's result, is true.  So a later filter on
    a field stays above the de-duplication; below it, it would parse the payload again.
    """
    return rows.where("_ok").select(*[F.when(F.col("_ok"), F.col(c)).alias(c) if c in fields else F.col(c)
                                      for c in rows.columns if c != "_ok"])


def orders(spark: SparkSession, dump_dir: str,
           fields: list[str] | tuple[str, ...] = tuple(ORDER_FIELDS)) -> DataFrame:
    """Decodable order records; undecodable ones are dropped, null keys kept."""
    return _valid(decoded_orders(spark, dump_dir, fields), fields)


def payments(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Payment records with a key that decode; every record once."""
    raw = read_dump(spark, dump_dir, PAYMENTS).where(F.col("key").isNotNull())
    rows = with_decoded(raw.select(*RECORD_ID, "ts", "key", "value"), PAYMENT_FIELDS)
    decoded = distinct_records(rows.select(*RECORD_ID, "ts", "key", F.col("_d.order_id").alias("order_id"),
                                           F.col("_d.status").alias("status"),
                                           F.col("_d").isNotNull().alias("_ok")), flags=["_ok"])
    return _valid(decoded, ["order_id", "status"])


# ---------------------------------------------------------------- decoding

def decode_orders(spark: SparkSession, dump_dir: str) -> DataFrame:
    return decoded_orders(spark, dump_dir).drop("_ok")


_PRODUCTS_OK = (f"coalesce(CASE WHEN {duck.jtype('$.products')} = 'ARRAY' THEN "
                "coalesce(list_bool_and(list_transform(json_extract(value, '$.products[*]'), "
                "lambda x: json_type(x) = 'VARCHAR')), true) END, false)")
ORDER_OK = (f"({duck.is_string('$.orderId')} AND {duck.is_string('$.userId')} AND {_PRODUCTS_OK} "
            f"AND {duck.is_number('$.amount')})")
_ORDER_COLUMNS = f"""
       CASE WHEN {ORDER_OK} THEN {duck.string('$.orderId')} END AS order_id,
       CASE WHEN {ORDER_OK} THEN {duck.string('$.userId')} END AS user_id,
       CASE WHEN {ORDER_OK} THEN json_extract_string(value, '$.products[*]') END
         AS products,
       CASE WHEN {ORDER_OK} THEN {duck.number('$.amount')} END AS amount"""
# Decodable order records (a view other reference queries build on).
ORDERS_SQL = f"""
SELECT log_partition, log_offset, ts, key, {_ORDER_COLUMNS}
FROM {duck.distinct_records(ORDERS)} WHERE {ORDER_OK}
"""

DECODE_ORDERS_SQL = f"""
SELECT log_partition, log_offset, ts, key, {_ORDER_COLUMNS}
FROM {duck.distinct_records(ORDERS)}
"""


def decode_payments(spark: SparkSession, dump_dir: str) -> DataFrame:
    raw = read_dump(spark, dump_dir, PAYMENTS)
    rows = with_decoded(raw.select(*RECORD_ID, "ts", "key", "value"), PAYMENT_FIELDS)
    return distinct_records(rows.select(*RECORD_ID, "ts", "key", F.col("_d.order_id").alias("order_id"),
                                        F.col("_d.status").alias("status")))


PAYMENT_OK = f"({duck.is_string('$.orderId')} AND {duck.is_string('$.status')})"
DECODE_PAYMENTS_SQL = f"""
SELECT log_partition, log_offset, ts, key,
       CASE WHEN {PAYMENT_OK} THEN {duck.string('$.orderId')} END AS order_id,
       CASE WHEN {PAYMENT_OK} THEN {duck.string('$.status')} END AS status
FROM {duck.distinct_records(PAYMENTS)}
"""
PAYMENTS_SQL = f"""
SELECT log_partition, log_offset, ts, key, {duck.string('$.status')} AS status
FROM {duck.distinct_records(PAYMENTS)} WHERE key IS NOT NULL AND {PAYMENT_OK}
"""


# ---------------------------------------------------------------- stateless order jobs

def expensive_orders(spark: SparkSession, dump_dir: str,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Orders whose amount before discount is strictly above ``threshold``.

    Spark orders NaN above every number, so NaN is excluded explicitly.
    """
    amount = F.col("amount")
    return (orders(spark, dump_dir, ["order_id", "amount"])
            .where((amount > F.lit(threshold)) & ~F.isnan(amount))
            .select(*RECORD_ID, "key", "order_id", "amount"))


EXPENSIVE_ORDERS_SQL = f"""
SELECT log_partition, log_offset, key, order_id, amount FROM ({ORDERS_SQL}) WHERE amount > 1000
"""


def order_products(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Each order replaced by its product list, keeping the record key."""
    return orders(spark, dump_dir, ["products"]).select(*RECORD_ID, "key", "products")


ORDER_PRODUCTS_SQL = f"SELECT log_partition, log_offset, key, products FROM ({ORDERS_SQL})"


def order_product_lines(spark: SparkSession, dump_dir: str) -> DataFrame:
    """One row per product of each order: the product stream.

    An empty list gives no row; a repeated product gives one row per copy.
    """
    return orders(spark, dump_dir, ["products"]).select(
        *RECORD_ID, "key", F.posexplode("products").alias("position", "product"))


ORDER_PRODUCT_LINES_SQL = f"""
SELECT log_partition, log_offset, key, CAST(i - 1 AS INTEGER) AS position, products[i] AS product
FROM ({ORDERS_SQL}), range(1, len(products) + 1) AS r(i)
"""


def export_orders_json(spark: SparkSession, dump_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decodable orders as compact JSON records keyed by order id, stored in a folder.

    Only the four declared fields are written, in declaration order; extra
    input fields are not carried over.
    """
    rows = orders(spark, dump_dir).select(
        F.col("order_id").alias("key"),
        encode_compact(F.col("order_id").alias("orderId"), F.col("user_id").alias("userId"),
                       F.col("products").alias("products"), F.col("amount").alias("amount"))
        .alias("value"),
        "ts")
    path = out_dir or fresh_dir(spark, "orders-json")
    write_table(rows, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- enrichment

def with_profile(order_rows: DataFrame, profile_changes: DataFrame,
                 bucket_seconds: int = DEFAULT_TIME_BUCKET) -> DataFrame:
    """Orders with the user's profile in force at the order's time.

    The profile change with the same key, at or before the order's time,
    latest time then greatest offset, applies; a change at exactly the
    order's time applies.  Orders with no such change, or whose applicable
    change is a delete, are dropped.  Adds ``profile`` and ``profile_ts``.
    """
    changes = profile_changes.select(F.col("key").alias("_pkey"), F.col("ts").alias("_pts"),
                                     F.col("log_offset").alias("_poff"),
                                     F.col("value").alias("_profile"))
    joined = asof_lookup(order_rows.where(F.col("key").isNotNull()), changes,
                         left_key="key", right_key="_pkey", left_time="ts", right_time="_pts",
                         right_order="_poff", payload=["_profile"], bucket_seconds=bucket_seconds)
    return (joined.where(F.col("match._profile").isNotNull())
            .withColumn("profile", F.col("match._profile"))
            .withColumn("profile_ts", F.col("match._pts"))
            .drop("match"))


def orders_with_profile(spark: SparkSession, dump_dir: str,
                        bucket_seconds: int = DEFAULT_TIME_BUCKET) -> DataFrame:
    """Each keyed order with the discount profile in force at its time."""
    enriched = with_profile(orders(spark, dump_dir, ["order_id", "amount"]),
                            read_dump(spark, dump_dir, PROFILES), bucket_seconds)
    return enriched.select(*RECORD_ID, "key", "order_id", "amount", "profile", "profile_ts")


ORDERS_WITH_PROFILE_SQL = f"""
WITH o AS ({ORDERS_SQL}),
m AS (
  SELECT o.log_partition, o.log_offset,
         arg_max({{'profile': p.value, 'ts': p.ts}}, (p.ts, p.log_offset)) AS pr
  FROM o JOIN profile_changes p ON p.key = o.key AND p.ts <= o.ts
  WHERE o.key IS NOT NULL
  GROUP BY ALL
)
SELECT o.log_partition, o.log_offset, o.key, o.order_id, o.amount,
       m.pr.profile AS profile, m.pr.ts AS profile_ts
FROM o JOIN m USING (log_partition, log_offset)
WHERE m.pr.profile IS NOT NULL
"""


def with_discount(enriched: DataFrame, discounts: DataFrame) -> DataFrame:
    """Orders with their profile's current discount subtracted (no floor).

    The discount table is a snapshot with one row per profile; it is
    broadcast after its row count is checked.  The profile text must equal
    the discount's key exactly.
    """
    lookup = sized_broadcast(discounts.select(F.col("profile_key"),
                                              F.col("amount").alias("discount")))
    return (enriched.join(lookup, enriched["profile"] == lookup["profile_key"], "inner")
            .drop("profile_key")
            .withColumn("amount", F.col("amount") - F.col("discount")))


def discounted_orders(spark: SparkSession, dump_dir: str,
                      bucket_seconds: int = DEFAULT_TIME_BUCKET) -> DataFrame:
    """Orders with the absolute discount of their profile subtracted, keyed by user."""
    enriched = with_profile(orders(spark, dump_dir, ["order_id", "amount"]),
                            read_dump(spark, dump_dir, PROFILES), bucket_seconds)
    discounted = with_discount(enriched, discount_snapshot(read_dump(spark, dump_dir, DISCOUNTS)))
    return discounted.select(*RECORD_ID, "key", "order_id", "profile", "discount", "amount")


DISCOUNTED_ORDERS_SQL = f"""
WITH wp AS ({ORDERS_WITH_PROFILE_SQL}), d AS ({CURRENT_DISCOUNTS_SQL})
SELECT wp.log_partition, wp.log_offset, wp.key, wp.order_id, wp.profile,
       d.amount AS discount, wp.amount - d.amount AS amount
FROM wp JOIN d ON wp.profile = d.profile_key
"""


# ---------------------------------------------------------------- payment matching

def match_payments(order_rows: DataFrame, payment_rows: DataFrame,
                   window_seconds: int = MATCH_WINDOW_SECONDS) -> DataFrame:
    """Pairs of an order and a payment of its order id within ``window_seconds`` either side.

    Every pair in the window is kept (two payments give two rows); a payment
    may precede its order.  ``ts`` of a pair is the later of the two times.
    """
    o = order_rows.select(*[F.col(c).alias(f"o_{c}") for c in order_rows.columns])
    p = payment_rows.select(*[F.col(c).alias(f"p_{c}") for c in payment_rows.columns])
    pairs = interval_join(o, p, left_key="o_order_id", right_key="p_key", left_time="o_ts",
                          right_time="p_ts", before_seconds=window_seconds,
                          after_seconds=window_seconds)
    return pairs.withColumn("pair_ts", F.greatest("o_ts", "p_ts"))


def order_payment_matches(spark: SparkSession, dump_dir: str,
                          window_seconds: int = MATCH_WINDOW_SECONDS) -> DataFrame:
    """Every order paired with every payment event of its order id within five minutes."""
    pairs = match_payments(orders(spark, dump_dir, ["order_id"]), payments(spark, dump_dir),
                           window_seconds)
    return pairs.select(
        F.col("o_log_partition").alias("order_partition"), F.col("o_log_offset").alias("order_offset"),
        F.col("p_log_partition").alias("payment_partition"), F.col("p_log_offset").alias("payment_offset"),
        F.col("o_order_id").alias("order_id"), F.col("p_status").alias("status"),
        F.col("o_ts").alias("order_ts"), F.col("p_ts").alias("payment_ts"), F.col("pair_ts").alias("ts"))


ORDER_PAYMENT_MATCHES_SQL = f"""
WITH o AS ({ORDERS_SQL}), p AS ({PAYMENTS_SQL})
SELECT o.log_partition AS order_partition, o.log_offset AS order_offset,
       p.log_partition AS payment_partition, p.log_offset AS payment_offset,
       o.order_id, p.status, o.ts AS order_ts, p.ts AS payment_ts, greatest(o.ts, p.ts) AS ts
FROM o JOIN p ON p.key = o.order_id
 AND p.ts BETWEEN o.ts - INTERVAL 5 MINUTE AND o.ts + INTERVAL 5 MINUTE
"""


def paid_order_rows(spark: SparkSession, dump_dir: str, status: str = "PAID",
                    window_seconds: int = MATCH_WINDOW_SECONDS,
                    bucket_seconds: int = DEFAULT_TIME_BUCKET,
                    fields: list[str] | tuple[str, ...] = tuple(ORDER_FIELDS)) -> DataFrame:
    """Discounted orders matched to a payment with ``status`` (exact text).

    ``fields`` are fields of the order, or the ``profile`` and ``discount`` that it got.
    """
    enriched = with_profile(orders(spark, dump_dir, [f for f in ORDER_FIELDS if f in fields]),
                            read_dump(spark, dump_dir, PROFILES), bucket_seconds)
    discounted = with_discount(enriched, discount_snapshot(read_dump(spark, dump_dir, DISCOUNTS)))
    paid = payments(spark, dump_dir).where(F.col("status") == status)
    pairs = match_payments(discounted.select(*RECORD_ID, "ts", "key", *fields), paid, window_seconds)
    return pairs.select(*[F.col(f"o_{f}").alias(f) for f in fields], F.col("pair_ts").alias("ts"))


def paid_order_records(paid: DataFrame) -> DataFrame:
    """Paid orders as keyed records: key = order id, value = compact order JSON."""
    return paid.select(
        F.col("order_id").alias("key"),
        encode_compact(F.col("order_id").alias("orderId"), F.col("user_id").alias("userId"),
                       F.col("products").alias("products"), F.col("amount").alias("amount"))
        .alias("value"),
        "ts")


def paid_orders(spark: SparkSession, dump_dir: str, out_dir: str | None = None) -> DataFrame:
    """The paid-orders job: enrich, discount, match PAID payments, store keyed JSON.

    Returns the stored records decoded back into columns.
    """
    path = out_dir or fresh_dir(spark, "paid-orders")
    write_table(paid_order_records(paid_order_rows(spark, dump_dir)), path)
    stored = spark.read.parquet(path)
    back = with_decoded(stored, ORDER_PAYLOAD)
    return back.select(*[F.col(f"_d.{c}").alias(c) for c in ORDER_FIELDS], "ts")


PAID_ORDERS_SQL = f"""
WITH dc AS ({DISCOUNTED_ORDERS_SQL}), o AS ({ORDERS_SQL}), p AS ({PAYMENTS_SQL})
SELECT o.order_id, o.user_id, o.products, dc.amount, greatest(o.ts, p.ts) AS ts
FROM dc JOIN o USING (log_partition, log_offset)
JOIN p ON p.key = o.order_id AND p.status = 'PAID'
 AND p.ts BETWEEN o.ts - INTERVAL 5 MINUTE AND o.ts + INTERVAL 5 MINUTE
"""


def order_reconciliation(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Orders and payments side by side: never paid, paid repeatedly, or paid but never placed.

    Both logs shrink to one row per order id before they meet.
    """
    placed = (orders(spark, dump_dir, ["order_id", "amount"]).groupBy("order_id")
              .agg(F.count("*").alias("order_records"), F.max_by("amount", F.struct("ts", *RECORD_ID)).alias("amount")))
    settled = (payments(spark, dump_dir).groupBy(F.col("key").alias("order_id"))
               .agg(F.count("*").alias("payment_records"), F.count_if(F.col("status") == "PAID").alias("paid")))
    both = placed.join(settled, "order_id", "full").na.fill(0, ["order_records", "payment_records", "paid"])
    finding = (F.when(F.col("order_records") == 0, "unknown_order").when(F.col("paid") == 0, "unpaid")
               .when(F.col("paid") > 1, "paid_repeatedly").otherwise("ok"))
    return both.select("order_id", "order_records", "payment_records", "amount", "paid", finding.alias("finding"))


ORDER_RECONCILIATION_SQL = f"""
WITH o AS (SELECT order_id, count(*) AS n, arg_max(amount, (ts, log_partition, log_offset)) AS amount
           FROM ({ORDERS_SQL}) GROUP BY order_id),
p AS (SELECT key, count(*) AS n, count(*) FILTER (status = 'PAID') AS paid FROM ({PAYMENTS_SQL}) GROUP BY key)
SELECT coalesce(order_id, key) AS order_id, coalesce(o.n, 0) AS order_records, coalesce(p.n, 0) AS payment_records, amount,
       coalesce(paid, 0) AS paid,
       CASE WHEN o.n IS NULL THEN 'unknown_order' WHEN coalesce(paid, 0) = 0 THEN 'unpaid'
            WHEN paid > 1 THEN 'paid_repeatedly' ELSE 'ok' END AS finding
FROM o FULL JOIN p ON order_id = key
"""


# ---------------------------------------------------------------- audits of the paid-orders job

def discount_audit(spark: SparkSession, dump_dir: str, bucket_seconds: int = DEFAULT_TIME_BUCKET) -> DataFrame:
    """Orders with a profile: the newest discount, which they get, beside the one in force when they were placed.

    ``finding`` is ``order_lost`` where only the old one exists (the order is then dropped), ``not_due`` where only
    the newest does, ``different`` or ``same``.
    """
    placed = with_profile(orders(spark, dump_dir, ["order_id"]), read_dump(spark, dump_dir, PROFILES), bucket_seconds)
    changes = read_dump(spark, dump_dir, DISCOUNTS)
    updates = valid_discount_changes(changes).select(F.col("key").alias("_dkey"), F.col("ts").alias("_dts"), F.col("log_offset").alias("_doff"),
                                                     F.col("_d.amount").alias("in_force"))
    then = asof_lookup(placed, updates, left_key="profile", right_key="_dkey", left_time="ts", right_time="_dts",
                       right_order="_doff", payload=["in_force"], bucket_seconds=bucket_seconds)
    newest = sized_broadcast(discount_snapshot(changes).select("profile_key", F.col("amount").alias("applied")))
    both = (then.withColumn("in_force", F.col("match.in_force"))
            .join(newest, F.col("profile") == F.col("profile_key"), "left"))
    finding = (F.when(F.col("applied").eqNullSafe(F.col("in_force")), "same").when(F.col("applied").isNull(), "order_lost")
               .when(F.col("in_force").isNull(), "not_due").otherwise("different"))
    return both.select(*RECORD_ID, "key", "order_id", "profile", "applied", "in_force", finding.alias("finding"))


DISCOUNT_AUDIT_SQL = f"""
WITH wp AS ({ORDERS_WITH_PROFILE_SQL}), d AS ({CURRENT_DISCOUNTS_SQL}), t AS (
  SELECT log_partition, log_offset, ts FROM ({ORDERS_SQL})
), u AS (
  SELECT key, ts, log_offset, CASE WHEN value IS NOT NULL THEN {duck.number('$.amount')} END AS amount
  FROM discount_changes WHERE key IS NOT NULL AND (value IS NULL OR {DISCOUNT_OK})
), f AS (
  SELECT wp.log_partition, wp.log_offset, arg_max({{'amount': u.amount}}, (u.ts, u.log_offset)) AS m
  FROM wp JOIN t USING (log_partition, log_offset) JOIN u ON u.key = wp.profile AND u.ts <= t.ts
  GROUP BY ALL
)
SELECT wp.log_partition, wp.log_offset, wp.key, wp.order_id, wp.profile, d.amount AS applied, f.m.amount AS in_force,
       CASE WHEN d.amount IS NOT DISTINCT FROM f.m.amount THEN 'same' WHEN d.amount IS NULL THEN 'order_lost'
            WHEN f.m.amount IS NULL THEN 'not_due' ELSE 'different' END AS finding
FROM wp LEFT JOIN d ON wp.profile = d.profile_key LEFT JOIN f USING (log_partition, log_offset)
"""


def order_outcomes(spark: SparkSession, dump_dir: str, status: str = "PAID", window_seconds: int = MATCH_WINDOW_SECONDS,
                   bucket_seconds: int = DEFAULT_TIME_BUCKET) -> DataFrame:
    """Why every order record did or did not become a paid order: the first step at which it fell out.

    ``outcome`` is ``undecodable``, ``no_user``, ``no_profile``, ``no_discount``, ``no_payment`` (none names the order),
    ``outside_window``, ``not_paid`` or ``paid``; ``payments`` counts the paid orders that it gave.
    """
    rows = decoded_orders(spark, dump_dir, ["order_id"])
    changes = read_dump(spark, dump_dir, PROFILES).select(F.col("key").alias("_pkey"), F.col("ts").alias("_pts"),
                                                          F.col("log_offset").alias("_poff"), F.col("value").alias("profile"))
    rows = asof_lookup(rows, changes, left_key="key", right_key="_pkey", left_time="ts", right_time="_pts",
                       right_order="_poff", payload=["profile"], bucket_seconds=bucket_seconds).withColumn("profile", F.col("match.profile"))
    newest = sized_broadcast(discount_snapshot(read_dump(spark, dump_dir, DISCOUNTS)).select("profile_key", F.col("amount").alias("discount")))
    paying = payments(spark, dump_dir)
    near = (match_payments(rows.select(*RECORD_ID, "ts", "order_id"), paying, window_seconds)
            .groupBy(*[F.col(f"o_{c}").alias(c) for c in RECORD_ID])
            .agg(F.count("*").alias("near"), F.count_if(F.col("p_status") == status).alias("paid")))
    named = paying.select(F.col("key").alias("order_id"), F.lit(True).alias("named")).distinct()
    all_ = (rows.join(newest, F.col("profile") == F.col("profile_key"), "left")
            .join(named, "order_id", "left").join(near, RECORD_ID, "left"))
    outcome = (F.when(~F.col("_ok"), "undecodable").when(F.col("key").isNull(), "no_user").when(F.col("profile").isNull(), "no_profile")
               .when(F.col("discount").isNull(), "no_discount").when(F.col("named").isNull(), "no_payment")
               .when(F.col("near").isNull(), "outside_window").when(F.col("paid") == 0, "not_paid").otherwise("paid"))
    count = F.when(outcome == "paid", F.col("paid")).otherwise(F.lit(0).cast("long"))
    return all_.select(*RECORD_ID, "key", "order_id", outcome.alias("outcome"), count.alias("payments"))


ORDER_OUTCOMES_SQL = f"""
WITH r AS ({DECODE_ORDERS_SQL}), wp AS ({ORDERS_WITH_PROFILE_SQL}), dc AS ({DISCOUNTED_ORDERS_SQL}), p AS ({PAYMENTS_SQL}),
n AS (
  SELECT r.log_partition, r.log_offset, count(*) AS named,
         count(*) FILTER (p.ts BETWEEN r.ts - INTERVAL 5 MINUTE AND r.ts + INTERVAL 5 MINUTE) AS near,
         count(*) FILTER (p.ts BETWEEN r.ts - INTERVAL 5 MINUTE AND r.ts + INTERVAL 5 MINUTE AND status = 'PAID') AS paid
  FROM r JOIN p ON p.key = r.order_id GROUP BY ALL
), o AS (
  SELECT r.*, CASE WHEN r.order_id IS NULL THEN 'undecodable' WHEN r.key IS NULL THEN 'no_user' WHEN wp.profile IS NULL THEN 'no_profile'
                   WHEN dc.profile IS NULL THEN 'no_discount' WHEN named IS NULL THEN 'no_payment' WHEN near = 0 THEN 'outside_window'
                   WHEN paid = 0 THEN 'not_paid' ELSE 'paid' END AS outcome, paid
  FROM r LEFT JOIN wp USING (log_partition, log_offset) LEFT JOIN dc USING (log_partition, log_offset)
  LEFT JOIN n USING (log_partition, log_offset)
)
SELECT log_partition, log_offset, key, order_id, outcome, CASE WHEN outcome = 'paid' THEN paid ELSE 0 END AS payments FROM o
"""


# ---------------------------------------------------------------- reports

def daily_sales_by_profile(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Paid orders, net revenue and discounts granted per UTC day and discount profile.

    An order id counts once, however often it was sent, amended or paid: its earliest payment match
    stands, of equally early ones that with the smallest amount, then the smallest profile name.
    """
    paid = paid_order_rows(spark, dump_dir, fields=["order_id", "amount", "profile", "discount"])
    once = (paid.groupBy("order_id").agg(F.min(F.struct("ts", "amount", "profile", "discount")).alias("sale"))
            .select("sale.*"))
    return (once.groupBy(utc_date(F.col("ts")).alias("day"), "profile")
            .agg(F.count("*").alias("orders"), exact_sum(F.col("amount")).alias("net"),
                 exact_sum(F.col("discount")).alias("discounts")))


DAILY_SALES_BY_PROFILE_SQL = f"""
WITH dc AS ({DISCOUNTED_ORDERS_SQL}), o AS ({ORDERS_SQL}), p AS ({PAYMENTS_SQL}),
s AS (
  SELECT dc.order_id, dc.profile, dc.amount, dc.discount, greatest(o.ts, p.ts) AS ts
  FROM dc JOIN o USING (log_partition, log_offset)
  JOIN p ON p.key = dc.order_id AND p.status = 'PAID'
   AND p.ts BETWEEN o.ts - INTERVAL 5 MINUTE AND o.ts + INTERVAL 5 MINUTE
), once AS (
  SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, amount, profile) = 1
)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, profile, count(*) AS orders,
       {duck.exact_sum('amount')} AS net, {duck.exact_sum('discount')} AS discounts
FROM once GROUP BY ALL
"""


def products_bought_together(spark: SparkSession, dump_dir: str, k: int = 10) -> DataFrame:
    """For every product, the ``k`` products that most orders hold together with it.

    All records of an order id are one order.  Pairs are counted once, in text order, with partial
    counts in every task, and turned round only afterwards; ties go to the smaller product text.
    """
    lines = (orders(spark, dump_dir, ["order_id", "products"])
             .select("order_id", F.explode("products").alias("product")).distinct())
    pairs = (lines.join(lines.withColumnRenamed("product", "companion"), "order_id")
             .where(F.col("product") < F.col("companion"))
             .groupBy("product", "companion").agg(F.count("*").alias("orders")))
    both = pairs.select("orders", F.explode(F.array(F.struct("product", "companion"),
                                                    F.struct(F.col("companion").alias("product"),
                                                             F.col("product").alias("companion")))).alias("pair"))
    best = Window.partitionBy("product").orderBy(F.desc("orders"), "companion")
    return (both.select("pair.*", "orders").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("product", "rank", "companion", "orders"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH l AS (SELECT DISTINCT order_id, unnest(products) AS product FROM ({ORDERS_SQL})),
c AS (
  SELECT a.product, b.product AS companion, count(*) AS orders
  FROM l a JOIN l b ON a.order_id = b.order_id AND a.product <> b.product
  GROUP BY ALL
)
SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY orders DESC, companion) AS INTEGER) AS rank,
       companion, orders
FROM c QUALIFY rank <= 10
"""

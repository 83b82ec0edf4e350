"""Bank transaction jobs: balances, validation, audit lines and running balances.

A bank record's key is the account holder and its JSON ``balance`` is a
signed amount to add (a delta, not a level).  Balances are grouped by the
record key, never by the JSON ``user``; keys are exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.json_codec import (
    BANK_FIELDS,
    is_json_number,
    is_json_string,
    json_object,
    with_decoded,
    with_number,
)
from ledgerflow.functions.money import combine, exact_part, exact_sum, spill_part
from ledgerflow.functions.text import audit_line, double_text, utc_date
from ledgerflow.operators.fold import ordered_fold
from ledgerflow.operators.groups import linked_groups
from ledgerflow.operators.sequence import DEFAULT_OFFSET_BUCKET, exact_median, join_by_place, offset_bucket, running_total
from ledgerflow.plans import duck
from ledgerflow.session import fresh_dir
from ledgerflow.sources.dumps import RECORD_ID, distinct_records, read_dump
from ledgerflow.sources.sinks import write_keyed, write_table

LOG = "bank_records"


class InvalidRecordError(ValueError):
    """A record failed strict validation; the message quotes its value."""


def _raw(spark: SparkSession, dump_dir: str) -> DataFrame:
    return read_dump(spark, dump_dir, LOG)


def amounts(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Records with a key whose payload is an object with a numeric balance.

    Projected to ``(log_partition, log_offset, ts, key, balance)`` before the
    copies are collapsed, so the long payload text never crosses a shuffle.
    """
    raw = _raw(spark, dump_dir).where(F.col("key").isNotNull()).select(*RECORD_ID, "ts", "key", "value")
    rows = with_number(raw, "balance").select(*RECORD_ID, "ts", "key", "balance")
    # Filtered after the de-duplication: a filter on the decoded balance
    # would otherwise be pushed below the projections and repeat the parse.
    return distinct_records(rows, flags=["balance"]).where(F.col("balance").isNotNull())


def decoded(spark: SparkSession, dump_dir: str, with_value: bool = False) -> DataFrame:
    """Every record once, with its strict decoding (nulls when it fails) and ``ok``.

    The payload text is kept only when asked for (to quote or quarantine
    it), and only of records that are not valid: the de-duplication groups
    by the columns, so whatever is kept is shuffled.
    """
    raw = _raw(spark, dump_dir).select(*RECORD_ID, "ts", "key", "value")
    rows = with_decoded(raw, BANK_FIELDS)
    invalid = F.col("key").isNull() | F.col("_d").isNull()
    kept = [F.when(invalid, F.col("value")).alias("value")] if with_value else []
    rows = rows.select(*RECORD_ID, "ts", "key", *kept, F.col("_d.user").alias("user"),
                       F.col("_d.balance").alias("balance"), F.col("_d.event_time").alias("event_time"),
                       F.col("_d").isNotNull().alias("ok"))
    return distinct_records(rows, flags=["ok"])


# ---------------------------------------------------------------- decoding jobs

def decode_bank_records(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Typed bank records; a payload failing anywhere gives nulls in all fields."""
    return decoded(spark, dump_dir).select(*RECORD_ID, "key", "user", "balance", "event_time")


DECODE_BANK_RECORDS_SQL = f"""
SELECT log_partition, log_offset, key,
       CASE WHEN {duck.BANK_OK} THEN {duck.string('$.user')} END AS user,
       CASE WHEN {duck.BANK_OK} THEN {duck.number('$.balance')} END AS balance,
       CASE WHEN {duck.BANK_OK} THEN {duck.LOCAL_TS} END AS event_time
FROM {duck.distinct_records(LOG)}
"""


def validate_bank_records_strict(spark: SparkSession, dump_dir: str) -> DataFrame:
    """The typed records, or a failed job quoting a payload that does not decode.

    The check and the decoding are one pass: every row's output depends on
    its own validity, so no row escapes the check, and the first failing
    task stops the job before anything is returned.
    """
    rows = decoded(spark, dump_dir, with_value=True)
    bad = F.concat(F.lit("bank record does not decode: "), F.coalesce(F.col("value"), F.lit("null")))
    checked = rows.where(F.when(~F.col("ok"), F.raise_error(bad)).isNull())
    return checked.select(*RECORD_ID, "key", "user", "balance", "event_time")


def extract_balance(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Only the balance of each payload, with ``ok`` telling whether it was a number."""
    raw = _raw(spark, dump_dir).select(*RECORD_ID, "key", "value")
    rows = with_number(raw, "balance").select(*RECORD_ID, "key", "balance")
    return distinct_records(rows).withColumn("ok", F.col("balance").isNotNull())


EXTRACT_BALANCE_SQL = f"""
SELECT log_partition, log_offset, key, {duck.number('$.balance')} AS balance,
       {duck.number('$.balance')} IS NOT NULL AS ok
FROM {duck.distinct_records(LOG)}
"""


# ---------------------------------------------------------------- balances

def balance_per_user(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Sum of signed amounts per record key over records with a numeric balance.

    Retried sends are summed each time.  One shuffle by log position to drop
    the sink's copies, then a partial sum per key, so a hot key costs one
    row per task in the second shuffle.
    """
    return (amounts(spark, dump_dir).groupBy(F.col("key").alias("user"))
            .agg(exact_sum(F.col("balance")).alias("balance"), F.count("*").alias("n")))


BALANCE_PER_USER_SQL = f"""
SELECT key AS user, {duck.exact_sum(duck.number('$.balance'))} AS balance, count(*) AS n
FROM {duck.distinct_records(LOG)}
WHERE key IS NOT NULL AND {duck.is_number('$.balance')}
GROUP BY key
"""


def _audit(rows: DataFrame) -> DataFrame:
    return rows.where("ok").select(*RECORD_ID, "key", "user", "balance",
                                   audit_line(F.col("user"), F.col("balance")).alias("line"))


def bank_audit_feed(spark: SparkSession, dump_dir: str, out_dir: str | None = None) -> DataFrame:
    """One audit line per strictly decodable record, stored as an audit table."""
    path = out_dir or fresh_dir(spark, "bank-audit")
    write_table(_audit(decoded(spark, dump_dir)), path)
    return spark.read.parquet(path)


BANK_AUDIT_FEED_SQL = f"""
SELECT log_partition, log_offset, key, {duck.string('$.user')} AS user,
       {duck.number('$.balance')} AS balance,
       'Received record for user ' || {duck.string('$.user')} || ' with balance ' ||
       CAST({duck.number('$.balance')} AS VARCHAR) AS line
FROM {duck.distinct_records(LOG)}
WHERE {duck.BANK_OK}
"""


def bank_balances(spark: SparkSession, dump_dir: str, out_dir: str | None = None) -> DataFrame:
    """Balances as text per user, after strict validation of every record.

    Any record that does not decode (null keys included) stops the job with
    an error quoting its value, and no balances are written.  The log is decoded once, into
    a staged table; Spark counts the failures while it writes that.  Balances and audit lines then come from the table.
    """
    base = out_dir or fresh_dir(spark, "bank-balances")
    seen = Observation("validity")
    checked = decoded(spark, dump_dir, with_value=True).observe(seen, F.count_if(~F.col("ok")).alias("invalid"))
    rows = spark.read.parquet(write_table(checked, f"{base}/_decoded"))
    if seen.get["invalid"]:
        raise InvalidRecordError(f"bank record does not decode: {rows.where('not ok').first()['value'] or 'null'}")
    balances = (rows.where(F.col("key").isNotNull()).groupBy(F.col("key").alias("user")).agg(exact_sum(F.col("balance")).alias("balance"))
                .withColumn("balance_text", double_text(F.col("balance"))))
    write_table(balances, f"{base}/balances")
    write_table(_audit(rows), f"{base}/audit")
    return spark.read.parquet(f"{base}/balances")


QUARANTINE_REASONS = {
    "null_key": "record key is null",
    "null_value": "value is null",
    "not_json_object": "value is not a JSON object",
    "bad_user": "user is not a JSON string",
    "bad_balance": "balance is not a JSON number",
    "bad_timestamp": "timestamp is not a zoneless ISO-8601 date-time",
}


def quarantine_reason(key: Column, value: Column, ok: Column) -> Column:
    """Why a bank record is not valid (null when it is)."""
    v = json_object(value)
    return (F.when(key.isNull(), F.lit(QUARANTINE_REASONS["null_key"]))
            .when(value.isNull(), F.lit(QUARANTINE_REASONS["null_value"]))
            .when(v.isNull(), F.lit(QUARANTINE_REASONS["not_json_object"]))
            .when(~is_json_string(v, "$.user"), F.lit(QUARANTINE_REASONS["bad_user"]))
            .when(~is_json_number(v, "$.balance"), F.lit(QUARANTINE_REASONS["bad_balance"]))
            .when(~ok, F.lit(QUARANTINE_REASONS["bad_timestamp"])))


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records, quarantined records with a reason) of decoded bank rows."""
    valid = rows.where(F.col("key").isNotNull() & F.col("ok"))
    quarantined = (rows.where(F.col("key").isNull() | ~F.col("ok"))
                   .select(*RECORD_ID, "key", "value",
                           quarantine_reason(F.col("key"), F.col("value"), F.col("ok")).alias("reason")))
    return valid, quarantined


def validated_balances(valid: DataFrame) -> DataFrame:
    return (valid.groupBy(F.col("key").alias("user"))
            .agg(exact_sum(F.col("balance")).alias("balance"),
                 F.count("*").alias("n_records"), F.max("ts").alias("last_ts")))


def bank_balances_validated(spark: SparkSession, dump_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Balances from valid records; invalid ones go to a quarantine table.

    The decoded records are written once as a staged table (payload text
    kept only for the records to quarantine), then the quarantine and the
    balances are both derived from it, so the log is parsed a single time.
    """
    base = out_dir or fresh_dir(spark, "bank-validated")
    rows = decoded(spark, dump_dir, with_value=True)
    staged = write_table(rows, f"{base}/_decoded")
    valid, quarantined = split_valid(spark.read.parquet(staged))
    write_table(quarantined, f"{base}/quarantine")
    write_table(validated_balances(valid), f"{base}/balances")
    return spark.read.parquet(f"{base}/balances")


BANK_BALANCES_VALIDATED_SQL = f"""
SELECT key AS user, {duck.exact_sum(duck.number('$.balance'))} AS balance,
       count(*) AS n_records, max(ts) AS last_ts
FROM {duck.distinct_records(LOG)}
WHERE key IS NOT NULL AND {duck.BANK_OK}
GROUP BY key
"""


# ---------------------------------------------------------------- running balances

def balance_changelog(spark: SparkSession, dump_dir: str, out_dir: str | None = None,
                      offset_bucket_size: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Each user's balance after every record, in log order, stored as text keyed by user.

    Returns the stored changes, the balance also as a number.

    A key's records share one log partition, so log order within a key is
    offset order.  The running sum is split by offset bucket (see
    :mod:`ledgerflow.operators.sequence`), so a hot key spreads over tasks.
    """
    rows = amounts(spark, dump_dir)
    run = running_total(rows, key="key", order="log_offset", amount="balance",
                        bucket=offset_bucket(F.col("log_offset"), offset_bucket_size))
    path = out_dir or fresh_dir(spark, "balance-changelog")
    write_keyed(run, F.col("key"), double_text(F.col("running")), path, extra=[F.col("log_offset")])
    return spark.read.parquet(path).select(F.col("key").alias("user"), "log_offset",
                                           F.col("value").cast("double").alias("balance"),
                                           F.col("value").alias("balance_text"))


_RUNNING = (f"sum({duck.exact(duck.number('$.balance'))}) "
            "OVER (PARTITION BY key ORDER BY log_offset)")

BALANCE_CHANGELOG_SQL = f"""
SELECT key AS user, log_offset,
       {duck.to_double(_RUNNING)} AS balance,
       CAST({duck.to_double(_RUNNING)} AS VARCHAR) AS balance_text
FROM {duck.distinct_records(LOG)}
WHERE key IS NOT NULL AND {duck.is_number('$.balance')}
"""


def lowest_balance(spark: SparkSession, dump_dir: str,
                   offset_bucket_size: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Lowest running balance per user (never above the starting 0.0) and where first reached."""
    rows = amounts(spark, dump_dir)
    run = running_total(rows, key="key", order="log_offset", amount="balance",
                        bucket=offset_bucket(F.col("log_offset"), offset_bucket_size))
    low = run.groupBy(F.col("key").alias("user")).agg(F.min(F.struct("running", "log_offset")).alias("_m"))
    below = F.col("_m.running") < 0
    at_zero = F.col("_m.running") == 0
    return low.select(
        "user",
        F.when(below, F.col("_m.running")).otherwise(F.lit(0.0)).alias("lowest"),
        F.when(below | at_zero, F.col("_m.log_offset")).alias("at_offset"),
        below.alias("overdrawn"))


LOWEST_BALANCE_SQL = f"""
WITH run AS (
  SELECT key, log_offset,
         sum({duck.exact(duck.number('$.balance'))})
           OVER (PARTITION BY key ORDER BY log_offset) AS r
  FROM {duck.distinct_records(LOG)}
  WHERE key IS NOT NULL AND {duck.is_number('$.balance')}
), m AS (
  SELECT key, min(r) AS lo, arg_min(log_offset, ({duck.to_double('r')}, log_offset)) AS at_off FROM run GROUP BY key
)
SELECT key AS user,
       CASE WHEN lo < 0 THEN {duck.to_double('lo')} ELSE 0.0 END AS lowest,
       CASE WHEN lo <= 0 THEN at_off END AS at_offset,
       lo < 0 AS overdrawn
FROM m
"""


def daily_closing_balances(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Each user's balance at the end of every UTC day with transactions.

    Day totals are a partial aggregate per (key, day); the running sum then
    runs over days, one row per key and day, never over raw records.
    """
    rows = amounts(spark, dump_dir).withColumn("day", utc_date(F.col("ts")))
    days = rows.groupBy("key", "day").agg(
        F.count("*").alias("n_day"),
        F.sum(exact_part(F.col("balance"))).alias("_x"),
        F.sum(spill_part(F.col("balance"))).alias("_s"))
    upto = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    closing = combine(F.sum("_x").over(upto), F.sum("_s").over(upto))
    return days.select(F.col("key").alias("user"), "day", "n_day", closing.alias("closing"))


DAILY_CLOSING_BALANCES_SQL = f"""
WITH d AS (
  SELECT key, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_day,
         sum({duck.exact(duck.number('$.balance'))}) AS s
  FROM {duck.distinct_records(LOG)}
  WHERE key IS NOT NULL AND {duck.is_number('$.balance')}
  GROUP BY ALL
)
SELECT key AS user, day, n_day,
       {duck.to_double('sum(s) OVER (PARTITION BY key ORDER BY day)')} AS closing
FROM d
"""


# ---------------------------------------------------------------- retries

def dedupe_retries(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Each producer send once: the earliest-positioned row of every (producer, send counter).

    A retried send is stored again with the same producer and counter at a
    later offset; a deliberate re-send gets a new counter and stays.
    ``min_by`` is a partial aggregate, so copies collapse before the shuffle.
    """
    raw = _raw(spark, dump_dir)
    cols = raw.columns
    return (raw.groupBy("producer_id", "producer_seq")
            .agg(F.min_by(F.struct(*cols), F.struct(*RECORD_ID)).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))


DEDUPE_RETRIES_SQL = """
SELECT log_partition, log_offset, ts, key, value, producer_id, producer_seq
FROM (SELECT *, row_number() OVER (PARTITION BY producer_id, producer_seq
                                   ORDER BY log_partition, log_offset) AS rn
      FROM bank_records)
WHERE rn = 1
"""


# ---------------------------------------------------------------- booking

def _book(account: tuple[float, bool], amount: float) -> tuple[float, bool]:
    """The balance after one transaction, and whether it was booked."""
    balance = account[0] + amount
    return (balance, True) if balance >= 0 else (account[0], False)


def transactions(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Valid records of every user with their ``amount``, each send once.

    Payloads are decoded before retried sends collapse, so no payload text is shuffled.
    """
    raw = _raw(spark, dump_dir).select(*RECORD_ID, "producer_id", "producer_seq", "key", "value")
    rows = with_decoded(raw, BANK_FIELDS).select(
        *RECORD_ID, "producer_id", "producer_seq", F.col("key").alias("user"), F.col("_d.balance").alias("amount"),
        F.col("_d").isNotNull().alias("ok"))
    return (rows.groupBy("producer_id", "producer_seq")
            .agg(F.min_by(F.struct(*RECORD_ID, "user", "amount", "ok"), F.struct(*RECORD_ID)).alias("_r"))
            .select("_r.*").where("ok").drop("ok"))


def book_transactions(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Each user's valid sends booked in log order; withdrawals beyond the balance are refused.

    A refusal changes what can be booked later, so a user's amounts can't be summed in parts: they
    pass one after another through a fold that remembers only the balance.
    """
    booked = ordered_fold(transactions(spark, dump_dir), key="user", order=RECORD_ID, value="amount", init=(0.0, True), step=_book,
                          out="account", out_type=T.DataType.fromDDL("balance double, booked boolean"))
    return booked.select(*RECORD_ID, "user", "amount", "account.booked", "account.balance")


BOOK_TRANSACTIONS_SQL = f"""
WITH RECURSIVE t AS MATERIALIZED (
  SELECT log_partition, log_offset, key AS user, {duck.number('$.balance')} AS amount,
         row_number() OVER (PARTITION BY key ORDER BY log_partition, log_offset) AS i
  FROM ({DEDUPE_RETRIES_SQL}) WHERE key IS NOT NULL AND {duck.BANK_OK}
), b AS (
  SELECT log_partition, log_offset, user, amount, i, amount >= 0 AS booked, greatest(amount, 0.0) AS balance
  FROM t WHERE i = 1
  UNION ALL
  SELECT t.log_partition, t.log_offset, t.user, t.amount, t.i, b.balance + t.amount >= 0,
         CASE WHEN b.balance + t.amount >= 0 THEN b.balance + t.amount ELSE b.balance END
  FROM b JOIN t ON t.user = b.user AND t.i = b.i + 1
)
SELECT log_partition, log_offset, user, amount, booked, balance FROM b
"""


# ---------------------------------------------------------------- fraud review

def unusual_transactions(spark: SparkSession, dump_dir: str, factor: float = 10.0) -> DataFrame:
    """Transactions whose distance from the user's median amount exceeds ``factor`` times the median of such distances.

    The log is parsed once, into a staged table.  A busy user's transactions are dealt by their offsets to meet the medians.
    """
    def stored(df: DataFrame) -> DataFrame:
        return spark.read.parquet(write_table(df, fresh_dir(spark, "unusual-transactions")))

    def with_median(df: DataFrame, value: str, out: str) -> DataFrame:
        return join_by_place(df, exact_median(df, key="user", value=value, out=out), key="user", place=["log_partition"],
                             bucket=offset_bucket(F.col("log_offset")))

    rows = with_median(stored(transactions(spark, dump_dir).where(F.col("user").isNotNull())), "amount", "usual")
    rows = with_median(stored(rows.withColumn("distance", F.abs(F.col("amount") - F.col("usual")))), "distance", "spread")
    return rows.where(F.col("distance") > factor * F.col("spread")).select(*RECORD_ID, "user", "amount", "usual", "spread")


UNUSUAL_TRANSACTIONS_SQL = f"""
WITH t AS (
  SELECT log_partition, log_offset, key AS user, {duck.number('$.balance')} AS amount
  FROM ({DEDUPE_RETRIES_SQL}) WHERE key IS NOT NULL AND {duck.BANK_OK}
), u AS (SELECT *, median(amount) OVER (PARTITION BY user) AS usual FROM t),
s AS (SELECT *, median(abs(amount - usual)) OVER (PARTITION BY user) AS spread FROM u)
SELECT log_partition, log_offset, user, amount, usual, spread FROM s WHERE abs(amount - usual) > 10 * spread
"""


def linked_accounts(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Groups of accounts tied together by valid records filed under one user but naming another.

    Such records hint at split or shared accounts.  Every record key and every named user is an account; one that is tied to no
    other is a group of its own.  A group is named after its smallest account and has the balance of all its keys' records.
    Sums per pair of accounts come first, so neither a busy account nor a large group is one task's work.
    """
    valid = decoded(spark, dump_dir).where("ok and key is not null")
    pairs = (valid.groupBy("key", "user").agg(F.sum(exact_part(F.col("balance"))).alias("exact"), F.sum(spill_part(F.col("balance"))).alias("spill"))
             .transform(lambda df: spark.read.parquet(write_table(df, fresh_dir(spark, "account-pairs")))))
    members = linked_groups(pairs.select(F.col("key").alias("a"), F.col("user").alias("b"))).withColumnRenamed("first", "group_name")
    sums = (pairs.join(members, pairs["key"] == members["member"]).groupBy("group_name")
            .agg(combine(F.sum("exact"), F.sum("spill")).alias("group_balance")))
    sizes = members.groupBy("group_name").agg(F.count("*").alias("members"))
    return (members.join(sizes, "group_name").join(sums, "group_name", "left")
            .select(F.col("member").alias("account"), "group_name", "members", F.coalesce("group_balance", F.lit(0.0)).alias("group_balance")))


LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE valid AS (
    SELECT key, {duck.string('$.user')} AS named, {duck.number('$.balance')} AS balance
    FROM {duck.distinct_records(LOG)} WHERE key IS NOT NULL AND {duck.BANK_OK}),
links AS (SELECT key AS a, named AS b FROM valid UNION SELECT named, key FROM valid),
reach AS (SELECT a, a AS b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
groups AS (SELECT a AS account, min(b) AS group_name, count(*) AS members FROM reach GROUP BY a),
sums AS (SELECT group_name, {duck.exact_sum('balance')} AS group_balance FROM valid JOIN groups ON key = account GROUP BY group_name)
SELECT account, group_name, members, group_balance FROM groups JOIN sums USING (group_name)
"""

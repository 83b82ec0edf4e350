"""The paid-orders and bank-balance jobs from broker topics to broker topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import double_text
from ledgerflow.plans import bank, orders
from ledgerflow.session import fresh_dir
from ledgerflow.sources.topics import land_topics, topic_records

#: Topics that the jobs read, and the logs that they hold.
INPUTS = {
    "banking-records": "bank_records",
    "orders-by-user": "user_orders",
    "payments": "payment_log",
    "discount-profiles-by-user": "profile_changes",
    "discounts": "discount_changes",
}
PAID_ORDERS, BALANCES = "paid-orders", "aggregated-balances"


def topic_jobs(records: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Paid orders and validated balances as records to send, from the records of the input topics.

    Paid orders are keyed by order id, with the order as compact JSON; balances by user, with the balance as decimal text.  Invalid
    bank records go to the quarantine table below ``out_dir``, which also keeps the landed topics.
    """
    spark = records.sparkSession
    base = out_dir or fresh_dir(spark, "topic-jobs")
    logs = land_topics(records, INPUTS, f"{base}/logs")
    paid = orders.paid_order_records(orders.paid_order_rows(spark, logs))
    balances = bank.bank_balances_validated(spark, logs, f"{base}/bank")
    return (topic_records(paid, PAID_ORDERS, F.col("key"), F.col("value"))
            .union(topic_records(balances, BALANCES, F.col("user"), double_text(F.col("balance")))))

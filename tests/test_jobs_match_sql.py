"""Every batch job against its reference SQL (DuckDB) on the sf0.01 and odd dumps."""

import os

import pytest

from ledgerflow.plans import bank, colours, orders, profiles
from ledgerflow.sources import dumps
from tests.compare import assert_same

JOBS = [
    (dumps.stream_scan, dumps.STREAM_SCAN_SQL),
    (bank.decode_bank_records, bank.DECODE_BANK_RECORDS_SQL),
    (bank.extract_balance, bank.EXTRACT_BALANCE_SQL),
    (bank.balance_per_user, bank.BALANCE_PER_USER_SQL),
    (bank.bank_audit_feed, bank.BANK_AUDIT_FEED_SQL),
    (bank.bank_balances_validated, bank.BANK_BALANCES_VALIDATED_SQL),
    (bank.balance_changelog, bank.BALANCE_CHANGELOG_SQL),
    (bank.lowest_balance, bank.LOWEST_BALANCE_SQL),
    (bank.daily_closing_balances, bank.DAILY_CLOSING_BALANCES_SQL),
    (bank.dedupe_retries, bank.DEDUPE_RETRIES_SQL),
    (profiles.current_profiles, profiles.CURRENT_PROFILES_SQL),
    (profiles.compact_changelog, profiles.COMPACT_CHANGELOG_SQL),
    (profiles.profiles_as_of, profiles.PROFILES_AS_OF_SQL),
    (profiles.profile_snapshot_upsert, profiles.PROFILE_SNAPSHOT_UPSERT_SQL),
    (profiles.current_discounts, profiles.CURRENT_DISCOUNTS_SQL),
    (orders.decode_orders, orders.DECODE_ORDERS_SQL),
    (orders.decode_payments, orders.DECODE_PAYMENTS_SQL),
    (orders.expensive_orders, orders.EXPENSIVE_ORDERS_SQL),
    (orders.order_products, orders.ORDER_PRODUCTS_SQL),
    (orders.order_product_lines, orders.ORDER_PRODUCT_LINES_SQL),
    (orders.orders_with_profile, orders.ORDERS_WITH_PROFILE_SQL),
    (orders.discounted_orders, orders.DISCOUNTED_ORDERS_SQL),
    (orders.order_payment_matches, orders.ORDER_PAYMENT_MATCHES_SQL),
    (orders.paid_orders, orders.PAID_ORDERS_SQL),
    (colours.parse_user_colour, colours.PARSE_USER_COLOUR_SQL),
    (colours.current_colour_per_user, colours.CURRENT_COLOUR_PER_USER_SQL),
    (colours.colour_counts, colours.COLOUR_COUNTS_SQL),
    (colours.colour_change_deltas, colours.COLOUR_CHANGE_DELTAS_SQL),
    (colours.colour_counts_by_key, colours.COLOUR_COUNTS_BY_KEY_SQL),
    (profiles.profile_history, profiles.PROFILE_HISTORY_SQL),
    (orders.order_reconciliation, orders.ORDER_RECONCILIATION_SQL),
    (orders.daily_sales_by_profile, orders.DAILY_SALES_BY_PROFILE_SQL),
    (orders.products_bought_together, orders.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (orders.discount_audit, orders.DISCOUNT_AUDIT_SQL),
    (orders.order_outcomes, orders.ORDER_OUTCOMES_SQL),
    (bank.unusual_transactions, bank.UNUSUAL_TRANSACTIONS_SQL),
    (bank.linked_accounts, bank.LINKED_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    sf_dir = os.path.join(data_root, folder)
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_booking_matches_reference_sql(spark, data_root, folder):
    """The one batch job with Python code: an order-dependent fold has no built-in function."""
    sf_dir = os.path.join(data_root, folder)
    assert_same(bank.book_transactions(spark, sf_dir), sf_dir, bank.BOOK_TRANSACTIONS_SQL)


def test_split_buckets_do_not_change_results(spark, sf_dir):
    """Tiny buckets force every key across many buckets; results must not move."""
    assert_same(bank.balance_changelog(spark, sf_dir, offset_bucket_size=7), sf_dir,
                bank.BALANCE_CHANGELOG_SQL)
    assert_same(bank.lowest_balance(spark, sf_dir, offset_bucket_size=5), sf_dir,
                bank.LOWEST_BALANCE_SQL)
    assert_same(orders.orders_with_profile(spark, sf_dir, bucket_seconds=3600), sf_dir,
                orders.ORDERS_WITH_PROFILE_SQL)
    assert_same(colours.colour_change_deltas(spark, sf_dir, bucket_seconds=3600), sf_dir,
                colours.COLOUR_CHANGE_DELTAS_SQL)

"""Back-office account jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import accounts as ops
from leadflow.operators.ordering import with_position
from leadflow.plans import inputs
from leadflow.sources.tables import read_source


def account_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed account history, one row per distinct record."""
    return inputs.account_history(spark, data_dir)


def latest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest subscription row per customer id (a missing date counts as latest)."""
    return inputs.latest_accounts(spark, data_dir).select(
        "customer_id", "seq", "email", "company", "flag", "channel",
        "subscription_date", "expiration_date", "renewal_date")


def business_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts of businesses: company not 'none', flag not 'Employee'."""
    return (ops.business_only(inputs.account_history(spark, data_dir))
            .select("seq", "customer_id", "email", "company", "flag"))


def account_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts in subscription order with their 1-based position."""
    history = inputs.account_history(spark, data_dir)
    return with_position(history, ops.timeline_order()).select(
        "position", "seq", "customer_id", "email", "flag",
        "subscription_date", "expiration_date", "renewal_date")


def account_date_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date texts that are present but do not parse."""
    return ops.date_rejects(read_source(spark, data_dir, "accounts"))


ACCOUNT_HISTORY_LOAD_SQL = inputs.accounts_sql(
    "SELECT seq, customer_id, email, company, flag, channel, subscription_date, "
    "expiration_date, renewal_date FROM account_history")

LATEST_ACCOUNTS_SQL = inputs.accounts_sql(
    "SELECT customer_id, seq, email, company, flag, channel, subscription_date, "
    "expiration_date, renewal_date FROM latest_accounts")

BUSINESS_ACCOUNTS_SQL = inputs.accounts_sql(
    "SELECT seq, customer_id, email, company, flag FROM account_history "
    "WHERE company IS DISTINCT FROM 'none' AND flag IS DISTINCT FROM 'Employee'")

ACCOUNT_TIMELINE_SQL = inputs.accounts_sql(
    "SELECT row_number() OVER (ORDER BY subscription_date ASC NULLS LAST, seq) AS position, "
    "seq, customer_id, email, flag, subscription_date, expiration_date, renewal_date "
    "FROM account_history")

ACCOUNT_DATE_REJECTS_SQL = """
WITH cells AS (
  SELECT seq, customer_id, 'subscription_date' AS date_column, subscription_date AS raw FROM accounts
  UNION ALL SELECT seq, customer_id, 'expiration_date', expiration_date FROM accounts
  UNION ALL SELECT seq, customer_id, 'renewal_date', renewal_date FROM accounts)
SELECT seq, date_column, customer_id, raw FROM cells
WHERE raw IS NOT NULL AND raw <> '' AND raw <> 'none' AND (""" + inputs._date_sql("raw") + """) IS NULL
"""

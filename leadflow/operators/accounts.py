"""Back-office subscription accounts: typing, deduplication, latest row.

One customer id repeats once per subscription event, and one reseller
customer may hold a large share of all rows.  Every per-key step here is a
hash aggregate (partial aggregation runs before the shuffle), never a window,
so a hot customer id costs one small partial state per task instead of one
giant sorted partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from leadflow.functions.dates import is_unset_date_text, parse_account_date
from leadflow.functions.keys import email_key

RAW_COLUMNS = ["customer_id", "username", "nickname", "company", "customer_flag",
               "sales_channel", "subscription_date", "expiration_date", "renewal_date"]
DATE_TEXT_COLUMNS = ["subscription_date", "expiration_date", "renewal_date"]


def distinct_records(raw: DataFrame) -> DataFrame:
    """Rows equal in every column but ``seq`` are one record exported twice;
    keep the copy with the smallest ``seq``."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.min("seq").alias("seq"))


def conform_accounts(raw: DataFrame) -> DataFrame:
    """Typed account history: email key, parsed dates, export order."""
    return distinct_records(raw).select(
        "seq",
        "customer_id",
        email_key("username").alias("email"),
        "company",
        F.col("customer_flag").alias("flag"),
        F.col("sales_channel").alias("channel"),
        *[parse_account_date(c).alias(c) for c in DATE_TEXT_COLUMNS],
    )


def date_rejects(raw: DataFrame) -> DataFrame:
    """Date texts that were written but do not parse, one row per cell."""
    cells = raw.select(
        "seq", "customer_id",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("date_column"), F.col(c).alias("raw"))
            for c in DATE_TEXT_COLUMNS])).alias("cell"))
    return (cells
            .where(~is_unset_date_text("cell.raw")
                   & parse_account_date(F.col("cell.raw")).isNull())
            .select("seq", F.col("cell.date_column").alias("date_column"),
                    "customer_id", F.col("cell.raw").alias("raw")))


def latest_per_customer(accounts: DataFrame) -> DataFrame:
    """Latest subscription row per customer id.

    Ranking key: a missing subscription date ranks above every date, then the
    later date, then the greater ``seq``.  ``max_by`` over a struct key is a
    partially aggregated hash aggregate, so a reseller holding a large share
    of all rows does not land in one task.
    """
    cols = [c for c in accounts.columns if c != "customer_id"]
    rank_key = F.struct(F.col("subscription_date").isNull(),
                        F.col("subscription_date"), F.col("seq"))
    return (accounts.groupBy("customer_id")
            .agg(F.max_by(F.struct(*cols), rank_key).alias("r"))
            .select("customer_id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def latest_candidates(raw: DataFrame) -> DataFrame:
    """Distinct raw records that may still turn out to be their customer's latest.

    Those are all that share the customer's top subscription date: another copy of a
    record can still lower its ``seq``, which decides between them.
    """
    day = F.coalesce(parse_account_date("subscription_date"), F.lit(dt.date.max))
    records = distinct_records(raw).withColumn("_day", day)
    top = records.groupBy(F.col("customer_id").alias("_customer")).agg(F.max("_day").alias("_top"))
    return (records.join(top, F.col("customer_id").eqNullSafe(F.col("_customer")) & (F.col("_day") == F.col("_top")))
            .select(*raw.columns))


def business_only(accounts: DataFrame) -> DataFrame:
    """Accounts of businesses: company not exactly 'none' and flag not exactly
    'Employee'; null company or flag is kept (null-safe comparisons)."""
    return accounts.where(~F.col("company").eqNullSafe("none")
                          & ~F.col("flag").eqNullSafe("Employee"))


def timeline_order() -> list[Column]:
    """Account report order: subscription date ascending, missing last, then seq."""
    return [F.col("subscription_date").asc_nulls_last(), F.col("seq").asc()]

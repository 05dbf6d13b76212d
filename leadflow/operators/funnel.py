"""Funnel classification of leads against their latest back-office accounts.

Per account row three predicates are evaluated against the run date; the
rows are then reduced to one row of flags per email (partial aggregation
before the shuffle), and a single join attaches the flags to the leads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from leadflow.functions.dates import as_date

LEADS = "Leads"
ACTIVE = "Active_Trials"
EXPIRED = "Trials_Expired"
SUBSCRIBED = "Subscriptions"
UNCLASSIFIED = "Unclassified"
# Reported statuses, in funnel order.
STATUSES = [LEADS, ACTIVE, EXPIRED, SUBSCRIBED]
CONVERTED = [ACTIVE, EXPIRED, SUBSCRIBED]

TRIAL_FLAG = "Free Trial"
BUSINESS_FLAG = "Business"


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def is_trial() -> Column:
    return _true(F.col("flag") == TRIAL_FLAG)


def is_active_trial(as_of) -> Column:
    """Free trial whose expiry is on or after the run date; no expiry is neither."""
    return is_trial() & _true(F.col("expiration_date") >= as_date(as_of))


def is_expired_trial(as_of) -> Column:
    return is_trial() & _true(F.col("expiration_date") < as_date(as_of))


def is_subscriber(as_of) -> Column:
    """Business account with exactly one of expiry and renewal set, and that
    date on or after the run date."""
    exp, ren = F.col("expiration_date"), F.col("renewal_date")
    one_set = exp.isNull() != ren.isNull()
    return (_true(F.col("flag") == BUSINESS_FLAG) & one_set
            & _true(F.coalesce(exp, ren) >= as_date(as_of)))


PREDICATES = {
    "active_trial": is_active_trial,
    "expired_trial": is_expired_trial,
    "subscriber": is_subscriber,
}


def account_flags(accounts: DataFrame, as_of) -> DataFrame:
    """One row per email with the predicate flags of its accounts."""
    return (accounts.where(F.col("email").isNotNull())
            .groupBy("email").agg(
                F.bool_or(is_trial()).alias("has_trial"),
                F.bool_or(is_active_trial(as_of)).alias("has_active"),
                F.bool_or(is_expired_trial(as_of)).alias("has_expired"),
                F.bool_or(is_subscriber(as_of)).alias("has_subscription")))


def status_expr() -> Column:
    """Resolved status: Subscriptions > Trials_Expired > Active_Trials > Leads;
    a lead whose only trials have no expiry is Unclassified."""
    return (F.when(_true(F.col("has_subscription")), F.lit(SUBSCRIBED))
            .when(_true(F.col("has_expired")), F.lit(EXPIRED))
            .when(_true(F.col("has_active")), F.lit(ACTIVE))
            .when(~_true(F.col("has_trial")), F.lit(LEADS))
            .otherwise(F.lit(UNCLASSIFIED)))


def classify(leads: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Every lead with one status as of ``as_of``; lead columns are kept."""
    return with_status(leads, account_flags(accounts, as_of))


def with_status(leads: DataFrame, flags: DataFrame) -> DataFrame:
    """``classify`` by the per-email rows of ``account_flags``."""
    return (leads.join(flags, "email", "left")
            .withColumn("status", status_expr())
            .drop("has_trial", "has_active", "has_expired", "has_subscription"))


def raw_labels(leads: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Every label a lead earns before resolution, one row per (lead, label)."""
    flags = account_flags(accounts, as_of)
    labels = F.array_compact(F.array(
        F.when(~_true(F.col("has_trial")), F.lit(LEADS)),
        F.when(_true(F.col("has_active")), F.lit(ACTIVE)),
        F.when(_true(F.col("has_expired")), F.lit(EXPIRED)),
        F.when(_true(F.col("has_subscription")), F.lit(SUBSCRIBED))))
    return (leads.join(flags, "email", "left")
            .select("email", F.explode(labels).alias("label"), "agency"))


def with_account(leads: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """(lead, latest account, predicate) for every predicate an account meets."""
    preds = F.array_compact(F.array(*[
        F.when(fn(as_of), F.lit(name)) for name, fn in PREDICATES.items()]))
    matching = (accounts.where(F.col("email").isNotNull())
                .select("email", "customer_id", "channel", F.explode(preds).alias("predicate")))
    return (leads.select("email").join(matching, "email", "inner")
            .select("email", "customer_id", "predicate", "channel"))


def without_trial(leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Leads with no free-trial account among their accounts."""
    trials = accounts.where(is_trial()).select("email")
    return leads.join(trials, "email", "left_anti")


def channel_mismatches(leads: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Subscriber accounts whose purchase channel differs from the lead's arm.

    An empty channel counts as differing; a null channel is not reported.
    """
    subs = accounts.where(is_subscriber(as_of) & F.col("channel").isNotNull())
    return (leads.select("email", "arm").join(subs, "email", "inner")
            .where(~F.col("arm").eqNullSafe(F.col("channel")))
            .select("email", "customer_id", "arm", "channel"))

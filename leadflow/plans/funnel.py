"""Funnel jobs: statuses of leads and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadflow.operators import funnel as ops
from leadflow.operators import reports
from leadflow.plans import inputs
from leadflow.plans.inputs import DEFAULT_AS_OF

CLASSIFIED_COLUMNS = ["email", "form", "agency", "arm", "role", "sector", "company_size", "status"]


def classify_leads(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every consolidated lead with one funnel status as of ``as_of``."""
    return inputs.classified(spark, data_dir, as_of).select(*CLASSIFIED_COLUMNS)


def unclassified_leads(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Leads whose only trial accounts have no expiry date."""
    return (inputs.classified(spark, data_dir, as_of)
            .where(F.col("status") == ops.UNCLASSIFIED).select("email", "agency", "form"))


def raw_status_labels(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every label each lead earns before resolution."""
    return ops.raw_labels(inputs.consolidated_leads(spark, data_dir),
                          inputs.latest_accounts(spark, data_dir), as_of)


def leads_with_account(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lead/account pairs per account predicate met."""
    return ops.with_account(inputs.consolidated_leads(spark, data_dir),
                            inputs.latest_accounts(spark, data_dir), as_of)


def leads_without_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads with no free-trial account among their latest accounts."""
    return (ops.without_trial(inputs.consolidated_leads(spark, data_dir),
                              inputs.latest_accounts(spark, data_dir))
            .select("email", "agency", "form"))


def channel_mismatches(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Subscribers whose purchase channel differs from their arm."""
    return ops.channel_mismatches(inputs.consolidated_leads(spark, data_dir),
                                  inputs.latest_accounts(spark, data_dir), as_of)


_D = DEFAULT_AS_OF

CLASSIFY_LEADS_SQL = inputs.funnel_sql(
    "SELECT email, form, agency, arm, role, sector, company_size, status FROM classified")

UNCLASSIFIED_LEADS_SQL = inputs.funnel_sql(
    "SELECT email, agency, form FROM classified WHERE status = 'Unclassified'")

RAW_STATUS_LABELS_SQL = inputs.funnel_sql("""
SELECT email, 'Leads' AS label, agency FROM classified WHERE NOT coalesce(has_trial, false)
UNION ALL SELECT email, 'Active_Trials', agency FROM classified WHERE coalesce(has_active, false)
UNION ALL SELECT email, 'Trials_Expired', agency FROM classified WHERE coalesce(has_expired, false)
UNION ALL SELECT email, 'Subscriptions', agency FROM classified WHERE coalesce(has_subscription, false)
""")

LEADS_WITH_ACCOUNT_SQL = inputs.funnel_sql(f"""
SELECT l.email, a.customer_id, p.predicate, a.channel
FROM consolidated_leads l JOIN latest_accounts a USING (email)
JOIN (VALUES ('active_trial'), ('expired_trial'), ('subscriber')) p(predicate) ON
  (p.predicate = 'active_trial' AND a.flag = 'Free Trial' AND a.expiration_date >= DATE '{_D}')
  OR (p.predicate = 'expired_trial' AND a.flag = 'Free Trial' AND a.expiration_date < DATE '{_D}')
  OR (p.predicate = 'subscriber' AND a.flag = 'Business'
      AND ((a.expiration_date IS NULL) <> (a.renewal_date IS NULL))
      AND coalesce(a.expiration_date, a.renewal_date) >= DATE '{_D}')
""")

LEADS_WITHOUT_TRIAL_SQL = inputs.funnel_sql(
    "SELECT email, agency, form FROM consolidated_leads WHERE email NOT IN "
    "(SELECT email FROM latest_accounts WHERE flag = 'Free Trial' AND email IS NOT NULL)")

CHANNEL_MISMATCHES_SQL = inputs.funnel_sql(f"""
SELECT l.email, a.customer_id, l.arm, a.channel
FROM consolidated_leads l JOIN latest_accounts a USING (email)
WHERE a.flag = 'Business' AND ((a.expiration_date IS NULL) <> (a.renewal_date IS NULL))
  AND coalesce(a.expiration_date, a.renewal_date) >= DATE '{_D}'
  AND a.channel IS NOT NULL AND a.channel IS DISTINCT FROM l.arm
""")


def status_by_agency(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Status by agency crosstab of leads that have a form."""
    return reports.status_by_agency(inputs.reported(spark, data_dir, as_of))


def funnel_totals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lead counts per (status, agency) with all margins."""
    return reports.funnel_totals(inputs.reported(spark, data_dir, as_of))


def redemption_rate(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Percent of leads that reached a trial or subscription, per agency and overall."""
    return reports.redemption_rate(inputs.reported(spark, data_dir, as_of))


def form_conversion(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Conversion per acquisition form and agency."""
    return reports.form_conversion(inputs.reported(spark, data_dir, as_of))


_REPORTED = "FROM classified WHERE status <> 'Unclassified'"

STATUS_BY_AGENCY_SQL = inputs.funnel_sql(f"""
SELECT status,
  nullif(count(*) FILTER (WHERE agency = 'agency_a' AND form IS NOT NULL), 0) AS agency_a,
  nullif(count(*) FILTER (WHERE agency = 'agency_b' AND form IS NOT NULL), 0) AS agency_b
{_REPORTED} GROUP BY status""")

FUNNEL_TOTALS_SQL = inputs.funnel_sql(
    f"SELECT status, agency, count(*) AS leads {_REPORTED} GROUP BY CUBE (status, agency)")

REDEMPTION_RATE_SQL = inputs.funnel_sql(f"""
SELECT agency, count(*) AS leads,
  count(*) FILTER (WHERE status IN ('Active_Trials', 'Trials_Expired', 'Subscriptions')) AS converted,
  round_even(100.0 * count(*) FILTER (WHERE status IN ('Active_Trials', 'Trials_Expired', 'Subscriptions'))
             / nullif(count(*), 0), 2) AS rate
{_REPORTED} GROUP BY ROLLUP (agency)""")

FORM_CONVERSION_SQL = inputs.funnel_sql(f"""
SELECT agency, form, count(*) AS leads,
  count(*) FILTER (WHERE status IN ('Active_Trials', 'Trials_Expired')) AS trials,
  count(*) FILTER (WHERE status = 'Subscriptions') AS subscribed,
  round_even(100.0 * count(*) FILTER (WHERE status <> 'Leads') / count(*), 2) AS rate
{_REPORTED} GROUP BY agency, form""")

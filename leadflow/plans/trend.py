"""Funnel over time: monthly replay, transitions, arrivals and source checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from leadflow.functions.keys import email_key
from leadflow.functions.numeric import percent
from leadflow.operators import crma, crmb, history
from leadflow.plans import inputs
from leadflow.plans.inputs import DEFAULT_RUN_DATE
from leadflow.sources.tables import read_source

TREND_FIRST = "2024-02-01"
TREND_LAST = "2025-07-01"


def month_starts(first: str, last: str) -> list[str]:
    d, end, out = dt.date.fromisoformat(first), dt.date.fromisoformat(last), []
    while d <= end:
        out.append(d.isoformat())
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


def _states(spark, data_dir, days):
    seen = history.first_seen(read_source(spark, data_dir, "crma_contacts"),
                              read_source(spark, data_dir, "crmb_contacts"))
    extremes = history.account_extremes(inputs.latest_accounts(spark, data_dir))
    return history.states(seen, extremes, days)


def funnel_trend(spark: SparkSession, data_dir: str, first: str = TREND_FIRST,
                 last: str = TREND_LAST) -> DataFrame:
    """Status counts per agency on the first day of every month."""
    return (_states(spark, data_dir, month_starts(first, last))
            .groupBy("run_date", "agency", "status").agg(F.count("*").alias("leads")))


def status_transitions(spark: SparkSession, data_dir: str, d1: str = "2025-06-01",
                       d2: str = "2025-07-01") -> DataFrame:
    """How leads present on ``d2`` moved from their status on ``d1`` ('New' if absent)."""
    s = _states(spark, data_dir, [d1, d2])
    before = (s.where(F.col("run_date") == F.to_date(F.lit(d1)))
              .select("email", F.col("status").alias("from_status")))
    after = s.where(F.col("run_date") == F.to_date(F.lit(d2)))
    return (after.join(before, "email", "left")
            .select("agency", F.coalesce("from_status", F.lit("New")).alias("from_status"),
                    F.col("status").alias("to_status"))
            .groupBy("agency", "from_status", "to_status").agg(F.count("*").alias("leads")))


def arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """(agency, email key, fetched_at) of every usable lead row of both CRMs."""
    a = crma.lead_rows(read_source(spark, data_dir, "crma_contacts")).select(
        F.lit(crma.AGENCY).alias("agency"), F.col("email_key").alias("email"), "fetched_at")
    b = crmb.lead_rows(read_source(spark, data_dir, "crmb_contacts")).select(
        F.lit(crmb.AGENCY).alias("agency"), F.col("email_key").alias("email"), "fetched_at")
    return a.unionByName(b)


def lead_cohorts(spark: SparkSession, data_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """Leads of each arrival month that have subscribed after 0, 1, 2 and more months.

    A lead arrives when its agency's CRM first delivers it, and converts with its first
    business subscription from that day on.  Every age up to ``as_of`` has a row, also
    without a new conversion, so ``converted`` never falls with age.
    """
    today = F.to_date(F.lit(str(as_of)))

    def month(day: F.Column) -> F.Column:
        return 12 * F.year(day) + F.month(day)

    first = arrivals(spark, data_dir).groupBy("agency", "email").agg(F.to_date(F.min("fetched_at")).alias("arrived"))
    leads = (inputs.consolidated_leads(spark, data_dir).select("agency", "email").join(first, ["agency", "email"])
             .where(F.col("arrived") <= today))
    bought = (inputs.account_history(spark, data_dir).where((F.col("flag") == "Business") & (F.col("subscription_date") <= today))
              .select("email", "subscription_date").distinct())
    later = F.when(F.col("subscription_date") >= F.col("arrived"), F.col("subscription_date"))
    converted = (leads.join(bought, "email", "left").groupBy("agency", "email", "arrived").agg(F.min(later).alias("converted"))
                 .withColumn("age", (month(F.col("converted")) - month(F.col("arrived"))).cast("int")))
    counts = converted.groupBy("agency", month(F.col("arrived")).alias("month"), "age").agg(
        F.count("*").alias("n"), F.min(F.date_format("arrived", "yyyy-MM")).alias("cohort"))
    # From here on there is one row for each cohort and age.
    cohorts = counts.groupBy("agency", "cohort", "month").agg(F.sum("n").alias("leads"))
    grid = cohorts.withColumn("age", F.explode(F.sequence(F.lit(0), (month(today) - F.col("month")).cast("int"))))
    so_far = Window.partitionBy("agency", "cohort").orderBy("age")
    total = F.coalesce(F.sum("n").over(so_far), F.lit(0))
    return (grid.join(counts.select("agency", "cohort", "age", "n"), ["agency", "cohort", "age"], "left")
            .withColumn("converted", total)
            .select("agency", "cohort", "age", "leads", "converted", percent(F.col("converted"), F.col("leads")).alias("rate")))


def distinct_leads_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lead emails per agency and arrival month.

    Repeated reads of an email are dropped before the shuffle, so one exact pass
    costs no more than the contacts' emails and needs no sketch.
    """
    return (arrivals(spark, data_dir).select("agency", F.date_format("fetched_at", "yyyy-MM").alias("month"), "email")
            .distinct().groupBy("agency", "month").agg(F.count("*").alias("leads")))


# Sources the daily run expects: CRM A lists, CRM B lists and the accounts export.
EXPECTED_SOURCES = ([("crm_a", lid) for lid, _ in sorted(crma.LIST_FORMS)]
                    + [("crm_b", lid) for lid, _ in crmb.LIST_FORMS] + [("accounts", None)])


def missing_sources(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Expected sources that delivered no rows on ``run_date``."""
    day = F.to_date(F.lit(run_date))
    seen_a = (read_source(spark, data_dir, "crma_contacts")
              .where(F.to_date("fetched_at") == day)
              .select(F.lit("crm_a").alias("source"), "list_id").distinct())
    seen_b = (read_source(spark, data_dir, "crmb_contacts")
              .where(F.to_date("fetched_at") == day)
              .select(F.lit("crm_b").alias("source"), "list_id").distinct())
    seen_acc = (read_source(spark, data_dir, "accounts").limit(1)
                .select(F.lit("accounts").alias("source"), F.lit(None).cast("int").alias("list_id")))
    seen = seen_a.unionByName(seen_b).unionByName(seen_acc)
    expected = spark.createDataFrame(EXPECTED_SOURCES, "source string, list_id int")
    cond = (expected["source"] == seen["source"]) & expected["list_id"].eqNullSafe(seen["list_id"])
    return expected.join(F.broadcast(seen), cond, "left_anti")


def _trend_sql() -> str:
    parts = []
    for d in month_starts(TREND_FIRST, TREND_LAST):
        parts.append(
            f"SELECT DATE '{d}' AS run_date, agency, status FROM (WITH {inputs.ACCOUNTS_CTE_SQL},"
            f"{inputs.leads_cte_sql(d)},{inputs.classified_cte_sql(d)} SELECT * FROM classified)")
    return ("SELECT run_date, agency, status, count(*) AS leads FROM (\n"
            + "\nUNION ALL\n".join(parts) + ") GROUP BY run_date, agency, status")


FUNNEL_TREND_SQL = _trend_sql()


def _transition_sql(d1: str, d2: str) -> str:
    def snap(d):
        return (f"(WITH {inputs.ACCOUNTS_CTE_SQL},{inputs.leads_cte_sql(d)},"
                f"{inputs.classified_cte_sql(d)} SELECT email, agency, status FROM classified)")
    return (f"SELECT b.agency, coalesce(a.status, 'New') AS from_status, b.status AS to_status, "
            f"count(*) AS leads FROM {snap(d2)} b LEFT JOIN {snap(d1)} a USING (email) "
            f"GROUP BY 1, 2, 3")


STATUS_TRANSITIONS_SQL = _transition_sql("2025-06-01", "2025-07-01")

DISTINCT_LEADS_APPROX_SQL = """
WITH rows AS (
  SELECT 'agency_a' AS agency, lower(trim(email)) AS email, fetched_at FROM crma_contacts
  WHERE list_id IN (1, 2, 3, 4) AND trim(email) <> ''
    AND regexp_extract(lower(trim(email)), '[^@]*$') <> 'team.example'
  UNION ALL
  SELECT 'agency_b', lower(trim(email)), fetched_at FROM crmb_contacts
  WHERE email IS NOT NULL AND trim(email) <> ''
    AND regexp_extract(lower(trim(email)), '[^@]*$') NOT IN ('team.example', 'qa-tester.example'))
SELECT agency, strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(DISTINCT email) AS leads
FROM rows GROUP BY 1, 2"""

MISSING_SOURCES_SQL = f"""
WITH expected(source, list_id) AS (VALUES ('crm_a', 1), ('crm_a', 2), ('crm_a', 3), ('crm_a', 4),
  ('crm_b', 21), ('crm_b', 22), ('accounts', NULL)),
seen AS (
  SELECT DISTINCT 'crm_a' AS source, list_id FROM crma_contacts
  WHERE CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) = DATE '{DEFAULT_RUN_DATE}'
  UNION ALL SELECT DISTINCT 'crm_b', list_id FROM crmb_contacts
  WHERE CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) = DATE '{DEFAULT_RUN_DATE}'
  UNION ALL SELECT 'accounts', NULL FROM (SELECT 1 FROM accounts LIMIT 1))
SELECT e.source, e.list_id::INTEGER AS list_id FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.source = e.source AND s.list_id IS NOT DISTINCT FROM e.list_id)"""

LEAD_COHORTS_SQL = f"""
WITH {inputs.ACCOUNTS_CTE_SQL},{inputs.leads_cte_sql()},
arrivals AS (
  SELECT 'agency_a' AS agency, lower(trim(email)) AS email, min(fetched_at)::DATE AS arrived FROM crma_contacts
  WHERE list_id IN (1, 2, 3, 4) GROUP BY ALL
  UNION ALL SELECT 'agency_b', lower(trim(email)), min(fetched_at)::DATE FROM crmb_contacts GROUP BY ALL),
leads AS (
  SELECT agency, email, arrived, (SELECT min(subscription_date) FROM account_history h WHERE h.email = l.email
    AND flag = 'Business' AND subscription_date BETWEEN arrived AND DATE '{inputs.DEFAULT_AS_OF}') AS converted
  FROM consolidated_leads l JOIN arrivals USING (agency, email) WHERE arrived <= DATE '{inputs.DEFAULT_AS_OF}'),
ages AS (SELECT unnest(range(0, 60))::INT AS age)
SELECT agency, strftime(arrived, '%Y-%m') AS cohort, age, count(*) AS leads,
  count(*) FILTER (WHERE datediff('month', arrived, converted) <= age) AS converted,
  round_even(100.0 * count(*) FILTER (WHERE datediff('month', arrived, converted) <= age) / count(*), 2) AS rate
FROM leads JOIN ages ON age <= datediff('month', arrived, DATE '{inputs.DEFAULT_AS_OF}')
GROUP BY ALL"""

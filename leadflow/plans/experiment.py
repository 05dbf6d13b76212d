"""Trial jobs: arm assignment, enrolment, and the experiment's reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadflow import schemas
from leadflow.functions.arms import ARMS, DEFAULT_ARM, DEFAULT_SEED
from leadflow.operators import experiment as ops
from leadflow.operators import funnel, reports
from leadflow.operators.leads import ALLOWED_ANSWERS, SECTOR_FREE_TEXT_PREFIX, answer_ok, split_groups
from leadflow.plans import inputs, jobs
from leadflow.plans.inputs import DEFAULT_AS_OF
from leadflow.plans.publish import publish, read_table
from leadflow.session import output_dir
from leadflow.sources import files
from leadflow.sources.tables import read_source_or_empty


def _prior(spark, data_dir):
    """The stored trial archive; empty on the first run."""
    return read_source_or_empty(spark, data_dir, "prior_arms")


def assigned_leads(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                   leads: DataFrame | None = None) -> DataFrame:
    """Consolidated leads with their stable arm (stored first, else drawn)."""
    leads = leads if leads is not None else inputs.consolidated_leads(spark, data_dir)
    stored = ops.stored_arms(_prior(spark, data_dir))
    return ops.assign(leads.drop("arm"), stored, seed)


def assign_arms(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One stable arm per consolidated lead, with where it came from."""
    return assigned_leads(spark, data_dir, seed).select("email", "agency", "arm", "source")


def promo_eligible_leads(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Leads whose arm allows a promotion (never Control)."""
    return ops.promo_eligible(assign_arms(spark, data_dir, seed)).select("email", "agency", "arm")


def merge_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set union of the stored archive and today's leads as (email, agency)."""
    return (ops.archive_pairs(_prior(spark, data_dir), inputs.consolidated_leads(spark, data_dir),
                              exclude_domains=())
            .select("email", "agency", "first_seen"))


def withdrawn_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived leads absent from both CRMs; they stay in the trial."""
    return ops.withdrawn(_prior(spark, data_dir), inputs.consolidated_leads(spark, data_dir))


def enrolment(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The grown archive with arms: one row per (email, agency) ever enrolled."""
    pairs = ops.archive_pairs(_prior(spark, data_dir), inputs.consolidated_leads(spark, data_dir))
    stored = ops.stored_arms(_prior(spark, data_dir))
    return ops.assign(pairs, stored, seed).select("email", "agency", "arm", "in_sources")


def trial_enrolment(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                    run_date: str = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Grow the archive with today's leads, assign arms and export the arm table.

    Writes, each under ``run_date`` (a rerun replaces that date only): the
    archive snapshot, one segment export per arm, the arm shares and the
    withdrawn leads.  Returns the archive snapshot as written.
    """
    root = output_dir(spark, "trial_enrolment", data_dir, out_dir)
    archive = enrolment(spark, data_dir, seed)
    files.write_snapshot(archive, f"{root}/archive", run_date)
    written = files.read_partition(
        spark, f"{root}/archive",
        schemas.T.StructType(archive.schema.fields + [schemas.T.StructField("run_date", schemas.T.DateType())]),
        run_date=run_date)
    files.write_snapshot(written.withColumn("segment", F.col("arm")), f"{root}/segments", run_date, by=("segment",))
    files.write_snapshot(reports.arm_shares(written.drop("run_date")), f"{root}/arm_shares", run_date)
    files.write_snapshot(withdrawn_leads(spark, data_dir), f"{root}/withdrawn", run_date)
    return written.select("email", "agency", "arm", "in_sources")


def arm_shares(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Percent of enrolled leads in each arm."""
    return reports.arm_shares(enrolment(spark, data_dir, seed))


def _arm_status(spark, data_dir, as_of, business_only=False, seed=DEFAULT_SEED) -> DataFrame:
    classified = funnel.classify(assigned_leads(spark, data_dir, seed),
                                 inputs.latest_accounts(spark, data_dir, business_only), as_of)
    return classified.where(F.col("status") != funnel.UNCLASSIFIED)


def status_by_arm(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Funnel status counts per experiment arm."""
    return reports.status_by_arm(_arm_status(spark, data_dir, as_of))


def trial_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                 out_dir: str | None = None) -> DataFrame:
    """Arm by status counting only business accounts: the experiment's report.

    Also writes, under ``as_of``: the uniqueness check of the assigned leads
    (emails claimed by both agencies), the channel mismatch warnings of the
    trial leads, and the CRM status and channel updates built from their
    assigned arms.  The assigned and the classified leads are each written
    once and read back, so every output reuses one computation and a lost
    executor recomputes from files.
    """
    root = output_dir(spark, "trial_report", data_dir, out_dir)
    leads, conflicts = split_groups(jobs.written(
        spark, inputs.consolidation_groups(spark, data_dir), f"{root}/lead_groups", as_of))
    files.write_snapshot(assigned_leads(spark, data_dir, leads=leads).drop("source"),
                         f"{root}/assigned", as_of)
    assigned = read_table(spark, f"{root}/assigned", as_of)
    business = jobs.written(spark, inputs.latest_accounts(spark, data_dir, True),
                            f"{root}/business_accounts", as_of)
    files.write_snapshot(funnel.classify(assigned, business, as_of), f"{root}/classified", as_of)
    classified = (read_table(spark, f"{root}/classified", as_of)
                  .where(F.col("status") != funnel.UNCLASSIFIED))
    mismatches = funnel.channel_mismatches(assigned, business, as_of)
    report = publish(spark, "trial_report", data_dir, reports.status_by_arm(classified),
                     {"checks/conflicting_emails": conflicts, "checks/channel_mismatches": mismatches},
                     run_date=as_of, out_dir=root)
    jobs.write_crm_updates(spark, data_dir, classified, root, as_of, assigned)
    return report


def arm_uplift(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Subscription rate per arm against the control arm, with a 95 % interval."""
    return reports.arm_uplift(_arm_status(spark, data_dir, as_of))


def arm_balance(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Whether the arms are alike in their questionnaire answers, one statistic per question.

    Missing and unknown answers do not count, and all free-text sectors are one answer.
    """
    leads = assigned_leads(spark, data_dir, seed).where(F.col("arm").isin(*ARMS))
    free = F.col("sector").startswith(SECTOR_FREE_TEXT_PREFIX)
    texts = {q: F.col(q) for q in ALLOWED_ANSWERS} | {"sector": F.when(free, F.lit(SECTOR_FREE_TEXT_PREFIX)).otherwise(F.col("sector"))}
    return reports.arm_balance(leads, {q: F.when(answer_ok(q), text) for q, text in texts.items()})


COMPLETE_SHEET, MISSING_SHEET = "Leads_w_complete_data", "Leads_w_missing_data"


def campaign_lists(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The trial's contact lists for sales and marketing, with each lead's funnel status.

    Marketing gets every enrolled lead, sales those of its own arm.  A lead without a
    status today stays on the list.  Both lists have a second sheet with the leads that
    left their form incomplete.  Each list is written under ``as_of``, ordered by email.
    So is the account history, as both sheets take their statuses from it.
    """
    root = output_dir(spark, "campaign_lists", data_dir, out_dir)
    history = jobs.written(spark, inputs.account_history(spark, data_dir).drop("channel"), f"{root}/account_history", as_of)
    status = inputs.reported(spark, data_dir, as_of, business_only=True, history=history).select("email", "status")
    enrolled = enrolment(spark, data_dir).join(status, "email", "left").select(
        F.lit(COMPLETE_SHEET).alias("sheet"), "email", "agency", "arm", "status")
    incomplete = (funnel.classify(jobs.incomplete_leads(spark, data_dir),
                                  inputs.latest_accounts(spark, data_dir, history=history.drop("company")), as_of)
                  .where(F.col("status") != funnel.UNCLASSIFIED)
                  .select(F.lit(MISSING_SHEET).alias("sheet"), "email", "agency", F.lit(DEFAULT_ARM).alias("arm"), "status"))
    lists = F.when(F.col("arm") == DEFAULT_ARM, F.array(F.lit("marketing"), F.lit("sales"))).otherwise(F.array(F.lit("marketing")))
    rows = enrolled.unionByName(incomplete).select(F.explode(lists).alias("list"), "sheet", "email", "agency", "arm", "status")
    path = f"{root}/lists"
    files.write_snapshot(rows.orderBy("list", "email", "sheet", "agency"), path, as_of, by=("list",))
    return read_table(spark, path, as_of).select(*rows.columns)


_DRAW = ("CASE WHEN u < 0.4 THEN 'Business_Sales' WHEN u < 0.8 THEN 'Online' ELSE 'Control' END")
_STORED_CTE = """
stored AS (
  SELECT email, agency, arm AS stored_arm FROM (
    SELECT lower(trim(email)) AS email, agency, arm, row_number() OVER (
      PARTITION BY lower(trim(email)), agency ORDER BY assigned_at DESC, arm DESC) AS rn
    FROM prior_arms) WHERE rn = 1)"""


def _assigned_cte(pairs: str) -> str:
    return f"""{_STORED_CTE},
drawn AS (
  SELECT p.*, s.stored_arm,
    ('0x' || substr(md5('{DEFAULT_SEED}|' || p.agency || '|' || p.email), 1, 8))::BIGINT / 4294967296.0 AS u
  FROM ({pairs}) p LEFT JOIN stored s USING (email, agency)),
assigned AS (
  SELECT * EXCLUDE (u, stored_arm), coalesce(stored_arm, {_DRAW}) AS arm,
    CASE WHEN stored_arm IS NULL THEN 'drawn' ELSE 'stored' END AS source
  FROM drawn)"""


_LEAD_PAIRS = "SELECT * EXCLUDE (arm) FROM consolidated_leads"
_ARCHIVE_PAIRS = """
  SELECT email, agency, bool_or(today) AS in_sources, bool_or(archived) AS archived FROM (
    SELECT lower(trim(email)) AS email, agency, false AS today, true AS archived FROM prior_arms
    UNION ALL SELECT email, agency, true, false FROM consolidated_leads)
  GROUP BY email, agency"""
_NOT_STAFF = "regexp_extract(email, '[^@]*$') NOT IN ('team.example', 'qa-tester.example')"

ASSIGN_ARMS_SQL = f"WITH {inputs.leads_cte_sql()},{_assigned_cte(_LEAD_PAIRS)}\n" \
                  "SELECT email, agency, arm, source FROM assigned"

PROMO_ELIGIBLE_LEADS_SQL = f"WITH {inputs.leads_cte_sql()},{_assigned_cte(_LEAD_PAIRS)}\n" \
    "SELECT email, agency, arm FROM assigned WHERE arm IN ('Business_Sales', 'Online')"

MERGE_ARCHIVE_SQL = f"WITH {inputs.leads_cte_sql()}\n" \
    f"SELECT email, agency, CASE WHEN archived THEN 'archive' ELSE 'today' END AS first_seen " \
    f"FROM ({_ARCHIVE_PAIRS})"

TRIAL_ENROLMENT_SQL = f"WITH {inputs.leads_cte_sql()},{_assigned_cte(_ARCHIVE_PAIRS)}\n" \
    f"SELECT email, agency, arm, in_sources FROM assigned WHERE {_NOT_STAFF}"

ARM_SHARES_SQL = f"WITH {inputs.leads_cte_sql()},{_assigned_cte(_ARCHIVE_PAIRS)}\n" \
    f"SELECT arm, count(*) AS leads, round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) AS share " \
    f"FROM assigned WHERE {_NOT_STAFF} GROUP BY arm"

WITHDRAWN_LEADS_SQL = f"WITH {inputs.leads_cte_sql()},{_STORED_CTE}\n" \
    f"SELECT email, agency, stored_arm AS arm FROM stored WHERE {_NOT_STAFF} " \
    f"AND email NOT IN (SELECT email FROM consolidated_leads)"


def _arm_status_sql(select: str, accounts_from: str = "latest_accounts") -> str:
    return (f"WITH {inputs.ACCOUNTS_CTE_SQL},{inputs.leads_cte_sql()},{_assigned_cte(_LEAD_PAIRS)},"
            f"{inputs.classified_cte_sql(DEFAULT_AS_OF, accounts_from)}".replace(
                "FROM consolidated_leads l LEFT JOIN account_flags",
                "FROM assigned l LEFT JOIN account_flags")
            + f"\n{select}")


_BY_ARM = """
SELECT arm,
  nullif(count(*) FILTER (WHERE status = 'Leads'), 0) AS leads,
  nullif(count(*) FILTER (WHERE status = 'Active_Trials'), 0) AS active_trials,
  nullif(count(*) FILTER (WHERE status = 'Trials_Expired'), 0) AS trials_expired,
  nullif(count(*) FILTER (WHERE status = 'Subscriptions'), 0) AS subscriptions
FROM classified WHERE status <> 'Unclassified' GROUP BY arm"""

STATUS_BY_ARM_SQL = _arm_status_sql(_BY_ARM)

_BUSINESS_LATEST = (
    "business_latest AS (\n  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id "
    "ORDER BY subscription_date IS NULL DESC, subscription_date DESC, seq DESC) AS rn FROM account_history "
    "WHERE company IS DISTINCT FROM 'none' AND flag IS DISTINCT FROM 'Employee') WHERE rn = 1)")

TRIAL_REPORT_SQL = _arm_status_sql(_BY_ARM, "business_latest").replace(
    "latest_accounts AS (", f"{_BUSINESS_LATEST},\nlatest_accounts AS (", 1)

_INCOMPLETE_CTE = inputs.classified_cte_sql().replace("account_flags", "all_flags").replace(
    "classified AS (", "incomplete AS (").replace("FROM consolidated_leads l", "FROM (SELECT * FROM lead_union WHERE form = 'missing') l")

CAMPAIGN_LISTS_SQL = f"""
WITH {inputs.ACCOUNTS_CTE_SQL},{_BUSINESS_LATEST},{inputs.leads_cte_sql()},{_assigned_cte(_ARCHIVE_PAIRS)},
{inputs.classified_cte_sql(DEFAULT_AS_OF, "business_latest")},{_INCOMPLETE_CTE},
sheets AS (
  SELECT 'Leads_w_complete_data' AS sheet, a.email, a.agency, a.arm, c.status
  FROM (SELECT * FROM assigned WHERE {_NOT_STAFF}) a
  LEFT JOIN (SELECT email, status FROM classified WHERE status <> 'Unclassified') c USING (email)
  UNION ALL SELECT 'Leads_w_missing_data', email, agency, 'Business_Sales', status FROM incomplete WHERE status <> 'Unclassified')
SELECT 'marketing' AS list, * FROM sheets UNION ALL SELECT 'sales', * FROM sheets WHERE arm = 'Business_Sales'"""

_QUESTIONS_SQL = " UNION ALL ".join(
    f"SELECT '{q}' AS question, arm, " + (f"CASE WHEN {q} LIKE 'Other: %' THEN 'Other: ' ELSE {q} END" if q == "sector" else q)
    + f" AS answer FROM answered WHERE {q} IN ({', '.join(repr(a) for a in allowed)})" + (f" OR {q} LIKE 'Other: %'" if q == "sector" else "")
    for q, allowed in ALLOWED_ANSWERS.items())

ARM_BALANCE_SQL = f"""
WITH {inputs.leads_cte_sql()},{_assigned_cte(_LEAD_PAIRS)},
answered AS (SELECT * FROM assigned WHERE arm IN ('Business_Sales', 'Online', 'Control')),
answers AS ({_QUESTIONS_SQL}),
cells AS (
  SELECT r.question, r.n * c.n / t.n AS expected,
    (SELECT count(*) FROM answers a WHERE a.question = r.question AND a.arm = r.arm AND a.answer = c.answer) AS observed
  FROM (SELECT question, arm, count(*) AS n FROM answers GROUP BY ALL) r
  JOIN (SELECT question, answer, count(*) AS n FROM answers GROUP BY ALL) c USING (question)
  JOIN (SELECT question, count(*) AS n FROM answers GROUP BY ALL) t USING (question)),
sizes AS (SELECT question, count(*) AS leads, ((count(DISTINCT arm) - 1) * (count(DISTINCT answer) - 1))::INT AS df FROM answers GROUP BY question)
SELECT q.question, coalesce(any_value(leads), 0) AS leads,
  CASE WHEN any_value(df) > 0 THEN sum((observed - expected) ** 2 / expected) ELSE 0.0 END AS chi_square, coalesce(any_value(df), 0) AS df
FROM (SELECT unnest({list(ALLOWED_ANSWERS)}) AS question) q LEFT JOIN sizes USING (question) LEFT JOIN cells USING (question)
GROUP BY q.question"""

ARM_UPLIFT_SQL = _arm_status_sql("""
SELECT arm, n, k, p,
  CASE WHEN n > 0 AND n_c > 0 THEN CASE WHEN arm = 'Control' THEN 0.0 ELSE p - p_c END END AS diff,
  CASE WHEN n > 0 AND n_c > 0 AND arm <> 'Control' THEN se END AS se,
  CASE WHEN n > 0 AND n_c > 0 AND arm <> 'Control' THEN p - p_c - 1.959964 * se END AS lower,
  CASE WHEN n > 0 AND n_c > 0 AND arm <> 'Control' THEN p - p_c + 1.959964 * se END AS upper
FROM (
  SELECT *, sqrt(p * (1 - p) / n + p_c * (1 - p_c) / n_c) AS se FROM (
    SELECT *, max(CASE WHEN arm = 'Control' THEN n END) OVER () AS n_c,
              max(CASE WHEN arm = 'Control' THEN p END) OVER () AS p_c
    FROM (SELECT arm, count(*) AS n, count(*) FILTER (WHERE status = 'Subscriptions') AS k,
                 count(*) FILTER (WHERE status = 'Subscriptions') / count(*) AS p
          FROM classified WHERE status <> 'Unclassified' GROUP BY arm)))""")

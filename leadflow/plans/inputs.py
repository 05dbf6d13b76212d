"""Shared inputs of the jobs: the conformed tables every report starts from.

Each builder reads the landed tables of ``data_dir`` and returns a lazy
DataFrame, so a job that combines several of them is still one plan for
Catalyst to prune and push filters through.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadflow.operators import accounts as acc
from leadflow.operators import crma, crmb, funnel
from leadflow.operators.leads import consolidate, lead_groups
from leadflow.sources.tables import read_source

DEFAULT_AS_OF = "2025-07-01"
DEFAULT_RUN_DATE = "2025-06-30"


def day_start(value) -> F.Column:
    """Midnight UTC at the start of a date, as a timestamp literal."""
    return F.to_timestamp(F.lit(str(value)))


def next_day(value) -> str:
    return (dt.date.fromisoformat(str(value)) + dt.timedelta(days=1)).isoformat()


def _contacts(spark, data_dir, name, fetched_before):
    df = read_source(spark, data_dir, name)
    if fetched_before is not None:
        df = df.where(F.col("fetched_at") < day_start(fetched_before))
    return df


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.conform_accounts(read_source(spark, data_dir, "accounts"))


def latest_accounts(spark: SparkSession, data_dir: str, business_only: bool = False,
                    history: DataFrame | None = None) -> DataFrame:
    """Latest account per customer; a run that needs several of these passes the ``history`` it has written."""
    history = history if history is not None else account_history(spark, data_dir)
    if business_only:
        history = acc.business_only(history)
    return acc.latest_per_customer(history)


def crma_leads(spark: SparkSession, data_dir: str, fetched_before=None) -> DataFrame:
    return crma.conform_leads(
        _contacts(spark, data_dir, "crma_contacts", fetched_before),
        read_source(spark, data_dir, "crma_field_values"),
        read_source(spark, data_dir, "crma_fields"))


def crmb_leads(spark: SparkSession, data_dir: str, fetched_before=None) -> DataFrame:
    return crmb.conform_leads(_contacts(spark, data_dir, "crmb_contacts", fetched_before))


def consolidated(spark: SparkSession, data_dir: str, fetched_before=None) -> tuple[DataFrame, DataFrame]:
    """(leads, conflicts) over both CRMs."""
    return consolidate(crma_leads(spark, data_dir, fetched_before),
                       crmb_leads(spark, data_dir, fetched_before))


def consolidation_groups(spark: SparkSession, data_dir: str, fetched_before=None) -> DataFrame:
    """Per email over both CRMs, the groups that ``split_groups`` turns into
    (leads, conflicts)."""
    return lead_groups(crma_leads(spark, data_dir, fetched_before),
                       crmb_leads(spark, data_dir, fetched_before))


def consolidated_leads(spark: SparkSession, data_dir: str, fetched_before=None) -> DataFrame:
    return consolidated(spark, data_dir, fetched_before)[0]


def classified(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
               fetched_before=None, business_only: bool = False, history: DataFrame | None = None) -> DataFrame:
    """Consolidated leads with their funnel status as of ``as_of``."""
    return funnel.classify(consolidated_leads(spark, data_dir, fetched_before),
                           latest_accounts(spark, data_dir, business_only, history), as_of)


def reported(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **kw) -> DataFrame:
    """Classified leads without the Unclassified gap: the population of every report."""
    return classified(spark, data_dir, as_of, **kw).where(
        F.col("status") != funnel.UNCLASSIFIED)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, source tables as views under their names)
# stating what the conformed inputs hold.  Tests compare the Spark jobs with
# queries built from these common table expressions.
# ---------------------------------------------------------------------------

def _date_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})([T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?(Z|[+-]\\d{{2}}:?\\d{{2}})?)?$') "
        f"THEN try_strptime(substr({col}, 1, 10), '%Y-%m-%d')::DATE "
        f"WHEN regexp_matches({col}, '^\\d{{8}}$') THEN try_strptime({col}, '%Y%m%d')::DATE "
        f"WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{2}}$') THEN try_strptime({col} || '-01', '%Y-%m-%d')::DATE END")


ACCOUNTS_CTE_SQL = f"""
account_history AS (
  SELECT min(seq) AS seq, customer_id, lower(trim(username)) AS email, company,
         customer_flag AS flag, sales_channel AS channel,
         {_date_sql('subscription_date')} AS subscription_date,
         {_date_sql('expiration_date')} AS expiration_date,
         {_date_sql('renewal_date')} AS renewal_date
  FROM accounts
  GROUP BY customer_id, username, nickname, company, customer_flag, sales_channel,
           subscription_date, expiration_date, renewal_date
),
latest_accounts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY subscription_date IS NULL DESC, subscription_date DESC, seq DESC) AS rn
    FROM account_history) WHERE rn = 1
)"""


def leads_cte_sql(fetched_before: str | None = None) -> str:
    """CTEs ``crma_leads``, ``crmb_leads``, ``lead_union`` and ``consolidated_leads``."""
    cut = f" AND fetched_at < TIMESTAMPTZ '{fetched_before} 00:00:00+00'" if fetched_before else ""
    return f"""
crma_rows AS (
  SELECT *, lower(trim(email)) AS ek FROM crma_contacts
  WHERE list_id IN (1, 2, 3, 4) AND trim(email) <> ''
    AND regexp_extract(lower(trim(email)), '[^@]*$') <> 'team.example'{cut}
),
crma_winner AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ek ORDER BY
      CASE list_id WHEN 1 THEN 0 WHEN 4 THEN 1 WHEN 3 THEN 2 WHEN 2 THEN 3 END, seq) AS rn
    FROM crma_rows) WHERE rn = 1
),
crma_tagged AS (
  SELECT * FROM (
    SELECT v.contact_id, f.tag, v.value,
           row_number() OVER (PARTITION BY v.contact_id, f.tag ORDER BY v.seq DESC) AS rn
    FROM crma_field_values v JOIN crma_fields f ON v.field_id = f.field_id
    WHERE v.field_id <> '') WHERE rn = 1
),
crma_answers AS (
  SELECT contact_id,
    max(value) FILTER (WHERE tag = 'QUALIFICA_AZIENDALE') AS role,
    max(value) FILTER (WHERE tag = 'SETTORE_AZIENDA') AS sector,
    max(value) FILTER (WHERE tag = 'DIMENSIONE_IMPRESA') AS company_size,
    max(value) FILTER (WHERE tag = 'FORMAZIONE') AS education,
    max(value) FILTER (WHERE tag = 'DOMANDA_1') AS training_mode,
    max(value) FILTER (WHERE tag = 'DOMANDA_2') AS training_years,
    max(value) FILTER (WHERE tag = 'DOMANDA_3') AS ai_attitude,
    max(value) FILTER (WHERE tag = 'TELEFONO') AS custom_phone
  FROM crma_tagged GROUP BY contact_id
),
crma_leads AS (
  SELECT w.ek AS email, w.first_name, w.last_name, coalesce(w.phone, a.custom_phone) AS phone,
    a.role, a.sector, a.company_size, a.education, a.training_mode, a.training_years,
    a.ai_attitude, NULL::VARCHAR AS origin, NULL::VARCHAR AS lead_type, NULL::VARCHAR AS vat,
    CASE w.list_id WHEN 1 THEN 'complete' WHEN 4 THEN 'whatsup' WHEN 3 THEN 'calendly'
      WHEN 2 THEN 'missing' END AS form,
    'agency_a' AS agency, 'Business_Sales' AS arm
  FROM crma_winner w LEFT JOIN crma_answers a USING (contact_id)
),
crmb_rows AS (
  SELECT *, lower(trim(email)) AS ek FROM crmb_contacts
  WHERE email IS NOT NULL AND trim(email) <> ''
    AND regexp_extract(lower(trim(email)), '[^@]*$') NOT IN ('team.example', 'qa-tester.example'){cut}
),
crmb_winner AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ek ORDER BY seq DESC) AS rn
    FROM crmb_rows WHERE ek IN (SELECT ek FROM crmb_rows GROUP BY ek
      HAVING NOT (bool_or(list_id = 21) AND bool_or(list_id = 22)))) WHERE rn = 1
),
crmb_leads AS (
  SELECT ek AS email, attributes['FIRSTNAME'] AS first_name, attributes['LASTNAME'] AS last_name,
    attributes['TELEFONO'] AS phone, attributes['QUALIFICA'] AS role, attributes['ATECO'] AS sector,
    attributes['IMPRESA'] AS company_size, attributes['FORMAZIONE'] AS education,
    attributes['TIPO_FORMAZIONE'] AS training_mode,
    attributes['ANNI_FORMAZIONE_AZIENDA'] AS training_years,
    attributes['PENSIERO_SU_AI'] AS ai_attitude, attributes['LEAD_ORIGIN'] AS origin,
    attributes['TIPOLOGIA'] AS lead_type, attributes['PARTITA_IVA'] AS vat,
    CASE list_id WHEN 21 THEN 'complete' WHEN 22 THEN 'missing' END AS form,
    'agency_b' AS agency, 'Business_Sales' AS arm
  FROM crmb_winner
),
lead_union AS (SELECT * FROM crma_leads UNION ALL SELECT * FROM crmb_leads),
consolidated_leads AS (
  SELECT * FROM lead_union
  WHERE email IN (SELECT email FROM lead_union GROUP BY email HAVING count(*) = 1)
)"""


def classified_cte_sql(as_of: str = DEFAULT_AS_OF, accounts_from: str = "latest_accounts") -> str:
    """CTEs ``account_flags`` and ``classified`` (needs the leads and accounts CTEs)."""
    d = f"DATE '{as_of}'"
    return f"""
account_flags AS (
  SELECT email,
    bool_or(flag = 'Free Trial') AS has_trial,
    bool_or(flag = 'Free Trial' AND expiration_date >= {d}) AS has_active,
    bool_or(flag = 'Free Trial' AND expiration_date < {d}) AS has_expired,
    bool_or(flag = 'Business' AND ((expiration_date IS NULL) <> (renewal_date IS NULL))
            AND coalesce(expiration_date, renewal_date) >= {d}) AS has_subscription
  FROM {accounts_from} WHERE email IS NOT NULL GROUP BY email
),
classified AS (
  SELECT l.*, CASE
      WHEN coalesce(f.has_subscription, false) THEN 'Subscriptions'
      WHEN coalesce(f.has_expired, false) THEN 'Trials_Expired'
      WHEN coalesce(f.has_active, false) THEN 'Active_Trials'
      WHEN NOT coalesce(f.has_trial, false) THEN 'Leads'
      ELSE 'Unclassified' END AS status,
    f.has_trial, f.has_active, f.has_expired, f.has_subscription
  FROM consolidated_leads l LEFT JOIN account_flags f USING (email)
)"""


def funnel_sql(select: str, as_of: str = DEFAULT_AS_OF) -> str:
    """A complete query over ``classified`` with every input CTE in front."""
    return (f"WITH {ACCOUNTS_CTE_SQL},{leads_cte_sql()},{classified_cte_sql(as_of)}\n{select}")


def leads_sql(select: str) -> str:
    return f"WITH {leads_cte_sql()}\n{select}"


def accounts_sql(select: str) -> str:
    return f"WITH {ACCOUNTS_CTE_SQL}\n{select}"

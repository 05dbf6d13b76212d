"""Write-back, promotion and delivery jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadflow.functions.keys import STAFF_DOMAINS_B, email_key, in_domains, is_blank
from leadflow.operators import crma, crmb, delivery, experiment, history, outbox
from leadflow.operators.funnel import UNCLASSIFIED
from leadflow.plans import inputs
from leadflow.plans.inputs import DEFAULT_AS_OF, DEFAULT_RUN_DATE, next_day
from leadflow.plans.publish import publish, read_table, write_table
from leadflow.plans.requests import (CRM_A_FIELD, CRM_B_ATTRIBUTES, CRM_B_REMOVAL, field_requests,
                                     promote_once, promotion_record, write_batches, write_outbox)
from leadflow.session import output_dir
from leadflow.sources import files
from leadflow.sources.tables import read_source, read_source_or_empty

# Batch caps of the remote APIs.
ATTRIBUTE_BATCH = 100
REMOVAL_BATCH = 150
# Default promotion codes and durations (days, as text) per campaign.
WELCOME_PROMO, WELCOME_DURATION = "WELCOME30", "30"
WEBINAR_PROMO, WEBINAR_DURATION = "WEBINAR60", "60"
EVENT_PROMO, EVENT_DURATION = "EVENT60", "60"
# Stored arms that never receive a promotion.
NO_PROMO_ARMS = ("Control", "Test")


def _crma_population(classified: DataFrame) -> DataFrame:
    return classified.where((F.col("agency") == crma.AGENCY) & (F.col("status") != UNCLASSIFIED))


def status_updates(spark, data_dir, classified: DataFrame) -> DataFrame:
    state = outbox.channel_keys(read_source(spark, data_dir, "channel_state"))
    leads = _crma_population(classified).join(state, "email", "left_semi")
    return outbox.field_updates(
        leads, crma.remote_id_map(read_source(spark, data_dir, "crma_contacts"),
                                  read_source(spark, data_dir, "crma_field_values")),
        crma.field_catalog(read_source(spark, data_dir, "crma_fields")), crma.STATUS_TAG,
        F.col("status")).withColumn("use_defaults", F.lit(True))


def channel_backfill(spark, data_dir, classified: DataFrame) -> DataFrame:
    unset = outbox.channel_keys(read_source(spark, data_dir, "channel_state"), unset_only=True)
    leads = _crma_population(classified).join(unset, "email", "left_semi")
    return outbox.field_updates(
        leads, crma.remote_id_map(read_source(spark, data_dir, "crma_contacts"),
                                  read_source(spark, data_dir, "crma_field_values")),
        crma.field_catalog(read_source(spark, data_dir, "crma_fields")), crma.CHANNEL_TAG,
        outbox.channel_for_arm())


def crma_field_updates(spark, data_dir, classified: DataFrame) -> DataFrame:
    """``status_updates`` and ``channel_backfill`` together, for a run writing both."""
    return both_field_updates(
        classified, read_source(spark, data_dir, "channel_state"),
        crma.remote_id_map(read_source(spark, data_dir, "crma_contacts"),
                           read_source(spark, data_dir, "crma_field_values")),
        crma.field_catalog(read_source(spark, data_dir, "crma_fields")))


def both_field_updates(classified: DataFrame, channel_state: DataFrame, id_map: DataFrame,
                       catalog: DataFrame) -> DataFrame:
    """The status and channel updates of CRM A leads.

    The channel export is aggregated once into keys flagged as unset, and
    both fields of a lead join the contact-id map in one join.
    """
    leads = _crma_population(classified).join(outbox.channel_key_flags(channel_state), "email", "inner")
    per_field = F.array_compact(F.array(
        F.struct(F.lit(crma.STATUS_TAG).alias("tag"), F.col("status").alias("value")),
        F.when(F.col("unset"), F.struct(F.lit(crma.CHANNEL_TAG).alias("tag"),
                                        outbox.channel_for_arm().alias("value")))))
    return outbox.tagged_field_updates(
        leads.select("email", F.explode(per_field).alias("u")).select("email", "u.tag", "u.value"), id_map, catalog)


def crma_status_updates(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """One lead-status field update per CRM A lead known to the channel export.

    Writes the updates, their requests and the leads left out (see
    ``writeback_gaps``) under ``as_of``; returns the updates as written.
    """
    root = output_dir(spark, "crma_status_updates", data_dir, out_dir)
    leads = written_status(spark, data_dir, as_of, root)
    updates = publish(spark, "crma_status_updates", data_dir, status_updates(spark, data_dir, leads),
                      {"checks/writeback_gaps": status_gaps(spark, data_dir, leads)}, run_date=as_of, out_dir=root)
    write_outbox(field_requests(updates), root, CRM_A_FIELD, as_of)
    return updates


def written_status(spark, data_dir, as_of, root: str) -> DataFrame:
    """Email, agency, arm and status of every lead, computed once for several outputs."""
    write_table(inputs.classified(spark, data_dir, as_of).select("email", "agency", "arm", "status"),
                f"{root}/lead_status", as_of)
    return read_table(spark, f"{root}/lead_status", as_of)


def status_gaps(spark, data_dir, classified: DataFrame) -> DataFrame:
    """CRM A leads without a status update, with the first reason that holds."""
    known = outbox.channel_keys(read_source(spark, data_dir, "channel_state")).withColumn("_known", F.lit(True))
    ids = crma.remote_id_map(read_source(spark, data_dir, "crma_contacts"),
                             read_source(spark, data_dir, "crma_field_values")).select("email", "contact_id")
    reason = (F.when(F.col("status") == UNCLASSIFIED, "unclassified")
              .when(F.col("_known").isNull(), "not_in_channel_state")
              .when(F.col("contact_id").isNull(), "no_contact_id"))
    return (classified.where(F.col("agency") == crma.AGENCY)
            .join(known, "email", "left").join(ids, "email", "left")
            .select("email", "status", reason.alias("reason")).where("reason IS NOT NULL"))


def writeback_gaps(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """CRM A leads that the status write-back of ``as_of`` leaves out, with the reason."""
    return status_gaps(spark, data_dir, inputs.classified(spark, data_dir, as_of))


def crma_channel_backfill(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """Sales-channel updates for CRM A leads whose stored channel is unset.

    Lists channel-export contacts that would be updated but are not leads
    (the run continues), and writes the update requests to the outbox.
    """
    root = output_dir(spark, "crma_channel_backfill", data_dir, out_dir)
    leads = written_status(spark, data_dir, as_of, root)
    updates = publish(spark, "crma_channel_backfill", data_dir, channel_backfill(spark, data_dir, leads),
                      {"orphan_channel_updates": orphan_channel_updates(spark, data_dir, leads)},
                      run_date=as_of, out_dir=root)
    write_outbox(field_requests(updates), root, CRM_A_FIELD, as_of)
    return updates


def orphan_channel_updates(spark: SparkSession, data_dir: str,
                           leads: DataFrame | None = None) -> DataFrame:
    """Unset channel-export contacts that are not CRM A leads (of ``leads``,
    by default the consolidated leads)."""
    unset = outbox.channel_keys(read_source(spark, data_dir, "channel_state"), unset_only=True)
    leads = leads if leads is not None else inputs.consolidated_leads(spark, data_dir)
    return unset.join(leads.where(F.col("agency") == crma.AGENCY).select("email"), "email", "left_anti")


def attribute_batches(classified: DataFrame, size: int = ATTRIBUTE_BATCH) -> DataFrame:
    leads = classified.where((F.col("agency") == crmb.AGENCY) & (F.col("status") != UNCLASSIFIED))
    return outbox.batch_rows(outbox.attribute_rows(leads), size)


def crmb_attribute_batches(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           out_dir: str | None = None) -> DataFrame:
    """CRM B leads in batches of at most 100 with their channel and status.

    The batch assignment is written first and read back, so the one request
    per batch written to the outbox holds exactly the returned rows.
    """
    root = output_dir(spark, "crmb_attribute_batches", data_dir, out_dir)
    rows = publish(spark, "crmb_attribute_batches", data_dir,
                   attribute_batches(inputs.classified(spark, data_dir, as_of)).select(
                       "email", "channel", "status", "batch_no"), run_date=as_of, out_dir=root)
    write_batches(rows, outbox.attribute_batch_bodies(rows), root, CRM_B_ATTRIBUTES, as_of)
    return rows


def list_removal_rows(spark: SparkSession, data_dir: str, size: int = REMOVAL_BATCH) -> DataFrame:
    both = crmb.emails_in_both_lists(read_source(spark, data_dir, "crmb_contacts"))
    return (outbox.batch_rows(both, size)
            .select("email", "batch_no", F.lit(crmb.MISSING_LIST).alias("list_id")))


def crmb_list_removals(spark: SparkSession, data_dir: str, size: int = REMOVAL_BATCH,
                       run_date=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Emails listed in both CRM B lists, in removal batches of at most 150,
    with one removal request per batch written to the outbox."""
    root = output_dir(spark, "crmb_list_removals", data_dir, out_dir)
    rows = publish(spark, "crmb_list_removals", data_dir, list_removal_rows(spark, data_dir, size),
                   run_date=run_date, out_dir=root)
    write_batches(rows, outbox.removal_bodies(rows), root, CRM_B_REMOVAL, run_date)
    return rows


def snapshot_leads(spark: SparkSession, data_dir: str, day) -> DataFrame:
    """Consolidated leads as they stood at the end of ``day`` (UTC)."""
    return inputs.consolidated_leads(spark, data_dir, fetched_before=next_day(day))


def _previous_day(day) -> str:
    return (dt.date.fromisoformat(str(day)) - dt.timedelta(days=1)).isoformat()


def lead_emails_on(spark, data_dir, day) -> DataFrame:
    """Emails that were consolidated leads at the end of ``day``.

    Only membership matters here, so it comes from each email's first
    delivery times (one aggregate over the contact rows) instead of a full
    ingest with custom fields.
    """
    seen = history.first_seen(read_source(spark, data_dir, "crma_contacts"),
                              read_source(spark, data_dir, "crmb_contacts"))
    present, _ = history.presence(F.to_date(F.lit(next_day(day))))
    return seen.where(present).select("email")


def new_lead_rows(spark, data_dir, run_date) -> DataFrame:
    today = snapshot_leads(spark, data_dir, run_date)
    yesterday = lead_emails_on(spark, data_dir, _previous_day(run_date))
    return today.join(yesterday, "email", "left_anti")


def new_leads(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Leads in the snapshot of ``run_date`` that were absent the day before."""
    return new_lead_rows(spark, data_dir, run_date).select("email", "agency", "form")


def promo_rows(spark, data_dir, run_date, promo, duration,
               new_rows: DataFrame | None = None) -> DataFrame:
    """Promotion rows for the new leads of ``run_date`` (``new_rows`` when the
    caller already has them), except stored Control or Test arms."""
    if new_rows is None:
        new_rows = new_lead_rows(spark, data_dir, run_date)
    return outbox.promotion_rows(without_blocked_arms(spark, data_dir, new_rows), promo, duration)


def without_blocked_arms(spark, data_dir, leads: DataFrame) -> DataFrame:
    """``leads`` whose stored arm, if any, may receive promotions."""
    stored = experiment.stored_arms(read_source_or_empty(spark, data_dir, "prior_arms"))
    blocked = stored.where(F.col("stored_arm").isin(list(NO_PROMO_ARMS))).select("email", "agency")
    return leads.join(blocked, ["email", "agency"], "left_anti")


def promo_requests(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                   promo: str = WELCOME_PROMO, duration: str = WELCOME_DURATION,
                   out_dir: str | None = None) -> DataFrame:
    """Promotion requests for today's new leads, never for stored Control or Test arms.

    Returns all of them; those of emails that no job promoted before go to the
    promotion outbox.
    """
    return _publish_promotions(spark, "promo_requests", data_dir,
                               promo_rows(spark, data_dir, run_date, promo, duration), run_date, out_dir)


def event_promotions(spark: SparkSession, data_dir: str, event_id: int | None = None,
                     promo: str = EVENT_PROMO, duration: str = EVENT_DURATION,
                     run_date=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Promotion requests for the attendees of one event, VAT kept as text.

    Returns all of them; those of emails that no job promoted before go to the
    promotion outbox.
    """
    rows = event_promotion_rows(spark, data_dir, event_id, promo, duration)
    return _publish_promotions(spark, "event_promotions", data_dir, rows, run_date, out_dir)


def _publish_promotions(spark, job, data_dir, rows, run_date, out_dir):
    root = output_dir(spark, job, data_dir, out_dir)
    found = publish(spark, job, data_dir, rows, run_date=run_date, out_dir=root)
    promote_once(spark, found, root, run_date, promotion_record(spark, data_dir, out_dir), job)
    return found


def event_promotion_rows(spark: SparkSession, data_dir: str, event_id: int | None = None,
                         promo: str = EVENT_PROMO, duration: str = EVENT_DURATION) -> DataFrame:
    attendees = read_source(spark, data_dir, "attendees")
    event = F.lit(event_id) if event_id is not None else attendees.agg(F.min("event_id")).scalar()
    rows = (attendees.where(F.col("event_id") == event)
            .withColumn("email", email_key("email"))
            .where(~is_blank("email") & ~in_domains("email", STAFF_DOMAINS_B))
            .withColumn("vat", F.trim("vat")))
    has_vat = F.col("vat").isNotNull() & ~F.col("vat").isin("", "none")
    per_email = rows.groupBy("email").agg(
        F.max_by(F.col("vat"), F.when(has_vat, F.struct("registered_at", "vat"))).alias("vat"))
    return outbox.promotion_rows(per_email, promo, duration)


def webinar_list_promotions(spark: SparkSession, data_dir: str, promo: str = WEBINAR_PROMO,
                            duration: str = WEBINAR_DURATION, run_date=DEFAULT_AS_OF,
                            out_dir: str | None = None) -> DataFrame:
    """Promotion requests for the CRM A webinar list.

    Returns all of them; those of emails that no job promoted before go to the
    promotion outbox.
    """
    members = crma.webinar_members(read_source(spark, data_dir, "crma_contacts"))
    rows = outbox.promotion_rows(members, promo, duration, vat=F.lit(""))
    return _publish_promotions(spark, "webinar_list_promotions", data_dir, rows, run_date, out_dir)


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final outcome of every request, counted per target."""
    return delivery.report(delivery.final_attempts(read_source(spark, data_dir, "delivery_log")))


def delivery_retry_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose final attempt failed for a retryable reason."""
    return delivery.retry_outbox(delivery.final_attempts(read_source(spark, data_dir, "delivery_log")))


def segments(classified: DataFrame, new_emails: DataFrame) -> DataFrame:
    """(segment, email, status) for every named, possibly overlapping subset."""
    forms = ["complete", "missing", "calendly", "whatsup"]
    sales = F.col("arm") == "Business_Sales"
    names = F.array_compact(F.array(
        F.lit("all"), F.col("agency"),
        F.when(sales & F.col("form").isin(forms), F.concat(F.lit("sales_"), F.col("form"))),
        F.when(sales, F.lit("sales_arm")),
        F.when(F.col("_new"), F.lit("new"))))
    flagged = (classified.join(new_emails.select("email").withColumn("_new", F.lit(True)), "email", "left")
               .withColumn("_new", F.coalesce("_new", F.lit(False))))
    return flagged.select(F.explode(names).alias("segment"), "email", "status")


def segment_exports(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    """Named lead subsets of one run for sales and marketing exports, written
    under ``run_date`` and ``segment`` folders and read back."""
    root = output_dir(spark, "segment_exports", data_dir, out_dir)
    rows = segments(inputs.reported(spark, data_dir, as_of),
                    new_lead_rows(spark, data_dir, _previous_day(as_of)))
    files.write_snapshot(rows, root, as_of, by=("segment",))
    return (spark.read.schema("segment string, email string, status string").parquet(f"{root}/run_date={as_of}")
            .select("segment", "email", "status"))


def _snapshot_sql(day: str) -> str:
    return f"(WITH {inputs.leads_cte_sql(next_day(day))} SELECT * FROM consolidated_leads)"


_ID_MAP_CTE = """
ids AS (
  SELECT email, contact_id FROM (
    SELECT lower(trim(email)) AS email, contact_id,
           row_number() OVER (PARTITION BY lower(trim(email)) ORDER BY seq DESC) AS rn
    FROM crma_contacts WHERE email IS NOT NULL) WHERE rn = 1),
catalog AS (
  SELECT tag, field_id FROM (
    SELECT tag, field_id, row_number() OVER (PARTITION BY tag
      ORDER BY created_at, TRY_CAST(field_id AS DECIMAL(38,0)), field_id) AS rn
    FROM crma_fields) WHERE rn = 1)"""

CRMA_STATUS_UPDATES_SQL = (
    f"WITH {inputs.ACCOUNTS_CTE_SQL},{inputs.leads_cte_sql()},{inputs.classified_cte_sql()},{_ID_MAP_CTE}\n"
    "SELECT c.email, i.contact_id, (SELECT field_id FROM catalog WHERE tag = 'LEAD_STATUS') AS field_id, "
    "c.status AS value, true AS use_defaults "
    "FROM classified c JOIN ids i USING (email) "
    "WHERE c.agency = 'agency_a' AND c.status <> 'Unclassified' "
    "AND c.email IN (SELECT lower(trim(email)) FROM channel_state) "
    "AND EXISTS (SELECT 1 FROM catalog WHERE tag = 'LEAD_STATUS')")

CRMA_CHANNEL_BACKFILL_SQL = (
    f"WITH {inputs.ACCOUNTS_CTE_SQL},{inputs.leads_cte_sql()},{inputs.classified_cte_sql()},{_ID_MAP_CTE}\n"
    "SELECT c.email, i.contact_id, (SELECT field_id FROM catalog WHERE tag = 'SALES_CHANNEL') AS field_id, "
    "CASE c.arm WHEN 'Business_Sales' THEN 'Sales' WHEN 'Online' THEN 'Sales' WHEN 'Control' THEN 'Sales' "
    "WHEN 'Test' THEN '' END AS value "
    "FROM classified c JOIN ids i USING (email) "
    "WHERE c.agency = 'agency_a' AND c.status <> 'Unclassified' "
    "AND c.email IN (SELECT lower(trim(email)) FROM channel_state "
    "WHERE sales_channel IS NULL OR sales_channel = '') "
    "AND EXISTS (SELECT 1 FROM catalog WHERE tag = 'SALES_CHANNEL')")

ORPHAN_CHANNEL_UPDATES_SQL = inputs.leads_sql(
    "SELECT DISTINCT lower(trim(email)) AS email FROM channel_state "
    "WHERE (sales_channel IS NULL OR sales_channel = '') AND lower(trim(email)) NOT IN "
    "(SELECT email FROM consolidated_leads WHERE agency = 'agency_a')")

NEW_LEADS_SQL = (
    f"SELECT t.email, t.agency, t.form FROM {_snapshot_sql(DEFAULT_RUN_DATE)} t "
    f"WHERE t.email NOT IN (SELECT email FROM {_snapshot_sql(_previous_day(DEFAULT_RUN_DATE))})")

PROMO_REQUESTS_SQL = f"""
WITH stored AS (
  SELECT email, agency, arm FROM (
    SELECT lower(trim(email)) AS email, agency, arm, row_number() OVER (
      PARTITION BY lower(trim(email)), agency ORDER BY assigned_at DESC, arm DESC) AS rn
    FROM prior_arms) WHERE rn = 1)
SELECT t.email, 'business' AS type, '{WELCOME_PROMO}' AS promo, '{WELCOME_DURATION}' AS duration,
  coalesce(t.vat, '') AS vat
FROM {_snapshot_sql(DEFAULT_RUN_DATE)} t
WHERE t.email NOT IN (SELECT email FROM {_snapshot_sql(_previous_day(DEFAULT_RUN_DATE))})
  AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.email = t.email AND s.agency = t.agency
                  AND s.arm IN ('Control', 'Test'))"""

WRITEBACK_GAPS_SQL = (
    f"WITH {inputs.ACCOUNTS_CTE_SQL},{inputs.leads_cte_sql()},{inputs.classified_cte_sql()},{_ID_MAP_CTE},\n"
    "gaps AS (SELECT email, status, CASE WHEN status = 'Unclassified' THEN 'unclassified' "
    "WHEN email NOT IN (SELECT lower(trim(email)) FROM channel_state WHERE email IS NOT NULL) THEN 'not_in_channel_state' "
    "WHEN email NOT IN (SELECT email FROM ids WHERE contact_id IS NOT NULL) THEN 'no_contact_id' END AS reason "
    "FROM classified WHERE agency = 'agency_a')\nSELECT * FROM gaps WHERE reason IS NOT NULL")

EVENT_PROMOTIONS_SQL = f"""
WITH rows AS (
  SELECT lower(trim(email)) AS email, trim(vat) AS vat, registered_at FROM attendees
  WHERE event_id = (SELECT min(event_id) FROM attendees) AND trim(email) <> ''
    AND regexp_extract(lower(trim(email)), '[^@]*$') NOT IN ('team.example', 'qa-tester.example')),
best AS (
  SELECT email, vat FROM (SELECT email, vat, row_number() OVER (PARTITION BY email
    ORDER BY registered_at DESC, vat DESC) AS rn FROM rows
    WHERE vat IS NOT NULL AND vat NOT IN ('', 'none')) WHERE rn = 1)
SELECT e.email, 'business' AS type, '{EVENT_PROMO}' AS promo, '{EVENT_DURATION}' AS duration,
  coalesce(b.vat, '') AS vat
FROM (SELECT DISTINCT email FROM rows) e LEFT JOIN best b USING (email)"""

WEBINAR_LIST_PROMOTIONS_SQL = f"""
SELECT DISTINCT lower(trim(email)) AS email, 'business' AS type, '{WEBINAR_PROMO}' AS promo,
  '{WEBINAR_DURATION}' AS duration, '' AS vat
FROM crma_contacts WHERE list_id = 5 AND trim(email) <> ''
  AND regexp_extract(lower(trim(email)), '[^@]*$') <> 'team.example'"""

_FINALS_CTE = """
finals AS (
  SELECT request_id, target, email, status_code, attempted_at AS last_attempted_at, attempts FROM (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS attempts,
      row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, attempt_id DESC) AS rn
    FROM delivery_log) WHERE rn = 1)"""

DELIVERY_REPORT_SQL = f"""
WITH {_FINALS_CTE}
SELECT target, CASE status_code WHEN 204 THEN 'done' WHEN 404 THEN 'bad_email'
  WHEN 429 THEN 'rate_limited' WHEN 500 THEN 'network_error' ELSE 'other' END AS outcome,
  count(*) AS requests, sum(attempts) AS attempts
FROM finals GROUP BY 1, 2"""

DELIVERY_RETRY_OUTBOX_SQL = f"""
WITH {_FINALS_CTE}
SELECT request_id, target, email, attempts, last_attempted_at, attempts + 1 AS next_attempt
FROM finals WHERE status_code IN (429, 500)"""

SEGMENT_EXPORTS_SQL = (
    f"WITH {inputs.ACCOUNTS_CTE_SQL},{inputs.leads_cte_sql()},{inputs.classified_cte_sql()},\n"
    f"new_today AS (SELECT t.email FROM {_snapshot_sql(_previous_day(DEFAULT_AS_OF))} t "
    f"WHERE t.email NOT IN (SELECT email FROM {_snapshot_sql(_previous_day(_previous_day(DEFAULT_AS_OF)))})),\n"
    "r AS (SELECT * FROM classified WHERE status <> 'Unclassified')\n"
    "SELECT 'all' AS segment, email, status FROM r\n"
    "UNION ALL SELECT agency, email, status FROM r\n"
    "UNION ALL SELECT 'sales_' || form, email, status FROM r WHERE arm = 'Business_Sales' "
    "AND form IN ('complete', 'missing', 'calendly', 'whatsup')\n"
    "UNION ALL SELECT 'sales_arm', email, status FROM r WHERE arm = 'Business_Sales'\n"
    "UNION ALL SELECT 'new', email, status FROM r WHERE email IN (SELECT email FROM new_today)")

# Populations of the batch jobs (every column but ``batch_no``; which rows
# share a batch is not fixed, so tests check the batch rules separately).
CRMB_ATTRIBUTE_POPULATION_SQL = inputs.funnel_sql("""
SELECT email,
  CASE arm WHEN 'Test' THEN '' WHEN 'Business_Sales' THEN 'Sales' WHEN 'Online' THEN 'Sales'
    WHEN 'Control' THEN 'Sales' END AS channel,
  status
FROM classified WHERE agency = 'agency_b' AND status <> 'Unclassified'""")

CRMB_LIST_REMOVAL_POPULATION_SQL = """
SELECT lower(trim(email)) AS email, 22 AS list_id FROM crmb_contacts WHERE email IS NOT NULL
GROUP BY lower(trim(email)) HAVING bool_or(list_id = 21) AND bool_or(list_id = 22)"""

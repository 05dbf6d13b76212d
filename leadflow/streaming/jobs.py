"""Incremental variants of the lead, trial, stats and delivery jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from leadflow import schemas
from leadflow.functions.arms import DEFAULT_SEED
from leadflow.functions.keys import STAFF_DOMAINS_A, STAFF_DOMAINS_B, email_key, in_domains, is_blank
from leadflow.operators import accounts, crma, crmb, delivery, engagement, experiment, funnel, outbox
from leadflow.operators.leads import consolidate
from leadflow.plans import inputs
from leadflow.plans.accounts import LATEST_ACCOUNTS_SQL
from leadflow.plans.inputs import DEFAULT_AS_OF
from leadflow.plans.outbox import WELCOME_DURATION, WELCOME_PROMO, attribute_batches, without_blocked_arms
from leadflow.plans.publish import read_table, write_table
from leadflow.plans.requests import (CRM_A_FIELD, CRM_B_ATTRIBUTES, field_requests, promote_once, promotion_record,
                                     write_batches, write_outbox)
from leadflow.session import output_dir
from leadflow.sources.tables import read_source, read_source_or_empty
from leadflow.sources import files
from leadflow.streaming.compacted import MERGE_EVERY, CompactedTable
from leadflow.streaming.common import (keyed_first_seen, new_keys, run_available, table_stream,
                                       write_batch)

ARRIVAL = T.StructType([
    T.StructField("email", T.StringType()), T.StructField("agency", T.StringType()),
    T.StructField("list_id", T.IntegerType()), T.StructField("first_seen_at", T.TimestampType()),
    T.StructField("vat", T.StringType())])
ARRIVAL_WRITTEN = T.StructType(ARRIVAL.fields + [T.StructField("batch_id", T.LongType())])


def lead_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both CRMs' usable lead rows as one stream of (source, agency, email, list, seq, time, VAT number)."""
    a = (table_stream(spark, data_dir, "crma_contacts")
         .where(F.col("list_id").isin([lid for lid, _ in crma.LIST_FORMS]))
         .where(~is_blank("email") & ~in_domains(email_key("email"), STAFF_DOMAINS_A))
         .select(F.lit(0).alias("source_rank"), F.lit(crma.AGENCY).alias("agency"),
                 email_key("email").alias("email"), "list_id", "seq", "fetched_at", F.lit(None).cast("string").alias("vat")))
    b = (table_stream(spark, data_dir, "crmb_contacts")
         .where(~is_blank("email") & ~in_domains(email_key("email"), STAFF_DOMAINS_B))
         .select(F.lit(1).alias("source_rank"), F.lit(crmb.AGENCY).alias("agency"),
                 email_key("email").alias("email"), "list_id", "seq", "fetched_at",
                 F.try_element_at("attributes", F.lit(crmb.ATTRIBUTE_KEYS["vat"])).alias("vat")))
    return a.unionByName(b)


def stream_new_leads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Emit each lead email once, on its first delivery by any CRM.

    A keyed streaming aggregation keeps, per email, its first row (earliest
    time, CRM A before CRM B, then smallest seq) and the micro-batch it
    first arrived in.  Each batch appends the emails first seen in it to the
    emitted table and then, from the written rows, to the promotion outbox,
    except leads of the control arms and emails that another job promoted.
    The state lives in the stream checkpoint, so a restart never re-emits.
    """
    root = output_dir(spark, "stream_new_leads", data_dir, out_dir)
    emitted = f"{root}/emitted"
    first_row = F.min_by(F.struct("agency", "list_id", "fetched_at", "vat"),
                         F.struct("fetched_at", "source_rank", "seq")).alias("r")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_keys(batch).select("email", "r.agency", "r.list_id",
                                       F.col("r.fetched_at").alias("first_seen_at"), "r.vat")
        write_batch(fresh, emitted, batch_id)
        written = files.read_partition(spark, emitted, ARRIVAL_WRITTEN, batch_id=batch_id)
        day = written.agg(F.max(F.to_date("first_seen_at"))).first()[0]
        if day is not None:
            leads = without_blocked_arms(spark, data_dir, written)
            promote_once(spark, outbox.promotion_rows(leads, WELCOME_PROMO, WELCOME_DURATION),
                         root, day, promotion_record(spark, data_dir, out_dir), "stream_new_leads")

    run_available(keyed_first_seen(lead_arrivals(spark, data_dir), ["email"], first_row), handle,
                  f"{root}/_first_seen_checkpoint", output_mode="update")
    return spark.read.schema(ARRIVAL_WRITTEN).parquet(emitted).select("email", "agency", "list_id", "first_seen_at")


ENROLLED = T.StructType([T.StructField(c, T.StringType()) for c in ("email", "agency", "arm")])


def stream_enrolment(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                     out_dir: str | None = None) -> DataFrame:
    """Give each arriving (email, agency) a stable arm and append it to the archive once.

    The pairs already archived are the keys of a streaming aggregation, so
    a batch appends exactly the pairs first seen in it; the arm depends on
    the pair and the stored arms only, never on batch boundaries.
    """
    root = output_dir(spark, "stream_enrolment", data_dir, out_dir)
    archive = f"{root}/archive"
    stored = experiment.stored_arms(read_source_or_empty(spark, data_dir, "prior_arms"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_keys(batch).select("email", "agency")
        write_batch(experiment.assign(fresh, stored, seed).select("email", "agency", "arm"),
                    archive, batch_id)

    run_available(keyed_first_seen(lead_arrivals(spark, data_dir), ["email", "agency"]), handle,
                  f"{root}/_first_seen_checkpoint", output_mode="update")
    return spark.read.parquet(archive).select("email", "agency", "arm")


STATS_KEPT = T.StructType([T.StructField("email", T.StringType()),
                           T.StructField("training_points", T.LongType()),
                           T.StructField("last_session_points", T.LongType()),
                           T.StructField("total_correct_answers", T.LongType())])


def stream_user_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicated user stats from replies arriving as a stream; a user's first
    record (document order) is kept and never replaced by later replies.

    The users already written are the keys of a streaming aggregation that
    also picks each user's first record in document order; a batch appends
    the users first seen in it, with their first record of that batch.
    """
    root = output_dir(spark, "stream_user_stats", data_dir, out_dir)
    table = f"{root}/users"
    kept = [c for c in STATS_KEPT.fieldNames() if c != "email"]
    records = engagement.flatten(engagement.reply_records(table_stream(spark, data_dir, "stats_responses")))
    first = F.min_by(F.struct(*kept), F.col("_order")).alias("r")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(new_keys(batch).select("email", *[F.col(f"r.{c}").alias(c) for c in kept]),
                    table, batch_id)

    run_available(keyed_first_seen(records, ["email"], first), handle,
                  f"{root}/_first_seen_checkpoint", output_mode="update")
    return spark.read.parquet(table).select(*STATS_KEPT.fieldNames())


def stream_delivery_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-target delivery outcome counts kept current as attempt rows arrive.

    A streaming aggregation keeps each request's final attempt (greatest
    attempt number, whatever the arrival order) and attempt count in the
    state store; every micro-batch adds the requests it changed to a compacted
    table, and the report reads the latest row of each request.
    """
    root = output_dir(spark, "stream_delivery_report", data_dir, out_dir)
    log = table_stream(spark, data_dir, "delivery_log")
    last = F.struct("attempt", "status_code", "attempted_at", "target", "email")
    finals = (log.groupBy("request_id")
              .agg(F.max_by(last, F.struct("attempt", "attempt_id")).alias("f"),
                   F.count("*").alias("attempts"))
              .select("request_id", F.col("f.target").alias("target"), F.col("f.email").alias("email"),
                      F.col("f.status_code").alias("status_code"),
                      F.col("f.attempted_at").alias("last_attempted_at"), "attempts"))

    table = CompactedTable(spark, f"{root}/requests", in_batches(finals.schema),
                           lambda rows: latest_per_key(rows, "request_id"))
    run_available(finals, table.add, f"{root}/_checkpoint", output_mode="update")
    return delivery.report(latest_per_key(table.rows(), "request_id"))


def in_batches(schema: T.StructType) -> T.StructType:
    """``schema`` with the batch in which a row arrived."""
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """The row of each key written by the latest batch."""
    cols = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
            .select(key, *[F.col(f"r.{c}").alias(c) for c in cols]))


def lead_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per email key, the running state both CRMs' lead rules need.

    A streaming aggregation keyed by email key: CRM A's best list member
    (``a_w``) and CRM B's list membership and latest read (``in_complete``,
    ``in_missing``, ``w``), each computed over its own source's rows only.
    The state store holds one row per email, so a micro-batch touches the
    state of the emails it carries and never rescans earlier rows.
    """
    a = crma.lead_rows(table_stream(spark, data_dir, "crma_contacts")).withColumn("_src", F.lit("a"))
    b = crmb.lead_rows(table_stream(spark, data_dir, "crmb_contacts")).withColumn("_src", F.lit("b"))
    rows = a.unionByName(b, allowMissingColumns=True)
    return rows.groupBy("email_key").agg(
        crma.best_member(F.col("_src") == "a").alias("a_w"),
        *crmb.membership(F.col("_src") == "b"))


def leads_from_state(state: DataFrame, values: DataFrame, fields: DataFrame) -> DataFrame:
    """Consolidated leads of the emails in ``state`` (rows of ``lead_state_stream``)."""
    winners = state.where(F.col("a_w").isNotNull()).select(
        F.col("email_key").alias("email"), *[F.col(f"a_w.{c}").alias(c) for c in crma.MEMBER_COLUMNS])
    a_leads = crma.leads_from_members(winners, values, fields)
    b_leads = crmb.leads_from_members(state.where(F.col("w").isNotNull()))
    return consolidate(a_leads, b_leads)[0]


STATUS_ROW = T.StructType([*[T.StructField(c, T.StringType()) for c in ("email", "agency", "arm", "status")],
                           T.StructField("present", T.BooleanType())])


def stream_funnel(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                  out_dir: str | None = None) -> DataFrame:
    """Refresh lead statuses and write-back as contact rows arrive.

    The per-email lead state is a streaming aggregation (see
    ``lead_state_stream``).  Each micro-batch writes the state rows it
    changed under its batch id and reads them back, so everything after the
    stateful step starts from files; it then consolidates and classifies
    exactly those emails and adds them to the compacted status table (an email that
    no longer yields a lead, e.g. now claimed by both agencies, gets a
    tombstone).  Trials expire and accounts change without any new contact row,
    so the returned table labels the latest row of every email anew for
    ``as_of``.  The accounts are reduced to flags per email once per run.
    """
    root = output_dir(spark, "stream_funnel", data_dir, out_dir)
    changed = f"{root}/lead_state"
    statuses = CompactedTable(spark, f"{root}/statuses", in_batches(STATUS_ROW), lambda rows: latest_per_key(rows, "email"))
    write_table(funnel.account_flags(inputs.latest_accounts(spark, data_dir), as_of), f"{root}/account_flags", as_of)
    flags = read_table(spark, f"{root}/account_flags", as_of)
    values = read_source(spark, data_dir, "crma_field_values")
    fields = read_source(spark, data_dir, "crma_fields")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changed, batch_id)
        state = spark.read.schema(batch.schema).parquet(f"{changed}/batch_id={batch_id}")
        status = funnel.with_status(leads_from_state(state, values, fields), flags).select(
            "email", "agency", "arm", "status", F.lit(True).alias("present"))
        gone = (state.select(F.col("email_key").alias("email"))
                .join(status.select("email"), "email", "left_anti")
                .select("email", *[F.lit(None).cast("string").alias(c)
                                   for c in ("agency", "arm", "status")],
                        F.lit(False).alias("present")))
        # Requests for the touched leads: CRM A status fields and CRM B attributes.
        touched = statuses.add(status.unionByName(gone), batch_id).where(
            F.col("present") & (F.col("status") != funnel.UNCLASSIFIED))
        contacts = state.select(F.col("email_key").alias("email"), "a_w.contact_id").where("contact_id is not null")
        status_rows = (touched.where(F.col("agency") == crma.AGENCY)
                       .select("email", F.lit(crma.STATUS_TAG).alias("tag"), F.col("status").alias("value")))
        requests = f"{root}/requests/batch_id={batch_id}"
        write_outbox(field_requests(outbox.tagged_field_updates(status_rows, contacts, crma.field_catalog(fields))),
                     requests, CRM_A_FIELD, as_of)
        batches = attribute_batches(touched)
        write_batches(batches, outbox.attribute_batch_bodies(batches), requests, CRM_B_ATTRIBUTES, as_of)

    query = (lead_state_stream(spark, data_dir).writeStream.outputMode("update")
             .foreachBatch(handle).option("checkpointLocation", f"{root}/_lead_state_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    latest = latest_per_key(statuses.rows(), "email").where(F.col("present")).drop("status")
    return funnel.with_status(latest, flags).select("email", "agency", "status")


def stream_latest_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           merge_every: int = MERGE_EVERY) -> DataFrame:
    """Keep every customer's latest account current as exports arrive.

    The raw records go to a compacted table, which a merge cuts down to those that
    can still be a customer's latest.  The result depends neither on the order of
    arrival nor on the batches, and rows delivered again change nothing.
    """
    root = output_dir(spark, "stream_latest_accounts", data_dir, out_dir)
    table = CompactedTable(spark, f"{root}/accounts", schemas.SOURCES["accounts"], accounts.latest_candidates, merge_every)
    run_available(table_stream(spark, data_dir, "accounts"), table.add, f"{root}/_checkpoint")
    return accounts.latest_per_customer(accounts.conform_accounts(table.rows())).select(
        "customer_id", "seq", "email", "company", "flag", "channel",
        "subscription_date", "expiration_date", "renewal_date")


# Reference SQL of the drained streams' final tables.
_ARRIVALS_SQL = """
arrivals AS (
  SELECT 0 AS source_rank, 'agency_a' AS agency, lower(trim(email)) AS email, list_id, seq, fetched_at
  FROM crma_contacts WHERE list_id IN (1, 2, 3, 4) AND trim(email) <> ''
    AND regexp_extract(lower(trim(email)), '[^@]*$') <> 'team.example'
  UNION ALL
  SELECT 1, 'agency_b', lower(trim(email)), list_id, seq, fetched_at FROM crmb_contacts
  WHERE email IS NOT NULL AND trim(email) <> ''
    AND regexp_extract(lower(trim(email)), '[^@]*$') NOT IN ('team.example', 'qa-tester.example'))"""

STREAM_NEW_LEADS_SQL = f"""
WITH {_ARRIVALS_SQL}
SELECT email, agency, list_id, fetched_at AS first_seen_at FROM (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY fetched_at, source_rank, seq) AS rn
  FROM arrivals) WHERE rn = 1"""


def _stream_enrolment_sql() -> str:
    from leadflow.plans.experiment import _assigned_cte
    return (f"WITH {_ARRIVALS_SQL},{_assigned_cte('SELECT DISTINCT email, agency FROM arrivals')}\n"
            "SELECT email, agency, arm FROM assigned")


STREAM_ENROLMENT_SQL = _stream_enrolment_sql()


def _stream_user_stats_sql() -> str:
    from leadflow.plans.engagement import _stats_sql
    return _stats_sql("SELECT email, training_points, last_session_points, total_correct_answers "
                      "FROM user_stats_flat")


STREAM_USER_STATS_SQL = _stream_user_stats_sql()
STREAM_FUNNEL_SQL = inputs.funnel_sql("SELECT email, agency, status FROM classified")


def _stream_delivery_report_sql() -> str:
    from leadflow.plans.outbox import DELIVERY_REPORT_SQL
    return DELIVERY_REPORT_SQL


STREAM_DELIVERY_REPORT_SQL = _stream_delivery_report_sql()
STREAM_LATEST_ACCOUNTS_SQL = LATEST_ACCOUNTS_SQL

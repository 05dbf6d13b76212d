"""CRM A: list members plus custom fields stored as (contact, field, value) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from leadflow.functions.arms import DEFAULT_ARM
from leadflow.functions.keys import STAFF_DOMAINS_A, email_key, in_domains, is_blank
from leadflow.schemas import LEAD_COLUMNS

AGENCY = "agency_a"
# Lead lists and the form each stands for, in priority order (best first).
# List 5 is the webinar list and is not a lead source.
LIST_FORMS = [(1, "complete"), (4, "whatsup"), (3, "calendly"), (2, "missing")]
WEBINAR_LIST = 5
# Custom-field tags holding the questionnaire answers, by conformed column.
ANSWER_TAGS = {
    "role": "QUALIFICA_AZIENDALE",
    "sector": "SETTORE_AZIENDA",
    "company_size": "DIMENSIONE_IMPRESA",
    "education": "FORMAZIONE",
    "training_mode": "DOMANDA_1",
    "training_years": "DOMANDA_2",
    "ai_attitude": "DOMANDA_3",
}
PHONE_TAG = "TELEFONO"
# Field ids the write-back targets: stored sales channel and lead status.
CHANNEL_FIELD_ID = "8"
STATUS_FIELD_ID = "9"
CHANNEL_TAG = "SALES_CHANNEL"
STATUS_TAG = "LEAD_STATUS"


def _list_lookup(pairs) -> F.Column:
    args = []
    for k, v in pairs:
        args += [F.lit(k), F.lit(v)]
    return F.create_map(*args)


def lead_rows(contacts: DataFrame, domains=STAFF_DOMAINS_A) -> DataFrame:
    """Members of the lead lists with a usable, non-staff email."""
    key = email_key("email")
    return (contacts
            .where(F.col("list_id").isin([lid for lid, _ in LIST_FORMS]))
            .where(~is_blank("email") & ~in_domains(key, domains))
            .withColumn("email_key", key))


# Columns of the winning list member that a lead is built from.
MEMBER_COLUMNS = ["contact_id", "list_id", "seq", "first_name", "last_name", "phone"]


def best_member(only: F.Column | None = None) -> F.Column:
    """Aggregate: the member row on the best list (priority order), then
    smallest seq.  Rows where ``only`` is false do not compete (a null
    ordering is skipped), so the same aggregate serves a mixed-source group."""
    priority = _list_lookup([(lid, i) for i, (lid, _) in enumerate(LIST_FORMS)])
    rank = F.struct(F.try_element_at(priority, F.col("list_id")), F.col("seq"))
    if only is not None:
        rank = F.when(only, rank)
    return F.min_by(F.struct(*MEMBER_COLUMNS), rank)


def best_list_member(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per email key: the best list (priority order), then smallest seq."""
    return (rows.groupBy(*by, "email_key").agg(best_member().alias("w"))
            .select(*by, F.col("email_key").alias("email"),
                    *[F.col(f"w.{c}").alias(c) for c in MEMBER_COLUMNS]))


def tagged_values(values: DataFrame, fields: DataFrame) -> DataFrame:
    """Field values with their tag; empty and unknown field ids drop out."""
    catalog = fields.select("field_id", "tag").where(F.col("field_id") != "")
    return values.where(F.col("field_id") != "").join(catalog, "field_id", "inner")


def latest_answers(tagged: DataFrame, tags: dict[str, str], by: tuple[str, ...] = ()) -> DataFrame:
    """Wide row per contact: per tag, the value with the greatest seq (even a null).

    One hash aggregate with a conditional arg-max per tag: the pivot is done
    during partial aggregation, so the shuffle carries one row per contact
    and task rather than one per value.
    """
    aggs = [F.max_by(F.struct(F.col("value").alias("v")),
                     F.when(F.col("tag") == F.lit(tag), F.col("seq"))).alias(name)
            for name, tag in tags.items()]
    return (tagged.where(F.col("tag").isin(list(tags.values())))
            .groupBy(*by, "contact_id").agg(*aggs)
            .select(*by, "contact_id", *[F.col(f"{name}.v").alias(name) for name in tags]))


def conform_leads(contacts: DataFrame, values: DataFrame, fields: DataFrame,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """CRM A lead table: one row per email key in the shared lead columns.

    Columns named in ``by``, such as a run id, keep several lead tables apart.
    """
    return leads_from_members(best_list_member(lead_rows(contacts), by), values, fields, by)


def leads_from_members(winners: DataFrame, values: DataFrame, fields: DataFrame,
                       by: tuple[str, ...] = ()) -> DataFrame:
    """Lead rows from one winning member per email (``email`` plus
    ``MEMBER_COLUMNS``) and the contacts' custom-field answers."""
    tags = dict(ANSWER_TAGS, custom_phone=PHONE_TAG)
    # Answers are reduced to one row per contact before the shuffle, so
    # joining them to the winning contacts moves one row per contact.
    answers = latest_answers(tagged_values(values, fields), tags, by)
    form = _list_lookup(LIST_FORMS)
    lead = winners.join(answers, [*by, "contact_id"], "left").select(
        *by, "email", "first_name", "last_name",
        F.coalesce("phone", "custom_phone").alias("phone"),
        *ANSWER_TAGS.keys(),
        F.lit(None).cast("string").alias("origin"),
        F.lit(None).cast("string").alias("lead_type"),
        F.lit(None).cast("string").alias("vat"),
        F.try_element_at(form, F.col("list_id")).alias("form"),
        F.lit(AGENCY).alias("agency"),
        F.lit(DEFAULT_ARM).alias("arm"))
    return lead.select(*by, *LEAD_COLUMNS)


def field_rejects(values: DataFrame, fields: DataFrame) -> DataFrame:
    """Field values whose field id is empty or not in the dictionary."""
    known = fields.select("field_id").distinct()
    unknown = values.where(F.col("field_id") != "").join(known, "field_id", "left_anti")
    empty = values.where(F.col("field_id") == "")
    cols = ["seq", "contact_id", "field_id", "value_id", "value"]
    return (empty.select(*cols, F.lit("empty_field_id").alias("reason"))
            .unionByName(unknown.select(*cols, F.lit("unknown_field_id").alias("reason"))))


def field_catalog(fields: DataFrame) -> DataFrame:
    """Tag to field id; the entry created first wins, ties to the smallest id."""
    rank = F.struct(F.col("created_at"), F.col("field_id").try_cast("decimal(38,0)"),
                    F.col("field_id"))
    return fields.groupBy("tag").agg(F.min_by("field_id", rank).alias("field_id"))


def remote_id_map(contacts: DataFrame, values: DataFrame,
                  channel_field: str = CHANNEL_FIELD_ID,
                  status_field: str = STATUS_FIELD_ID) -> DataFrame:
    """Email key to CRM A contact id and the value ids of its stored channel
    and status fields, over every list and before any staff filter."""
    ids = (contacts.withColumn("email", email_key("email"))
           .where(F.col("email").isNotNull())
           .groupBy("email").agg(F.max_by("contact_id", "seq").alias("contact_id")))
    stored = (values.where(F.col("field_id").isin(channel_field, status_field))
              .groupBy("contact_id").agg(
                  F.max_by("value_id", F.when(F.col("field_id") == channel_field, F.col("seq")))
                  .alias("channel_value_id"),
                  F.max_by("value_id", F.when(F.col("field_id") == status_field, F.col("seq")))
                  .alias("status_value_id")))
    return (ids.join(stored, "contact_id", "left")
            .select("email", "contact_id", "channel_value_id", "status_value_id"))


def webinar_members(contacts: DataFrame, domains=STAFF_DOMAINS_A) -> DataFrame:
    """Distinct email keys of the webinar list, staff excluded."""
    key = email_key("email")
    return (contacts.where(F.col("list_id") == WEBINAR_LIST)
            .where(~is_blank("email") & ~in_domains(key, domains))
            .select(key.alias("email")).distinct())

"""Declared schemas of the landed source tables and of the conformed tables.

Nothing is inferred: every reader passes one of these, so a column that a
source stops sending becomes a typed null instead of a schema change.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, TS = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CRMA_FIELDS = _struct(("field_id", S), ("tag", S), ("created_at", TS))

CRMA_CONTACTS = _struct(
    ("contact_id", S), ("list_id", I), ("seq", L), ("email", S),
    ("first_name", S), ("last_name", S), ("phone", S),
    ("added_at", TS), ("fetched_at", TS))

CRMA_FIELD_VALUES = _struct(
    ("contact_id", S), ("field_id", S), ("value_id", S), ("value", S),
    ("seq", L), ("updated_at", TS))

CRMB_CONTACTS = _struct(
    ("email", S), ("list_id", I), ("seq", L), ("crm_id", L),
    ("attributes", T.MapType(S, S, True)), ("modified_at", TS), ("fetched_at", TS))

ACCOUNTS = _struct(
    ("customer_id", S), ("username", S), ("nickname", S), ("company", S),
    ("customer_flag", S), ("sales_channel", S), ("subscription_date", S),
    ("expiration_date", S), ("renewal_date", S), ("seq", L))

CHANNEL_STATE = _struct(("email", S), ("sales_channel", S))

STATS_RESPONSES = _struct(("response_id", L), ("requested_at", TS), ("body", S))

ATTENDEES = _struct(
    ("event_id", L), ("email", S), ("vat", S), ("full_name", S), ("registered_at", TS))

DELIVERY_LOG = _struct(
    ("attempt_id", L), ("request_id", S), ("target", S), ("email", S),
    ("attempt", I), ("status_code", I), ("attempted_at", TS))

PRIOR_ARMS = _struct(("email", S), ("agency", S), ("arm", S), ("assigned_at", TS))

API_PAGES = _struct(
    ("page_id", L), ("run_id", L), ("source", S), ("list_id", I), ("page_offset", L),
    ("status_code", I), ("body", S), ("fetched_at", TS))

DETAIL_REPLIES = _struct(
    ("detail_id", L), ("run_id", L), ("contact_id", S), ("status_code", I), ("body", S), ("fetched_at", TS))

SOURCES: dict[str, T.StructType] = {
    "crma_fields": CRMA_FIELDS,
    "crma_contacts": CRMA_CONTACTS,
    "crma_field_values": CRMA_FIELD_VALUES,
    "crmb_contacts": CRMB_CONTACTS,
    "accounts": ACCOUNTS,
    "channel_state": CHANNEL_STATE,
    "stats_responses": STATS_RESPONSES,
    "attendees": ATTENDEES,
    "delivery_log": DELIVERY_LOG,
    "prior_arms": PRIOR_ARMS,
    "api_pages": API_PAGES,
    "detail_replies": DETAIL_REPLIES,
}

# Conformed lead table: the shared column set of both CRMs, in output order.
LEAD_COLUMNS = [
    "email", "first_name", "last_name", "phone",
    "role", "sector", "company_size", "education",
    "training_mode", "training_years", "ai_attitude",
    "origin", "lead_type", "vat", "form", "agency", "arm",
]
LEADS = _struct(*[(c, S) for c in LEAD_COLUMNS])

# Back-office accounts after typing.
ACCOUNT_COLUMNS = [
    "seq", "customer_id", "email", "company", "flag", "channel",
    "subscription_date", "expiration_date", "renewal_date",
]
DATE_COLUMNS = ["subscription_date", "expiration_date", "renewal_date"]

# Status snapshot written by the daily run.
SNAPSHOT = _struct(
    ("run_date", T.DateType()), ("email", S), ("agency", S), ("form", S),
    ("arm", S), ("status", S))

# Trial archive: one row per (email, agency) ever enrolled.
ARCHIVE = _struct(("email", S), ("agency", S), ("arm", S), ("assigned_at", TS))

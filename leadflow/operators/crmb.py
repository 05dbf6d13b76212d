"""CRM B: list members with a sparse attribute map per contact."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from leadflow.functions.arms import DEFAULT_ARM
from leadflow.functions.keys import STAFF_DOMAINS_B, email_key, in_domains, is_blank
from leadflow.schemas import LEAD_COLUMNS

AGENCY = "agency_b"
COMPLETE_LIST = 21
MISSING_LIST = 22
LIST_FORMS = [(COMPLETE_LIST, "complete"), (MISSING_LIST, "missing")]
# Attribute keys of the map, by conformed column.
ATTRIBUTE_KEYS = {
    "first_name": "FIRSTNAME",
    "last_name": "LASTNAME",
    "phone": "TELEFONO",
    "role": "QUALIFICA",
    "sector": "ATECO",
    "company_size": "IMPRESA",
    "education": "FORMAZIONE",
    "training_mode": "TIPO_FORMAZIONE",
    "training_years": "ANNI_FORMAZIONE_AZIENDA",
    "ai_attitude": "PENSIERO_SU_AI",
    "origin": "LEAD_ORIGIN",
    "lead_type": "TIPOLOGIA",
    "vat": "PARTITA_IVA",
}


def lead_rows(contacts: DataFrame, domains=STAFF_DOMAINS_B) -> DataFrame:
    key = email_key("email")
    return (contacts.where(~is_blank("email") & ~in_domains(key, domains))
            .withColumn("email_key", key))


def blank_email_rows(contacts: DataFrame) -> DataFrame:
    """Rows that have no usable email at all."""
    return contacts.where(is_blank("email"))


def membership(only: F.Column | None = None) -> list[F.Column]:
    """Aggregates ``in_complete``, ``in_missing`` and ``w`` (latest read overall).

    Rows where ``only`` is false are ignored (null inputs and orderings are
    skipped), so a group holding no such rows yields nulls throughout."""
    def gate(c: F.Column) -> F.Column:
        return c if only is None else F.when(only, c)
    latest = F.struct("seq", "list_id", "attributes")
    return [F.bool_or(gate(F.col("list_id") == COMPLETE_LIST)).alias("in_complete"),
            F.bool_or(gate(F.col("list_id") == MISSING_LIST)).alias("in_missing"),
            F.max_by(latest, gate(F.col("seq"))).alias("w")]


def members_per_key(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per email key: membership of both lists and the latest read overall."""
    return rows.groupBy(*by, "email_key").agg(*membership())


def conform_leads(contacts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """CRM B lead table: one row per email key; a key in both lists is dropped.

    Columns named in ``by``, such as a run id, keep several lead tables apart.
    """
    return leads_from_members(members_per_key(lead_rows(contacts), by), by)


def leads_from_members(per_key: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Lead rows from the per-key membership (``email_key``, ``in_complete``,
    ``in_missing``, ``w``); a key on both lists yields no lead."""
    forms = []
    for lid, name in LIST_FORMS:
        forms += [F.lit(lid), F.lit(name)]
    attrs = F.col("w.attributes")
    lead = (per_key.where(~(F.col("in_complete") & F.col("in_missing")))
            .select(*by, F.col("email_key").alias("email"),
                    *[F.try_element_at(attrs, F.lit(k)).alias(c) for c, k in ATTRIBUTE_KEYS.items()],
                    F.try_element_at(F.create_map(*forms), F.col("w.list_id")).alias("form"),
                    F.lit(AGENCY).alias("agency"),
                    F.lit(DEFAULT_ARM).alias("arm")))
    return lead.select(*by, *LEAD_COLUMNS)


def emails_in_both_lists(contacts: DataFrame) -> DataFrame:
    """Distinct email keys listed in both lists (no domain filter)."""
    key = email_key("email")
    return (contacts.where(F.col("email").isNotNull())
            .groupBy(key.alias("email"))
            .agg(F.bool_or(F.col("list_id") == COMPLETE_LIST).alias("a"),
                 F.bool_or(F.col("list_id") == MISSING_LIST).alias("b"))
            .where("a AND b").select("email"))

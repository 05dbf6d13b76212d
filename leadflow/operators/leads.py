"""Consolidated lead table and its data-quality views."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from leadflow.functions.keys import (STAFF_DOMAIN, TESTER_DOMAIN, email_domain, email_key,
                                     is_blank)
from leadflow.schemas import LEAD_COLUMNS


def consolidate(*sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Union per-agency lead tables; an email claimed by two agencies is withheld.

    Returns ``(leads, conflicts)``; conflicts holds (email, agencies) for the
    uniqueness report.
    """
    return split_groups(lead_groups(*sources))


def lead_groups(*sources: DataFrame) -> DataFrame:
    """One row per email of the union: how many sources claim it, their
    agencies and the candidate lead.  Each source already has one row per
    email, so a group holds at most one row per source.  Every lead column is an
    aggregate of its own: a report that needs few of them reads no more, and one
    without questionnaire answers never touches the custom fields.  A run that
    needs both the leads and the conflicts writes this once and splits the
    written rows.
    """
    union = sources[0]
    for other in sources[1:]:
        union = union.unionByName(other, allowMissingColumns=True)
    cols = [c for c in LEAD_COLUMNS if c != "email"]
    return union.groupBy("email").agg(
        F.count("*").alias("_n"),
        F.sort_array(F.collect_set("agency")).alias("agencies"),
        *[F.first(c).alias(c) for c in cols])


def split_groups(grouped: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(leads, conflicts)`` of ``lead_groups``: single claims and the rest."""
    leads = grouped.where(F.col("_n") == 1).select(*LEAD_COLUMNS)
    conflicts = grouped.where(F.col("_n") > 1).select("email", "agencies")
    return leads, conflicts


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union by name; a column missing from one input becomes null."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def contact_rows(crma_contacts: DataFrame, crmb_contacts: DataFrame) -> DataFrame:
    """Raw contact rows of both CRMs tagged with their source."""
    cols = ["seq", "list_id", "email"]
    return (crma_contacts.select(F.lit("crm_a").alias("source"), *cols)
            .unionByName(crmb_contacts.select(F.lit("crm_b").alias("source"), *cols)))


def rejects(crma_contacts: DataFrame, crmb_contacts: DataFrame) -> DataFrame:
    """Contact rows that cannot become leads, with the reason."""
    rows = contact_rows(crma_contacts, crmb_contacts)
    domain = email_domain(email_key("email"))
    staff = (domain == STAFF_DOMAIN) | ((F.col("source") == "crm_b") & (domain == TESTER_DOMAIN))
    reason = (F.when(is_blank("email"), F.lit("no_email"))
              .when(F.coalesce(staff, F.lit(False)), F.lit("staff_domain")))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("source", "seq", "list_id", "email", "reason"))


def duplicate_rows(crma_contacts: DataFrame, crmb_contacts: DataFrame) -> DataFrame:
    """Every source row of an email key that occurs in two or more rows.

    The per-key count and the first (source, seq) come from a hash aggregate
    joined back on the key, so a very frequent email never becomes one
    sorted window partition.
    """
    rows = (contact_rows(crma_contacts, crmb_contacts).where(~is_blank("email"))
            .withColumn("_key", email_key("email")))
    per_key = (rows.groupBy("_key")
               .agg(F.count("*").alias("_n"), F.min(F.struct("source", "seq")).alias("_first"))
               .where(F.col("_n") > 1))
    return (rows.join(per_key, "_key")
            .select("source", "seq", "email", "list_id",
                    (~((F.col("_first.source") == F.col("source"))
                       & (F.col("_first.seq") == F.col("seq")))).alias("surplus")))


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null count per column and the row count, from a single aggregate pass."""
    columns = columns or df.columns
    counts = df.agg(F.count("*").alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in columns]))
    return counts.select(stacked.alias("s"), "_rows").select(
        F.col("s.column_name").alias("column_name"),
        F.col("s.nulls").cast("long").alias("nulls"),
        F.col("_rows").cast("long").alias("rows"))


# Allowed questionnaire answers (exact text), in the order gaps are listed.
ALLOWED_ANSWERS = {
    "role": ["HR lead", "Manager (other)", "Founder", "Employee"],
    "sector": ["Services-Finance", "Services-IT", "Services-Advisory", "Services-Facilities",
               "Manufacturing", "Retail", "Public body", "Farming"],
    "company_size": ["1", "2-10", "11-100", "101-250", "251-500", ">500"],
    "education": ["Secondary school", "Bachelor", "Master", "Postgraduate", "Doctorate"],
    "training_mode": ["mostly classroom", "mostly online", "a mix of both"],
    "training_years": ["0", "1-5", ">5"],
    "ai_attitude": ["curious", "in favour", "worried"],
}
# Free-text sector answers are allowed when they start with this prefix.
SECTOR_FREE_TEXT_PREFIX = "Other: "


def answer_ok(column: str) -> F.Column:
    c = F.col(column)
    ok = c.isin(ALLOWED_ANSWERS[column])
    if column == "sector":
        ok = ok | c.startswith(SECTOR_FREE_TEXT_PREFIX)
    return F.coalesce(ok, F.lit(False))


def questionnaire_gaps(leads: DataFrame) -> DataFrame:
    """Per lead, the answers that are missing or not an allowed value."""
    gaps = F.array_compact(F.array(*[
        F.when(~answer_ok(c), F.lit(c)) for c in ALLOWED_ANSWERS]))
    return (leads.select("email", "agency", "form", gaps.alias("gaps"))
            .withColumn("n_gaps", F.size("gaps"))
            .where(F.col("n_gaps") > 0))

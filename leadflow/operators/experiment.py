"""Randomised trial: stable arm assignment, archive growth and audits.

An arm is a pure function of (seed, agency, email key), so it does not depend
on row order, partitioning, reruns or other leads.  Arms stored by earlier
runs always win over a new draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from leadflow.functions.arms import (ARMS, DEFAULT_SEED, DEFAULT_WEIGHTS, PROMO_ARMS,
                                     arm_from_unit, draw_unit)
from leadflow.functions.keys import STAFF_DOMAINS_B, email_key, in_domains


def stored_arms(prior: DataFrame) -> DataFrame:
    """The stored arm per (email key, agency): latest ``assigned_at``, ties to
    the greatest arm text."""
    return (prior.withColumn("email", email_key("email"))
            .groupBy("email", "agency")
            .agg(F.max_by("arm", F.struct("assigned_at", "arm")).alias("stored_arm")))


def drawn_arm(seed: int = DEFAULT_SEED, weights=DEFAULT_WEIGHTS, arms=ARMS) -> F.Column:
    return arm_from_unit(draw_unit(seed, F.col("agency"), F.col("email")), arms, weights)


def assign(pairs: DataFrame, stored: DataFrame, seed: int = DEFAULT_SEED,
           weights=DEFAULT_WEIGHTS) -> DataFrame:
    """Attach ``arm`` and ``source`` ('stored' or 'drawn') to (email, agency) rows."""
    return (pairs.join(stored, ["email", "agency"], "left")
            .withColumn("source", F.when(F.col("stored_arm").isNotNull(), F.lit("stored"))
                        .otherwise(F.lit("drawn")))
            .withColumn("arm", F.coalesce(F.col("stored_arm"), drawn_arm(seed, weights)))
            .drop("stored_arm"))


def archive_pairs(prior: DataFrame, leads: DataFrame, exclude_domains=STAFF_DOMAINS_B) -> DataFrame:
    """Distinct (email key, agency) of the stored archive and today's leads,
    with ``first_seen`` ('archive' or 'today') and ``in_sources``."""
    stored = (prior.select(email_key("email").alias("email"), "agency")
              .withColumn("_archived", F.lit(True)))
    today = leads.select("email", "agency").withColumn("_today", F.lit(True))
    pairs = (stored.unionByName(today, allowMissingColumns=True)
             .groupBy("email", "agency")
             .agg(F.bool_or(F.coalesce("_archived", F.lit(False))).alias("_archived"),
                  F.bool_or(F.coalesce("_today", F.lit(False))).alias("in_sources")))
    if exclude_domains:
        pairs = pairs.where(~in_domains("email", exclude_domains))
    return pairs.withColumn(
        "first_seen", F.when(F.col("_archived"), F.lit("archive")).otherwise(F.lit("today"))
    ).drop("_archived")


def withdrawn(prior: DataFrame, leads: DataFrame, exclude_domains=STAFF_DOMAINS_B) -> DataFrame:
    """Archived pairs whose email is no longer a lead of any agency."""
    stored = stored_arms(prior).where(~in_domains("email", exclude_domains))
    return (stored.join(leads.select("email"), "email", "left_anti")
            .select("email", "agency", F.col("stored_arm").alias("arm")))


def promo_eligible(df: DataFrame, arms=PROMO_ARMS) -> DataFrame:
    """Rows whose arm may receive a promotion."""
    return df.where(F.col("arm").isin(list(arms)))

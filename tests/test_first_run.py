"""A first run, before any trial archive was stored, starts from an empty one."""

import os

from pyspark.sql import functions as F

import oracle
from leadflow.plans import experiment, inputs
from leadflow.plans import outbox as outbox_plans

TABLES = ("crma_contacts", "crma_field_values", "crma_fields", "crmb_contacts")


def test_trial_enrolment_without_archive(spark, tmp_path):
    src = oracle.sf_dir("sf0.001")
    data = str(tmp_path / "landing")
    for name in TABLES:
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(
            os.path.join(data, f"{name}.parquet"))
    enrolled = experiment.trial_enrolment(spark, data, out_dir=str(tmp_path / "out"))
    leads = inputs.consolidated_leads(spark, data).where(
        ~F.split("email", "@").getItem(1).isin("team.example", "qa-tester.example"))
    got = sorted((r.email, r.agency) for r in enrolled.collect())
    assert got == sorted((r.email, r.agency) for r in leads.select("email", "agency").collect())
    assert enrolled.where(~F.col("in_sources")).count() == 0
    arms = experiment.assign_arms(spark, data)
    assert {r.source for r in arms.select("source").distinct().collect()} == {"drawn"}
    assert experiment.withdrawn_leads(spark, data).count() == 0
    # Nothing is blocked and nothing was requested before: every new lead is promoted.
    promos = outbox_plans.promo_requests(spark, data, out_dir=str(tmp_path / "promo"))
    assert sorted(r.email for r in promos.collect()) == sorted(
        r.email for r in outbox_plans.new_leads(spark, data).collect())

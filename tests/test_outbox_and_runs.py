"""Write-back batches, promotions, delivery outcomes and rerun safety."""

import json
import os

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

import oracle
from helpers import T0, frame
from leadflow.functions.arms import arm_from_unit, draw_unit
from leadflow.operators import delivery, outbox
from leadflow.plans import inputs, outbox as outbox_plans
from leadflow.streaming import jobs as streams


def _emails(spark, n):
    return spark.createDataFrame([(f"e{i:05d}@example.test",) for i in range(n)], "email string")


def test_fixed_size_batches_in_one_shard(spark):
    b = outbox.batch_rows(_emails(spark, 301), 150)
    sizes = sorted((r.batch_no, r["count"]) for r in b.groupBy("batch_no").count().collect())
    assert sizes == [(0, 150), (1, 150), (2, 1)]


@settings(max_examples=8, deadline=None)
@given(n=st.integers(0, 700), size=st.integers(1, 120))
def test_batches_lose_nothing_and_respect_the_cap(spark, n, size):
    rows = outbox.batch_rows(_emails(spark, n), size).collect()
    assert sorted(r.email for r in rows) == [f"e{i:05d}@example.test" for i in range(n)]
    per_batch = {}
    for r in rows:
        per_batch[r.batch_no] = per_batch.get(r.batch_no, 0) + 1
    assert all(c <= size for c in per_batch.values())
    assert sorted(per_batch) == list(range(len(per_batch)))
    assert sum(1 for c in per_batch.values() if c < size) <= 1


def test_arms_do_not_depend_on_partitioning(spark):
    df = _emails(spark, 2000).withColumn("agency", F.lit("agency_a"))
    arm = arm_from_unit(draw_unit(42, F.col("agency"), F.col("email")))
    a = {r.email: r.arm for r in df.select("email", arm.alias("arm")).collect()}
    b = {r.email: r.arm for r in df.repartition(7).select("email", arm.alias("arm")).collect()}
    assert a == b
    shares = {k: sum(1 for v in a.values() if v == k) / len(a) for k in set(a.values())}
    assert abs(shares["Business_Sales"] - 0.4) < 0.05 and abs(shares["Control"] - 0.2) < 0.05


def test_delivery_final_attempt_and_retry(spark):
    # A made-up attempt log: 429 then 204; 500 twice; a lone 404.
    log = [("r1", 1, 429), ("r1", 2, 204), ("r2", 2, 500), ("r2", 1, 500), ("r3", 1, 404)]
    rows = [{"attempt_id": i, "request_id": r, "target": "promotion", "email": f"{r}@example.test",
             "attempt": a, "status_code": c, "attempted_at": T0} for i, (r, a, c) in enumerate(log)]
    finals = delivery.final_attempts(frame(spark, "delivery_log", rows))
    rep = {r.outcome: (r.requests, r.attempts) for r in delivery.report(finals).collect()}
    assert rep == {"done": (1, 2), "network_error": (1, 2), "bad_email": (1, 1)}
    retry = [(r.request_id, r.next_attempt) for r in delivery.retry_outbox(finals).collect()]
    assert retry == [("r2", 3)]


def test_channel_backfill_only_unset(spark):
    state = spark.createDataFrame([("a@x.test", None), ("b@x.test", ""), ("c@x.test", "Sales"),
                                   ("d@x.test", " Sales"), ("C@x.test", "")], "email string, sales_channel string")
    keys = sorted(r.email for r in outbox.channel_keys(state, unset_only=True).collect())
    assert keys == ["a@x.test", "b@x.test", "c@x.test"]


def test_promotion_vat_as_text(spark):
    leads = spark.createDataFrame([("a@x.test", "01234567890"), ("b@x.test", None)],
                                  "email string, vat string")
    got = {r.email: r.vat for r in outbox.promotion_rows(leads, "P", "30").collect()}
    assert got == {"a@x.test": "01234567890", "b@x.test": ""}


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(oracle.data_root(), "sf0.001")


def test_missing_snapshot_empty_new_leads(spark, small_dir):
    # Before any contact arrived, every lead of the first day is new.
    assert outbox_plans.new_leads(spark, small_dir, run_date="2023-01-01").count() == 0


def test_stream_restart_repeats_nothing(spark, small_dir, tmp_path):
    out = str(tmp_path / "stream")
    first = streams.stream_new_leads(spark, small_dir, out_dir=out).count()
    again = streams.stream_new_leads(spark, small_dir, out_dir=out)
    assert again.count() == first == again.select("email").distinct().count()
    promoted = spark.read.parquet(f"{out}/promoted_emails").select("email")
    assert 0 < promoted.count() == promoted.distinct().count() <= first


def test_channel_key_flags_match_channel_keys(spark):
    state = spark.createDataFrame([("a@x.test", None), ("b@x.test", ""), ("c@x.test", "Sales"),
                                   ("d@x.test", " Sales"), ("C@x.test", ""), ("d@x.test", "Sales")],
                                  "email string, sales_channel string")
    flags = outbox.channel_key_flags(state).collect()
    assert sorted(r.email for r in flags) == sorted(r.email for r in outbox.channel_keys(state).collect())
    assert (sorted(r.email for r in flags if r.unset)
            == sorted(r.email for r in outbox.channel_keys(state, unset_only=True).collect()))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_combined_field_updates_equal_status_plus_channel(spark, sf):
    data = oracle.sf_dir(sf)
    classified = inputs.classified(spark, data)
    both = outbox_plans.crma_field_updates(spark, data, classified)
    apart = (outbox_plans.status_updates(spark, data, classified).drop("use_defaults")
             .unionByName(outbox_plans.channel_backfill(spark, data, classified)))
    assert both.columns == apart.columns
    assert oracle.rows_of_spark(both) == oracle.rows_of_spark(apart)
    assert both.count() > 0

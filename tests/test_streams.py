"""Incremental jobs over tables that grow between runs.

Contact tables are landed as folders; their rows arrive in two drops (split
by ``seq`` parity, so one email's rows span micro-batches).  After each
drain the streamed status table must equal the batch classification of the
rows landed so far, and draining again without new files changes nothing.
"""

import os

import pytest
from pyspark.sql import functions as F

import oracle
from leadflow.plans import funnel as funnel_plans
from leadflow.streaming import jobs as streams

GROWING = ("crma_contacts", "crmb_contacts")
STATIC = ("crma_field_values", "crma_fields", "accounts")


def _land(spark, src_dir, dst_dir, part):
    for name in GROWING:
        rows = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
        (rows.where(F.col("seq") % 2 == part).coalesce(1).write.mode("append")
         .parquet(os.path.join(dst_dir, f"{name}.parquet")))


def _rows(df):
    return sorted(tuple(r) for r in df.select("email", "agency", "status").collect())


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_stream_funnel_follows_growing_tables(spark, sf, tmp_path):
    src = oracle.sf_dir(sf)
    data = str(tmp_path / "landing")
    for name in STATIC:
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(
            os.path.join(data, f"{name}.parquet"))
    out = str(tmp_path / "stream")

    _land(spark, src, data, 0)
    first = _rows(streams.stream_funnel(spark, data, out_dir=out))
    assert first == _rows(funnel_plans.classify_leads(spark, data))

    _land(spark, src, data, 1)
    grown = _rows(streams.stream_funnel(spark, data, out_dir=out))
    assert grown == _rows(funnel_plans.classify_leads(spark, data))
    assert grown == _rows(funnel_plans.classify_leads(spark, src))
    assert first != grown

    assert _rows(streams.stream_funnel(spark, data, out_dir=out)) == grown


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_arrival_streams_over_growing_tables(spark, sf, tmp_path):
    src = oracle.sf_dir(sf)
    data = str(tmp_path / "landing")
    for name in STATIC + ("prior_arms",):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(
            os.path.join(data, f"{name}.parquet"))
    new_out, enrol_out = str(tmp_path / "new"), str(tmp_path / "enrol")
    for part in (0, 1):
        _land(spark, src, data, part)
        emitted = streams.stream_new_leads(spark, data, out_dir=new_out)
        archive = streams.stream_enrolment(spark, data, out_dir=enrol_out)

    con = oracle.duck(src)
    want = {r[0] for r in con.execute(streams.STREAM_NEW_LEADS_SQL).fetchall()}
    got = [r.email for r in emitted.select("email").collect()]
    assert len(got) == len(set(got)) and set(got) == want
    promos = [r.email for r in spark.read.parquet(f"{new_out}/request_emails").collect()]
    blocked = {r[0] for r in con.execute("SELECT lower(trim(email)) FROM prior_arms WHERE arm IN ('Control', 'Test')").fetchall()}
    assert len(promos) == len(set(promos)) and set(got) - blocked <= set(promos) <= set(got)
    oracle.assert_same(archive, con, streams.STREAM_ENROLMENT_SQL)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_user_stats_stream_over_growing_replies(spark, sf, tmp_path):
    # Replies land in two drops split at a request time, so every reply of the
    # first drop precedes (in document order) every reply of the second.
    from leadflow.plans import engagement as engagement_plans
    src = oracle.sf_dir(sf)
    data = str(tmp_path / "landing")
    replies = spark.read.parquet(os.path.join(src, "stats_responses.parquet"))
    times = sorted(r[0] for r in replies.select("requested_at").distinct().collect() if r[0] is not None)
    assert len(times) > 1
    cut = times[len(times) // 2]
    out = str(tmp_path / "users")
    kept = ["email", "training_points", "last_session_points", "total_correct_answers"]
    for drop in (F.col("requested_at") < cut, ~(F.col("requested_at") < cut) | F.col("requested_at").isNull()):
        replies.where(drop).coalesce(1).write.mode("append").parquet(
            os.path.join(data, "stats_responses.parquet"))
        got = streams.stream_user_stats(spark, data, out_dir=out)
    want = engagement_plans.user_stats_flat(spark, src).select(*kept)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    emails = [r.email for r in got.select("email").collect()]
    assert len(emails) == len(set(emails))
    again = streams.stream_user_stats(spark, data, out_dir=out)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in got.collect())

"""Write-back batch jobs: population, batch rules and one request per batch.

The rows (apart from ``batch_no``) must equal the population SQL; batches
are numbered from 0 without gaps, hold at most the cap, every key appears
once, only the last batch can be short, and the outbox holds exactly one
request per batch whose body lists exactly that batch's emails.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

import oracle
from leadflow.plans import outbox as outbox_plans


def _check_batches(spark, rows, cap):
    sizes = {r.batch_no: r["count"] for r in rows.groupBy("batch_no").count().collect()}
    assert sorted(sizes) == list(range(len(sizes)))
    assert all(0 < n <= cap for n in sizes.values())
    assert all(sizes[k] == cap for k in range(len(sizes) - 1))
    assert rows.count() == rows.select("email").distinct().count()
    return sizes


def _requests(spark, out, target):
    box = spark.read.parquet(os.path.join(out, "outbox")).where(F.col("target") == target)
    return {r.batch_no: json.loads(r.body) for r in box.collect()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_attribute_batches(spark, sf, tmp_path):
    data_dir, out = oracle.sf_dir(sf), str(tmp_path / "out")
    rows = outbox_plans.crmb_attribute_batches(spark, data_dir, out_dir=out)
    oracle.assert_same(rows.drop("batch_no"), oracle.duck(data_dir),
                       outbox_plans.CRMB_ATTRIBUTE_POPULATION_SQL)
    sizes = _check_batches(spark, rows, outbox_plans.ATTRIBUTE_BATCH)
    requests = _requests(spark, out, "crm_b_attributes")
    assert set(requests) == set(sizes)
    by_batch = {}
    for r in rows.collect():
        by_batch.setdefault(r.batch_no, set()).add((r.email, r.channel, r.status))
    for no, body in requests.items():
        sent = {(c["email"], c["attributes"]["Channel"], c["attributes"]["Status"])
                for c in body["contacts"]}
        assert sent == by_batch[no]


@pytest.mark.parametrize("sf,cap", [("sf0.01", outbox_plans.REMOVAL_BATCH), ("odd", 7)])
def test_list_removal_batches(spark, sf, cap, tmp_path):
    data_dir, out = oracle.sf_dir(sf), str(tmp_path / "out")
    rows = outbox_plans.crmb_list_removals(spark, data_dir, size=cap, out_dir=out)
    oracle.assert_same(rows.drop("batch_no"), oracle.duck(data_dir),
                       outbox_plans.CRMB_LIST_REMOVAL_POPULATION_SQL)
    sizes = _check_batches(spark, rows, cap)
    requests = _requests(spark, out, "crm_b_list_removal")
    assert set(requests) == set(sizes)
    by_batch = {}
    for r in rows.collect():
        by_batch.setdefault(r.batch_no, set()).add(r.email)
    for no, body in requests.items():
        assert set(body["emails"]) == by_batch[no]

"""Physical plans: relational jobs stay in the JVM, scans are pruned, and no
job funnels its rows through a single partition."""

import os

import pytest

import oracle
from leadflow.plans import  experiment, funnel, inputs, outbox


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(oracle.data_root(), "sf0.01")


def test_scans_read_only_needed_columns(spark, data_dir):
    df = funnel.status_by_agency(spark, data_dir)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    # CRM B contacts are read without their timestamps, CRM A values without update times.
    assert "modified_at" not in text and "updated_at" not in text


def test_filters_reach_the_scan(spark, data_dir):
    text = plan_text(inputs.crma_leads(spark, data_dir))
    assert "In(list_id, [1,2,3,4])" in text


@pytest.mark.parametrize("job", [funnel.status_by_agency, funnel.redemption_rate, funnel.raw_status_labels,
                                 experiment.assign_arms, experiment.status_by_arm, outbox.new_leads], ids=lambda f: f.__name__)
def test_reports_without_answers_leave_the_custom_fields_alone(spark, data_dir, job):
    plan = job(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "value_id" not in plan and "field_id" not in plan

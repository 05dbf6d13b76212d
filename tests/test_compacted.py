"""Stream tables that are merged now and then: same rows, whatever the batches and merges."""

import pytest
from pyspark.sql import functions as F

import oracle
from leadflow.operators.accounts import latest_candidates
from leadflow.plans import accounts as plans
from leadflow.schemas import SOURCES
from leadflow.streaming import jobs as streams
from leadflow.streaming.compacted import CompactedTable
from helpers import account, frame


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("merge_every", [1, 2, 100])
def test_latest_accounts_follow_the_exports(spark, tmp_path, merge_every):
    src, data = oracle.sf_dir("odd"), str(tmp_path / "landing")
    landed = spark.read.parquet(f"{src}/accounts.parquet")
    # The newest rows come first, and the last drop repeats the second one.
    for part in (2, 1, 0, 1):
        landed.where(F.col("seq") % 3 == part).coalesce(1).write.mode("append").parquet(f"{data}/accounts.parquet")
        got = streams.stream_latest_accounts(spark, data, str(tmp_path / "out"), merge_every)
        assert rows(got) == rows(plans.latest_accounts(spark, data))
    assert rows(got) == rows(plans.latest_accounts(spark, src))


def latest(table):
    from leadflow.operators.accounts import conform_accounts, latest_per_customer
    return {r.customer_id: r.seq for r in latest_per_customer(conform_accounts(table.rows())).collect()}


def test_a_late_copy_can_still_change_the_latest(spark, tmp_path):
    table = CompactedTable(spark, str(tmp_path), SOURCES["accounts"], latest_candidates, merge_every=1)
    # Two records of one day: the copy of "a" read as 20 was first read as 5, so "b" is the later one.
    table.add(frame(spark, "accounts", [account(20, "a@x.example", "Business", customer="c"),
                                        account(10, "b@x.example", "Business", customer="c"),
                                        account(7, "n@x.example", "Business", customer=None) | {"customer_id": None}]), 0)
    assert latest(table) == {"c": 20, None: 7}
    table.add(frame(spark, "accounts", [account(5, "a@x.example", "Business", customer="c")]), 1)
    assert latest(table) == {"c": 10, None: 7}


def test_merged_batches_are_not_read_again_and_stopped_merges_do_not_count(spark, tmp_path):
    table = CompactedTable(spark, str(tmp_path), SOURCES["accounts"], latest_candidates, merge_every=2)
    for n in range(5):
        table.add(frame(spark, "accounts", [account(n, f"u{n}@x.example", "Business")]), n)
    assert table.merged_up_to() == 3
    read = table.rows().inputFiles()
    assert read and all("/base/upto=3/" in f or "/newer/after=3/" in f for f in read)

    # A merge that stopped half way leaves a folder without the mark of a complete write.
    (tmp_path / "base" / "upto=4").mkdir()
    assert table.merged_up_to() == 3 and len(latest(table)) == 5
    for n in (3, 4):  # delivered again after a restart
        table.add(frame(spark, "accounts", [account(n, f"u{n}@x.example", "Business")]), n)
    assert latest(table) == {f"c{n}": n for n in range(5)}

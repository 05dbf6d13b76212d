"""Intermediate tables: what they hold and how they are joined."""

from leadflow.llm.storage import bucketed


def test_bucketed_tables_are_not_shuffled_again(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (None, "b"), (3, "c")]
    table = bucketed(spark.createDataFrame(rows, "id long, text string"), "id")
    assert sorted(map(tuple, table.collect()), key=str) == sorted(rows, key=str)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("stored_")]

    other = spark.createDataFrame([(1, 10), (2, 20), (None, 30)], "id long, n long")
    joined = table.join(other.hint("merge"), "id")
    assert sorted(map(tuple, joined.collect()), key=str) == [(1, "a", 10), (1, "a", 10), (2, None, 20)]
    plan = joined._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1

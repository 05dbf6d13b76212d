"""Dated tables hold exactly the last run's rows, also when it had none."""

from leadflow.plans import outbox, publish


def test_an_empty_rerun_replaces_the_earlier_rows(spark, tmp_path):
    rows, path = spark.createDataFrame([("a@x.test",)], "email string"), str(tmp_path / "table")
    for df, count in ((rows.limit(0), 0), (rows, 1), (rows.limit(0), 0)):
        publish.write_table(df, path, "2025-07-01")
        assert publish.read_table(spark, path, "2025-07-01").count() == count
    publish.write_table(rows, path, "2025-07-02")
    assert publish.read_table(spark, path, "2025-07-01").count() == 0


def test_a_segment_that_becomes_empty_keeps_no_rows(spark, tmp_path, monkeypatch):
    found = spark.createDataFrame([("new", "a@x.test", None), ("all", "a@x.test", None)],
                                  "segment string, email string, status string")
    for name in ("reported", ):
        monkeypatch.setattr(outbox.inputs, name, lambda *args: None)
    monkeypatch.setattr(outbox, "new_lead_rows", lambda *args: None)
    for segments in ({"new", "all"}, {"all"}, set()):
        monkeypatch.setattr(outbox, "segments", lambda *args: found.where(found.segment.isin(list(segments) or [""])))
        result = outbox.segment_exports(spark, "unused", out_dir=str(tmp_path / "segments"))
        assert {r.segment for r in result.collect()} == segments

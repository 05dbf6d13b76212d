"""Engagement parsing and distribution rules on made-up replies."""

import json

import pytest

from helpers import T0, frame
from leadflow.operators import engagement as eng


def record(email, points, correct=None, badges=None):
    return {"user": {"Email": email, "Name": "N", "Surname": "S"},
            "stats": {"trainingPoints": points, "totalCorrectAnswers": correct,
                      "badges": badges or {}}}


def replies(spark, *bodies):
    rows = [{"response_id": i, "requested_at": T0, "body": b} for i, b in enumerate(bodies)]
    return frame(spark, "stats_responses", rows)


def test_first_record_in_document_order(spark):
    # Keys out of numeric order, and a message entry between them.
    body = ('{"1": ' + json.dumps(record("a@example.test", 5)) + ', "message": "ok", "0": '
            + json.dumps(record("A@example.test", 9)) + "}")
    users = eng.user_stats(replies(spark, body)).collect()
    assert [(u.email, u.training_points) for u in users] == [("a@example.test", 5)]


def test_not_an_object_is_quarantined(spark):
    df = replies(spark, "[1, 2]", "{not json", json.dumps({"message": None}))
    assert eng.invalid_replies(df).count() == 2
    assert eng.user_stats(df).count() == 0


def test_badges_and_absent_stats(spark):
    body = json.dumps({"7": {"user": {"Email": "b@example.test"},
                             "stats": {"badges": {"Eloquence": "2", "Early Bird": "1"}}}})
    u = eng.user_stats(replies(spark, body)).first()
    assert u.badge_eloquence == "2" and u.badge_sessions is None and u.training_points is None


SCORES = [0, 0, 100, 200, 250, 400, 999, 1000]


def users_with(spark, scores):
    rows = [(f"u{i}@example.test", s, s) for i, s in enumerate(scores)]
    return spark.createDataFrame(rows, "email string, training_points long, total_correct_answers long")


def test_histogram_left_closed(spark):
    h = eng.histogram(eng.scores(users_with(spark, SCORES))).orderBy("bin").collect()
    assert [r.users for r in h] == [3, 2, 1, 0, 2]
    assert h[-1].upper == 1000.0 and sum(r.percent for r in h) == pytest.approx(100.0)


def test_bin_stats_right_closed(spark):
    b = eng.bin_stats(users_with(spark, SCORES)).orderBy("bin").collect()
    assert [r.users for r in b] == [2, 2, 0, 0, 2]
    assert [r.mean_points for r in b] == [150.0, 325.0, 0.0, 0.0, 999.5]


@pytest.mark.parametrize("scores", [[], [0, 0]])
def test_no_distribution_rows_without_positive_scores(spark, scores):
    users = users_with(spark, scores) if scores else users_with(spark, [1]).limit(0)
    assert eng.histogram(eng.scores(users)).count() == 0
    assert eng.bin_stats(users).count() == 0


def test_density_integrates_to_one(spark):
    d = eng.density(eng.scores(users_with(spark, SCORES))).orderBy("j").collect()
    assert len(d) == 200
    step = d[1].x - d[0].x
    # The grid covers [min, max]; most of the mass of this sample lies inside it.
    assert 0.6 < sum(r.density for r in d) * step < 1.0


def test_quantile_ranks_within_tolerance(spark):
    scores = [(i * 7919) % 1000 for i in range(5000)]
    q = eng.quantiles(eng.scores(users_with(spark, scores))).collect()
    ordered = sorted(scores)
    n = len(scores)
    for r in q:
        ranks = [i + 1 for i, v in enumerate(ordered) if v == r.value]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= 0.01 * n
        assert r.users == n


def test_leaderboard_ties_by_email_and_top_k(spark):
    users = users_with(spark, [5, 7, 7, None]).withColumn("name", eng.F.lit("n")).withColumn(
        "surname", eng.F.lit("s"))
    full = [(r.rank, r.email, r.score) for r in eng.leaderboard(users).orderBy("rank").collect()]
    assert full == [(1, "u1@example.test", 7), (2, "u2@example.test", 7),
                    (3, "u0@example.test", 5), (4, "u3@example.test", 0)]
    top = [(r.rank, r.email) for r in eng.leaderboard(users, k=2).orderBy("rank").collect()]
    assert top == [(1, "u1@example.test"), (2, "u2@example.test")]

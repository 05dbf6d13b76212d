"""Engagement jobs over the stats service replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadflow.functions.numeric import clip, rescale
from leadflow.operators import engagement as ops
from leadflow.plans import inputs
from leadflow.plans.inputs import DEFAULT_AS_OF
from leadflow.session import output_dir
from leadflow.sources import files
from leadflow.sources.tables import read_source


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.user_stats(read_source(spark, data_dir, "stats_responses"))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.scores(_users(spark, data_dir))


def user_stats_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 22-column stats row per user: the user's first record in document order."""
    return _users(spark, data_dir).select(*ops.FLAT_COLUMNS)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's correct answers against those that their training points lead one to expect."""
    answers, expected = F.col("last_session_correct_answers"), rescale(F.col("training_points"), (0, 1000), (0, 5))
    return (_users(spark, data_dir).where(F.col("training_points").isNotNull())
            .select("email", clip(F.col("training_points"), 0, 1000).alias("points"), expected.alias("expected_answers"),
                    answers.alias("answers"), (answers - expected).alias("gap")))


def leaderboard(spark: SparkSession, data_dir: str, metric: str = "training_points",
                k: int | None = None) -> DataFrame:
    """Users ranked by a score, highest first, ties by email."""
    return ops.leaderboard(_users(spark, data_dir), metric, k)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.summary(_scored(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.histogram(_scored(spark, data_dir))


def score_bin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bin_stats(_users(spark, data_dir))


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.density(_scored(spark, data_dir))


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.quantiles(_scored(spark, data_dir))


def badge_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.badge_levels(_users(spark, data_dir))


def engagement_by_status(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Engagement per funnel status and agency."""
    return ops.by_status(_users(spark, data_dir), inputs.reported(spark, data_dir, as_of))


def engagement_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole engagement run.

    Quarantines replies that are not JSON objects, materialises the user
    table once, writes the leaderboard and the summary, histogram, bin and
    density tables, and returns the leaderboard as written.
    """
    root = output_dir(spark, "engagement_report", data_dir, out_dir)
    responses = read_source(spark, data_dir, "stats_responses")
    files.write_json(ops.invalid_replies(responses), f"{root}/rejected_replies")
    users_path = f"{root}/users"
    ops.user_stats(responses).write.mode("overwrite").parquet(users_path)
    users = spark.read.parquet(users_path)
    scored = ops.scores(users)
    ops.leaderboard(users).write.mode("overwrite").parquet(f"{root}/leaderboard")
    ops.summary(scored).write.mode("overwrite").parquet(f"{root}/summary")
    ops.histogram(scored).write.mode("overwrite").parquet(f"{root}/histogram")
    ops.bin_stats(users).write.mode("overwrite").parquet(f"{root}/bin_stats")
    ops.density(scored).write.mode("overwrite").parquet(f"{root}/density")
    return spark.read.parquet(f"{root}/leaderboard")


def _badge_sql(name: str) -> str:
    return f"v->>'$.stats.badges.\"{name}\"'"


USER_STATS_CTE_SQL = """
rec AS (
  SELECT r.response_id, r.requested_at, k.pos, json_extract(r.body, '$."' || k.key || '"') AS v
  FROM stats_responses r, unnest(json_keys(r.body)) WITH ORDINALITY AS k(key, pos)
  WHERE k.key <> 'message'),
flat AS (
  SELECT lower(trim(v->>'$.user.Email')) AS email, v->>'$.user.Name' AS name,
    v->>'$.user.Surname' AS surname,
""" + ",\n".join(
    f"    TRY_CAST(v->>'$.stats.{src}' AS {'TIMESTAMP' if name == 'training_session_last_date' else ('VARCHAR' if t == ops.S else 'BIGINT')}) AS {name}"
    for src, t, name in ops.STATS_FIELDS) + ",\n" + ",\n".join(
    f"    {_badge_sql(b)} AS {c}" for b, c in ops.BADGES.items()) + """,
    requested_at, response_id, pos
  FROM rec),
user_stats_flat AS (
  SELECT * EXCLUDE (rn, requested_at, response_id, pos) FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY requested_at, response_id, pos) AS rn
    FROM flat WHERE email IS NOT NULL) WHERE rn = 1),
scored AS (SELECT *, coalesce(training_points, 0) AS score FROM user_stats_flat)"""


def _stats_sql(select: str) -> str:
    return f"WITH {USER_STATS_CTE_SQL}\n{select}"


USER_STATS_FLAT_SQL = _stats_sql(f"SELECT {', '.join(ops.FLAT_COLUMNS)} FROM user_stats_flat")

LEADERBOARD_SQL = _stats_sql(
    "SELECT row_number() OVER (ORDER BY score DESC, email) AS rank, email, name, surname, score "
    "FROM scored")

ENGAGEMENT_REPORT_SQL = LEADERBOARD_SQL

SCORE_SUMMARY_SQL = _stats_sql("""
SELECT count(*) AS users, count(*) FILTER (WHERE score = 0) AS zero_scores,
  round_even(100.0 * count(*) FILTER (WHERE score = 0) / nullif(count(*), 0), 2) AS zero_percent,
  min(score) AS min_score, max(score) AS max_score FROM scored""")

SCORE_HISTOGRAM_SQL = _stats_sql("""
, m AS (SELECT max(score) AS m, count(*) AS total FROM scored),
b AS (SELECT least(floor(score * 5 / m.m) + 1, 5)::INTEGER AS bin, count(*) AS users
      FROM scored, m WHERE m.m > 0 AND score >= 0 GROUP BY 1)
SELECT g.bin::INTEGER AS bin, (g.bin - 1) * m.m / 5.0 AS lower, g.bin * m.m / 5.0 AS upper,
  coalesce(b.users, 0) AS users, 100.0 * coalesce(b.users, 0) / m.total AS percent
FROM m, generate_series(1, 5) g(bin) LEFT JOIN b ON b.bin = g.bin WHERE m.m > 0""").replace(
    "\n\n, m AS", ",\nm AS")

SCORE_BIN_STATS_SQL = _stats_sql("""
, m AS (SELECT max(score) AS m FROM scored),
b AS (SELECT ceil(score * 5 / m.m)::INTEGER AS bin, count(*) AS users, avg(score) AS mean_points,
        avg(total_correct_answers) AS mean_correct
      FROM scored, m WHERE m.m > 0 AND score > 0 GROUP BY 1)
SELECT g.bin::INTEGER AS bin, coalesce(b.users, 0) AS users,
  CASE WHEN b.users IS NULL THEN 0.0 ELSE b.mean_points END AS mean_points,
  CASE WHEN b.users IS NULL THEN 0.0 ELSE b.mean_correct END AS mean_correct
FROM m, generate_series(1, 5) g(bin) LEFT JOIN b ON b.bin = g.bin WHERE m.m > 0""").replace(
    "\n\n, m AS", ",\nm AS")

SCORE_DENSITY_SQL = _stats_sql("""
, s AS (SELECT count(*) AS n, stddev_samp(score) AS sd, min(score) AS lo, max(score) AS hi FROM scored),
g AS (SELECT j::INTEGER AS j, lo + j * (hi - lo) / 199.0 AS x, sd * pow(n, -0.2) AS h, n
      FROM s, generate_series(0, 199) t(j) WHERE n >= 2 AND sd > 0)
SELECT g.j, g.x, sum(exp(-pow((g.x - sc.score) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g, scored sc GROUP BY g.j, g.x, g.n, g.h""").replace("\n\n, s AS", ",\ns AS")

BADGE_LEVELS_SQL = _stats_sql("""
SELECT badge, level, count(*) AS users FROM (
""" + "\n  UNION ALL ".join(
    f"SELECT '{b}' AS badge, {c} AS level FROM user_stats_flat" for b, c in ops.BADGES.items())
    + ") WHERE level IS NOT NULL GROUP BY badge, level")

ENGAGEMENT_BY_STATUS_SQL = (
    f"WITH {inputs.ACCOUNTS_CTE_SQL},{inputs.leads_cte_sql()},{inputs.classified_cte_sql()},"
    f"{USER_STATS_CTE_SQL}\n"
    "SELECT c.agency, c.status, count(*) AS users, avg(s.score) AS mean_points, "
    "count(*) FILTER (WHERE s.score = 0) / count(*) AS zero_share, "
    "avg(s.sessions_completed) AS mean_sessions "
    "FROM scored s JOIN classified c USING (email) WHERE c.status <> 'Unclassified' "
    "GROUP BY c.agency, c.status")

SCORE_CALIBRATION_SQL = _stats_sql("""
SELECT email, greatest(0, least(1000, training_points)) AS points,
  greatest(0, least(1000, training_points)) * 0.005::DOUBLE AS expected_answers, last_session_correct_answers AS answers,
  last_session_correct_answers - greatest(0, least(1000, training_points)) * 0.005::DOUBLE AS gap
FROM user_stats_flat WHERE training_points IS NOT NULL""")

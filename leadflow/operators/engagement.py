"""Engagement statistics: flatten service replies, rank users, score distribution."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F, types as T

from leadflow.functions.jsonx import explode_keyed_json, is_json_object
from leadflow.functions.keys import email_key
from leadflow.functions.numeric import percent
from leadflow.operators.ordering import with_position

USER = T.StructType([T.StructField(n, T.StringType()) for n in
                     ["Email", "Name", "Surname", "Nickname", "Username"]])
L, S = T.LongType(), T.StringType()
# Stats of one user as the service sends them (camelCase), with our column names.
STATS_FIELDS = [
    ("trainingPoints", L, "training_points"),
    ("trainingSessionLastDate", S, "training_session_last_date"),
    ("sessionsCompleted", L, "sessions_completed"),
    ("sessionsDropped", L, "sessions_dropped"),
    ("chattingTimeHours", L, "chatting_hours"),
    ("chattingTimeMinutes", L, "chatting_minutes"),
    ("chattingTimeSeconds", L, "chatting_seconds"),
    ("numberOfEarnedBadges", L, "earned_badges"),
    ("lastUnlockedPath", S, "last_unlocked_path"),
    ("numberOfUnlockedPaths", L, "unlocked_paths"),
    ("daysSinceLastSession", L, "days_since_last_session"),
    ("lastSessionPoints", L, "last_session_points"),
    ("lastSessionCorrectAnswers", L, "last_session_correct_answers"),
    ("totalCorrectAnswers", L, "total_correct_answers"),
]
STATS = T.StructType([T.StructField(n, t) for n, t, _ in STATS_FIELDS]
                     + [T.StructField("correctAnswers", T.DoubleType()),
                        T.StructField("badges", T.MapType(S, S))])
RECORD = T.StructType([T.StructField("user", USER), T.StructField("stats", STATS)])
# Badges reported per user, with their column names.
BADGES = {"Eloquence": "badge_eloquence", "Sessions": "badge_sessions",
          "Activity": "badge_activity", "Top Performance": "badge_top_performance",
          "Perfectionism": "badge_perfectionism"}

FLAT_COLUMNS = (["email", "name", "surname"] + [c for _, _, c in STATS_FIELDS]
                + list(BADGES.values()))


def reply_records(responses: DataFrame) -> DataFrame:
    """One row per user record of every reply, with its document position."""
    entries = explode_keyed_json(responses, "body", keep=("response_id", "requested_at"))
    return entries.withColumn("rec", F.from_json("value", RECORD))


def invalid_replies(responses: DataFrame) -> DataFrame:
    """Replies whose body is not a JSON object."""
    return responses.where(~is_json_object("body"))


def flatten(records: DataFrame) -> DataFrame:
    """22 flat columns per record (plus its document order key)."""
    stats = F.col("rec.stats")
    cols = [email_key(F.col("rec.user.Email")).alias("email"),
            F.col("rec.user.Name").alias("name"), F.col("rec.user.Surname").alias("surname")]
    for src, _, name in STATS_FIELDS:
        c = stats[src]
        if name == "training_session_last_date":
            c = F.try_to_timestamp(c)
        cols.append(c.alias(name))
    cols += [F.try_element_at(stats["badges"], F.lit(b)).alias(c) for b, c in BADGES.items()]
    order = F.struct("requested_at", "response_id", "pos").alias("_order")
    return records.select(order, *cols).where(F.col("email").isNotNull())


def first_per_user(flat: DataFrame) -> DataFrame:
    """Each user's first record in document order (replies by request time and
    id, entries as written).  A hash aggregate, so a user repeated across
    many replies is combined map-side."""
    cols = [c for c in FLAT_COLUMNS if c != "email"]
    return (flat.groupBy("email").agg(F.min_by(F.struct(*cols), F.col("_order")).alias("r"))
            .select("email", *[F.col(f"r.{c}").alias(c) for c in cols]))


def user_stats(responses: DataFrame) -> DataFrame:
    return first_per_user(flatten(reply_records(responses)))


def scores(users: DataFrame, metric: str = "training_points") -> DataFrame:
    """Per user the score, a missing value counting as 0."""
    return users.withColumn("score", F.coalesce(F.col(metric), F.lit(0)).cast("long"))


def leaderboard(users: DataFrame, metric: str = "training_points", k: int | None = None) -> DataFrame:
    """Users by score descending, ties by email; rank is the 1-based position."""
    scored = scores(users, metric).select("email", "name", "surname", "score")
    order = [F.col("score").desc(), F.col("email").asc()]
    if k is not None:
        # Top-k: each task keeps its k best rows before the single final merge.
        top = scored.orderBy(*order).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    else:
        ranked = with_position(scored, order, name="rank")
    return ranked.select("rank", "email", "name", "surname", "score")


def summary(scored: DataFrame) -> DataFrame:
    agg = scored.agg(F.count("*").alias("users"),
                     F.count_if(F.col("score") == 0).alias("zero_scores"),
                     F.min("score").alias("min_score"), F.max("score").alias("max_score"))
    return agg.select("users", "zero_scores",
                      percent(F.col("zero_scores"), F.col("users")).alias("zero_percent"),
                      "min_score", "max_score")


def _value_counts(scored: DataFrame) -> DataFrame:
    """Users per distinct score: the distribution work below runs on this
    aggregate, whose size is bounded by the number of distinct scores."""
    return scored.groupBy("score").agg(F.count("*").alias("n"))


def histogram(scored: DataFrame, bins: int = 5) -> DataFrame:
    """Share of users in equal bins over [0, max], closed on the left, the
    maximum in the last bin; empty bins included; no rows when max is 0."""
    counts = _value_counts(scored)
    top = scored.agg(F.max("score")).scalar()
    total = scored.agg(F.count("*")).scalar()
    # Integer arithmetic: (b-1)*m/n <= s < b*m/n  <=>  b = floor(n*s/m) + 1.
    binned = (counts.where((F.col("score") >= 0) & (top > 0))
              .withColumn("bin", F.least(F.floor(F.col("score") * bins / top) + 1, F.lit(bins))
                          .cast("int"))
              .groupBy("bin").agg(F.sum("n").alias("users")))
    spark = scored.sparkSession
    grid = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
            .where((top > 0) & (total > 0)))
    width = top.cast("double") / F.lit(float(bins))
    return (grid.join(binned, "bin", "left")
            .select("bin",
                    ((F.col("bin") - 1) * width).alias("lower"),
                    (F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"))
            .withColumn("percent", F.col("users") * 100.0 / total))


def bin_stats(users: DataFrame, bins: int = 5) -> DataFrame:
    """Per bin closed on the right over (0, max]: users, mean score, mean
    correct answers; zeros fall outside; an empty bin reports zeros."""
    scored = scores(users)
    top = scored.agg(F.max("score")).scalar()
    # Integer arithmetic: (b-1)*m/n < s <= b*m/n  <=>  b = ceil(n*s/m).
    binned = (scored.where((F.col("score") > 0) & (top > 0))
              .withColumn("bin", F.ceil(F.col("score") * bins / top).cast("int"))
              .groupBy("bin").agg(F.count("*").alias("users"),
                                  F.avg("score").alias("mean_points"),
                                  F.avg("total_correct_answers").alias("mean_correct")))
    grid = (scored.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
            .where(top > 0))
    return (grid.join(binned, "bin", "left").select(
        "bin",
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.when(F.col("users").isNull(), F.lit(0.0)).otherwise(F.col("mean_points")).alias("mean_points"),
        F.when(F.col("users").isNull(), F.lit(0.0)).otherwise(F.col("mean_correct")).alias("mean_correct")))


def density(scored: DataFrame, grid_points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth ``sd * n^(-1/5)``.

    Works on users per distinct score, so each of the ``grid_points`` outputs
    is a weighted sum over distinct scores: the work is linear in the number
    of distinct scores, never in pairs of users.
    """
    counts = _value_counts(scored)
    stats = scored.agg(F.count("*").alias("n"), F.stddev_samp("score").alias("sd"),
                       F.min("score").alias("lo"), F.max("score").alias("hi"))
    n = stats.select("n").scalar()
    sd = stats.select("sd").scalar()
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    h = sd * F.pow(n.cast("double"), F.lit(-0.2))
    j = F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("j")
    terms = (counts.where((n >= 2) & (sd > 0)).select("score", "n", j)
             .withColumn("x", lo + F.col("j") * (hi - lo) / F.lit(float(grid_points - 1)))
             .withColumn("w", F.col("n") * F.exp(-F.pow((F.col("x") - F.col("score")) / h, 2) / 2)))
    norm = n * h * F.lit(math.sqrt(2 * math.pi))
    return (terms.groupBy("j", "x").agg(F.sum("w").alias("s"))
            .select(F.col("j").cast("int").alias("j"), F.col("x").cast("double").alias("x"),
                    (F.col("s") / norm).alias("density")))


def quantiles(scored: DataFrame, qs=(0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error at most n / accuracy) with exact n."""
    agg = scored.agg(F.percentile_approx("score", list(qs), accuracy).alias("v"),
                     F.count("*").alias("users"))
    return agg.select(F.posexplode("v").alias("i", "value"), "users").select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("long").alias("value"), "users").where(F.col("users") > 0)


def badge_levels(users: DataFrame) -> DataFrame:
    cells = users.select(F.explode(F.array(*[
        F.struct(F.lit(b).alias("badge"), F.col(c).alias("level")) for b, c in BADGES.items()]))
        .alias("c"))
    return (cells.where(F.col("c.level").isNotNull())
            .groupBy(F.col("c.badge").alias("badge"), F.col("c.level").alias("level"))
            .agg(F.count("*").alias("users")))


def by_status(users: DataFrame, classified: DataFrame) -> DataFrame:
    scored = scores(users)
    return (scored.join(classified.select("email", "agency", "status"), "email", "inner")
            .groupBy("agency", "status")
            .agg(F.count("*").alias("users"),
                 F.avg("score").alias("mean_points"),
                 (F.count_if(F.col("score") == 0) / F.count("*")).alias("zero_share"),
                 F.avg("sessions_completed").alias("mean_sessions")))

"""Delivery outcomes of write-back requests, from the attempt log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Outcome of a final attempt, by HTTP status code.
OUTCOMES = {204: "done", 404: "bad_email", 429: "rate_limited", 500: "network_error"}
RETRYABLE = (429, 500)


def outcome(code: Column) -> Column:
    expr = None
    for k, v in OUTCOMES.items():
        expr = F.when(code == k, F.lit(v)) if expr is None else expr.when(code == k, F.lit(v))
    return expr.otherwise(F.lit("other"))


def final_attempts(log: DataFrame) -> DataFrame:
    """Per request: its final attempt (greatest attempt number) and its attempt count.

    A hash aggregate, so attempts arriving in any order give the same result.
    """
    last = F.struct("attempt", "status_code", "attempted_at", "target", "email")
    return (log.groupBy("request_id")
            .agg(F.max_by(last, F.struct("attempt", "attempt_id")).alias("f"),
                 F.count("*").alias("attempts"))
            .select("request_id", F.col("f.target").alias("target"), F.col("f.email").alias("email"),
                    F.col("f.status_code").alias("status_code"),
                    F.col("f.attempted_at").alias("last_attempted_at"), "attempts"))


def report(finals: DataFrame) -> DataFrame:
    return (finals.withColumn("outcome", outcome(F.col("status_code")))
            .groupBy("target", "outcome")
            .agg(F.count("*").alias("requests"), F.sum("attempts").cast("long").alias("attempts")))


def retry_outbox(finals: DataFrame, retryable=RETRYABLE) -> DataFrame:
    return (finals.where(F.col("status_code").isin(list(retryable)))
            .select("request_id", "target", "email", F.col("attempts").cast("long").alias("attempts"),
                    "last_attempted_at", (F.col("attempts") + 1).cast("long").alias("next_attempt")))

"""Writing a job's tables and handing back what was written.

A job's main table and its side tables (quarantines, checks, request
outboxes) are written below the job's output folder, under ``run_date``
when the job is dated (dynamic partition overwrite, so a rerun replaces
only that date) or as a whole otherwise.  The job returns its main table
read back from storage: callers see exactly what was persisted, and later
steps start from files instead of recomputing the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadflow.session import output_dir
from leadflow.sources import files


def write_table(df: DataFrame, path: str, run_date=None) -> None:
    if run_date is None:
        df.write.mode("overwrite").parquet(path)
    else:
        files.write_snapshot(df, path, run_date)


def read_table(spark: SparkSession, path: str, run_date=None) -> DataFrame:
    df = spark.read.parquet(path)
    if run_date is None:
        return df
    return df.where(F.col("run_date") == F.to_date(F.lit(str(run_date)))).drop("run_date")


def publish(spark: SparkSession, job: str, data_dir: str, main: DataFrame,
            side: dict[str, DataFrame] | None = None, run_date=None,
            out_dir: str | None = None) -> DataFrame:
    """Write ``side`` tables and ``main``, then return ``main`` as written."""
    root = output_dir(spark, job, data_dir, out_dir)
    for name, df in (side or {}).items():
        write_table(df, f"{root}/{name}", run_date)
    write_table(main, f"{root}/{job}", run_date)
    return read_table(spark, f"{root}/{job}", run_date).select(*main.columns)

"""Building blocks of the incremental jobs.

Landed tables are read as file streams.  Each micro-batch writes its rows
under its own ``batch_id`` partition with dynamic overwrite, so a replayed
batch (after a failure, with the same id) rewrites exactly the same rows.
What a job must remember between batches (keys already emitted, per-key
state) is kept by Spark's state store; it and the progress live in the
stream checkpoint below the job's output folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadflow import schemas
from leadflow.session import ensure_utc
from leadflow.sources import files
from leadflow.sources.tables import table_path


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed source table read as a stream of new Parquet files.

    A table landed as a folder (``<name>.parquet/``) streams every file that
    arrives in it; a table landed as one file streams that file.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(schemas.SOURCES[name])
    path = table_path(data_dir, name)
    if files.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through ``handler`` and stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def keyed_first_seen(stream: DataFrame, keys: list[str], *aggs) -> DataFrame:
    """A streaming aggregation per key that also records when each key first arrived.

    Besides ``aggs`` it keeps the earliest and latest micro-batch timestamp of
    the key's rows (Spark fixes ``current_timestamp()`` per micro-batch and
    logs it with the batch offsets, so a replayed batch sees the same value;
    each batch writes its output before the next one is planned, so two
    batches never share a millisecond).
    Run in update mode, a batch emits every key it touched; ``new_keys``
    keeps those first seen in that batch.  Partial aggregation runs before
    the shuffle, so a key holding a large share of a batch is reduced
    map-side, and the state store holds one row per key.
    """
    stamped = stream.withColumn("_batch_time", F.current_timestamp())
    return stamped.groupBy(*keys).agg(*aggs, F.min("_batch_time").alias("_first_batch"),
                                      F.max("_batch_time").alias("_last_batch"))


def new_keys(updated: DataFrame) -> DataFrame:
    """Rows of an update-mode batch of ``keyed_first_seen`` whose key is new."""
    return (updated.where(F.col("_first_batch") == F.col("_last_batch"))
            .drop("_first_batch", "_last_batch"))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows as partition ``batch_id`` (idempotent on replay)."""
    files.write_partitioned(df.withColumn("batch_id", F.lit(batch_id).cast("long")), path,
                            ["batch_id"])

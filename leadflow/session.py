"""Session construction and shared storage locations."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every leadflow session relies on: UTC wall clock for all date
# logic, adaptive execution for runtime re-planning and skew handling, and
# RocksDB for streaming state (one row per email or request, kept on local
# disk with changelog checkpoints instead of on the executor heap).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "leadflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with leadflow's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All timestamps are UTC; dates derived from them use the UTC calendar."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Job outputs and lineage cuts live below it.  Raises when the setting is
    missing, because a machine-local fallback would break on a cluster.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; pass an explicit output folder")
    return value.rstrip("/")


def output_dir(spark: SparkSession, job: str, data_dir: str, out_dir: str | None = None) -> str:
    """Folder a job writes its tables to: ``out_dir`` or one below the shared dir.

    The default folder is keyed by the input folder, so runs over different
    data sets never read each other's snapshots or outboxes.
    """
    if out_dir:
        return out_dir.rstrip("/")
    tag = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/leadflow/{job}/{tag}"


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared dir, unique to this run."""
    return f"{shared_dir(spark)}/leadflow-scratch/{job}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make ``leadflow`` importable by Python workers (Python data sources and
    pandas functions are resolved by module name on the executors).

    The package is zipped once per session into the shared folder and added
    with ``addPyFile``; a deployment that installs the package on every node
    needs none of this.
    """
    import os
    import zipfile

    if spark.conf.get("spark.leadflow.shipped", "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = scratch_dir(spark, "package")
    local = target[len("file:"):] if target.startswith("file:") else target
    if "://" in local:
        return
    os.makedirs(local, exist_ok=True)
    path = os.path.join(local, "leadflow.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(path)
    spark.conf.set("spark.leadflow.shipped", "true")

"""Readers for the landed Parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` per source table.  Readers pass
the declared schema so Parquet column pruning and filter pushdown apply and
types never drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow import schemas
from leadflow.session import ensure_utc
from leadflow.sources.files import read_or_empty


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed source table with its declared schema."""
    ensure_utc(spark)
    schema = schemas.SOURCES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_source_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_source``, but a table not landed yet (a first run) reads as empty."""
    ensure_utc(spark)
    return read_or_empty(spark, table_path(data_dir, name), schemas.SOURCES[name])

"""File sources and sinks: snapshots, outboxes, reports and landed exports.

Tables are written as Parquet partitioned by ``run_date`` (or ``batch_id``
for streams) with dynamic partition overwrite, so rerunning a date replaces
exactly that date's files and nothing else.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one with ``schema`` on a first run."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files that fit a pattern with wildcards."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(status.getPath()) for status in fs.globStatus(hpath) or []]


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Overwrite only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def write_snapshot(df: DataFrame, path: str, run_date, by: tuple[str, ...] = ()) -> None:
    """Replace the ``run_date`` partition of the table at ``path`` by ``df``.

    The date's own folder is overwritten, so an empty result leaves no earlier
    rows behind and still carries its schema.  ``by`` names columns to lay out as
    folders of their own.
    """
    (df.drop("run_date").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*by).parquet(f"{path}/run_date={run_date}"))


def read_partition(spark: SparkSession, path: str, schema: StructType, **equals) -> DataFrame:
    """Rows of one partition; the filter prunes to its folder."""
    df = read_or_empty(spark, path, schema)
    for col, value in equals.items():
        df = df.where(F.col(col) == F.lit(value).cast(schema[col].dataType))
    return df


# Every value is quoted and nothing trimmed, so texts with line breaks, quotes,
# backslashes or outer white space come back as written.
CSV = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n",
       "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Headed UTF-8 CSV with a declared schema (no inference: VAT keeps its zeros).

    Empty texts are read as null.
    """
    return spark.read.schema(schema).options(**CSV, multiLine=True).csv(path)


def read_keyed_json(spark: SparkSession, path: str, value: str) -> DataFrame:
    """(key, value) of saved JSON objects whose keys are data; ``value`` is the values' type."""
    objects = F.from_json("value", f"map<string, {value}>")
    return spark.read.text(path).select(F.explode(objects).alias("key", "value"))


def write_keyed_json(df: DataFrame, path: str, key: str, value: str) -> None:
    """Save each row as a JSON object that maps its ``key`` to its ``value``, one to a line."""
    df.select(F.to_json(F.create_map(key, value))).write.mode("overwrite").text(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV, quoteAll=True).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


def read_staged(spark: SparkSession, path: str, schema: StructType, origin: StructType) -> DataFrame:
    """All staged tables below ``path`` in one scan.

    ``origin`` names the folders (``agency=.../run_date=...``) that say where a row comes
    from; the tables themselves hold only ``schema``.
    """
    return spark.read.schema(StructType([*schema.fields, *origin.fields])).parquet(path)

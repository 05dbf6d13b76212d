"""Jobs over landed API replies: leads per run, reads to repeat, account changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow import schemas
from leadflow.operators import crma, crmb
from leadflow.operators import landing as ops
from leadflow.operators.leads import union_sources
from leadflow.plans.publish import write_table
from leadflow.session import output_dir
from leadflow.sources.tables import read_source

RUN = ("run_id",)


def landed_leads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both agencies' leads of every landing run, straight from the raw replies.

    Writes the lead table, one folder per run, the replies whose body is broken, and
    the reads to repeat.  An email may appear once per agency and run.
    """
    root = output_dir(spark, "landed_leads", data_dir, out_dir)
    landed = read_source(spark, data_dir, "api_pages")
    pages = ops.list_pages(landed)
    details = ops.detail_answers(read_source(spark, data_dir, "detail_replies"))
    leads = union_sources(
        crma.conform_leads(ops.contacts_of(pages, ops.CRM_A), ops.field_values_of(details),
                           read_source(spark, data_dir, "crma_fields"), RUN),
        crmb.conform_leads(ops.contacts_of(pages, ops.CRM_B), RUN))
    write_table(ops.broken_replies(pages, details), f"{root}/quarantine")
    write_table(gaps(landed, pages, details), f"{root}/gaps")
    path = f"{root}/leads"
    leads.write.mode("overwrite").partitionBy("run_id").parquet(path)
    schema = schemas.T.StructType([schemas.T.StructField("run_id", schemas.L), *schemas.LEADS.fields])
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def gaps(landed: DataFrame, pages: DataFrame, details: DataFrame) -> DataFrame:
    return ops.unread_pages(pages, landed).unionByName(ops.unread_details(pages, details))


def landing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """API reads to repeat before a landing run is complete, with the reason."""
    landed = read_source(spark, data_dir, "api_pages")
    return gaps(landed, ops.list_pages(landed), ops.detail_answers(read_source(spark, data_dir, "detail_replies")))


def account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers added, removed or changed from one run's account envelope to the next."""
    return ops.changed_items(ops.account_items(read_source(spark, data_dir, "api_pages")))

"""Jobs that work from files saved by an earlier step: lead histories and write-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from leadflow import schemas
from leadflow.operators import crma, crmb
from leadflow.plans import inputs, outbox
from leadflow.plans.inputs import DEFAULT_AS_OF
from leadflow.plans.publish import read_table, write_table
from leadflow.plans.trend import TREND_FIRST, TREND_LAST, month_starts
from leadflow.schemas import T
from leadflow.session import output_dir
from leadflow.sources import files
from leadflow.sources.tables import read_source

ORIGIN = T.StructType([T.StructField("agency", T.StringType()), T.StructField("run_date", T.DateType())])
STAGED = T.StructType([f for f in schemas.LEADS.fields if f.name != "agency"])


def stage_leads(spark: SparkSession, data_dir: str, path: str, days: list[str]) -> None:
    """Write each agency's lead table as it stood at the start of each of ``days``.

    A row counts from the first day after it arrived.  All days come from one pass over
    the contacts and one over the field values.
    """
    def known(name: str, arrived: str) -> DataFrame:
        later = F.filter(F.array(*[F.lit(d) for d in days]), lambda d: F.col(arrived) < F.to_timestamp(d))
        return read_source(spark, data_dir, name).withColumn("run_date", F.explode(later))

    by = ("run_date",)
    tables = {crma.AGENCY: crma.conform_leads(known("crma_contacts", "fetched_at"), known("crma_field_values", "updated_at"),
                                              read_source(spark, data_dir, "crma_fields"), by),
              crmb.AGENCY: crmb.conform_leads(known("crmb_contacts", "fetched_at"), by)}
    for agency, leads in tables.items():
        leads.drop("agency").write.mode("overwrite").partitionBy("run_date").parquet(f"{path}/agency={agency}")


def lead_versions(spark: SparkSession, data_dir: str, first: str = TREND_FIRST, last: str = TREND_LAST,
                  out_dir: str | None = None) -> DataFrame:
    """When each lead came, changed or left, from monthly lead tables staged per agency.

    A version lasts as long as all columns of the lead stay the same from month to
    month.  A lead that leaves and returns starts a new version.
    """
    path = f"{output_dir(spark, 'lead_versions', data_dir, out_dir)}/staged"
    stage_leads(spark, data_dir, path, month_starts(first, last))
    staged = files.read_staged(spark, path, STAGED, ORIGIN)
    columns = sorted(c for c in STAGED.fieldNames() if c != "email")
    lead = Window.partitionBy("agency", "email").orderBy("run_date")
    # One lag per column: a struct of them would be built ahead of the shuffle and double its rows.
    before = {f"before_{c}": F.lag(c).over(lead) for c in ("run_date", *columns)}
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before_{c}")), F.lit(c)) for c in columns]))
    first_seen = F.col("before_run_date").isNull()
    rows = (staged.withColumns(before)
            .withColumn("changed", F.when(first_seen, F.array().cast("array<string>")).otherwise(changed))
            .withColumn("new", first_seen | (F.size("changed") > 0) | (F.add_months("before_run_date", 1) != F.col("run_date"))))
    until = F.add_months(F.max("run_date"), 1)
    return (rows.withColumn("version", F.sum(F.col("new").cast("int")).over(lead).cast("int"))
            .groupBy("agency", "email", "version")
            .agg(F.min("run_date").alias("valid_from"), F.when(until <= F.to_date(F.lit(last)), until).alias("valid_to"),
                 F.min_by("form", "run_date").alias("form"), F.min_by("changed", "run_date").alias("changed")))


STORED_IDS = "struct<contact_id: string, channel_value_id: string, status_value_id: string>"


def save_writeback_inputs(spark: SparkSession, data_dir: str, root: str, as_of) -> None:
    """Save the field dictionary, the contact map, the channel state and the status snapshot."""
    catalog = crma.field_catalog(read_source(spark, data_dir, "crma_fields"))
    pairs = F.map_from_entries(F.sort_array(F.collect_list(F.struct("field_id", "tag"))))  # a dictionary of a few fields
    catalog.agg(F.to_json(pairs)).write.mode("overwrite").text(f"{root}/fields")
    ids = crma.remote_id_map(read_source(spark, data_dir, "crma_contacts"), read_source(spark, data_dir, "crma_field_values"))
    files.write_keyed_json(ids.select("email", F.struct("contact_id", "channel_value_id", "status_value_id").alias("ids")),
                           f"{root}/contacts", "email", "ids")
    files.write_csv(read_source(spark, data_dir, "channel_state"), f"{root}/channel_state")
    write_table(inputs.reported(spark, data_dir, as_of).select("email", "agency", "form", "arm", "status"),
                f"{root}/snapshots", as_of)


def writeback_from_files(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """CRM A status and channel updates, built from saved files without reading the source again."""
    root = output_dir(spark, "writeback_from_files", data_dir, out_dir)
    save_writeback_inputs(spark, data_dir, root, as_of)
    catalog = files.read_keyed_json(spark, f"{root}/fields", "string").toDF("field_id", "tag")
    ids = files.read_keyed_json(spark, f"{root}/contacts", STORED_IDS).select(F.col("key").alias("email"), "value.*")
    updates = outbox.both_field_updates(
        read_table(spark, f"{root}/snapshots", as_of),
        files.read_csv(spark, f"{root}/channel_state", schemas.CHANNEL_STATE), ids, catalog)
    value_id = F.when(F.col("field_id") == crma.STATUS_FIELD_ID, F.col("status_value_id")).otherwise(F.col("channel_value_id"))
    return (updates.join(ids.drop("contact_id"), "email")
            .select("email", "contact_id", "field_id", value_id.alias("value_id"), "value"))


WRITEBACK_FROM_FILES_SQL = f"""
WITH updates AS (
  SELECT email, contact_id, field_id, value FROM ({outbox.CRMA_STATUS_UPDATES_SQL})
  UNION ALL SELECT email, contact_id, field_id, value FROM ({outbox.CRMA_CHANNEL_BACKFILL_SQL})),
stored AS (
  SELECT contact_id, field_id, arg_max(value_id, seq) AS value_id FROM crma_field_values GROUP BY ALL)
SELECT email, contact_id, field_id, value_id, value FROM updates LEFT JOIN stored USING (contact_id, field_id)"""

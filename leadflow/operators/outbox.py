"""Write-back requests: field updates, attribute batches, list removals, promotions.

Requests are built as rows first (the outbox) and delivered separately, so a
retried Spark task can only rewrite the same rows.  Each request carries an id
derived from its content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from leadflow.functions.arms import channel_for
from leadflow.functions.keys import email_key
from leadflow.operators.ordering import with_position


def batch_rows(df: DataFrame, size: int, key: str = "email") -> DataFrame:
    """Number rows into batches of ``size`` in the order of ``key`` (unique).

    Batches count from 0 and only the last can be short, whatever the session's
    parallelism.  The input is checkpointed first, so the range sampling and the
    numbering read files instead of recomputing its lineage.
    """
    numbered = with_position(df.checkpoint(eager=True), [F.col(key)], "_position")
    return (numbered.withColumn("batch_no", F.floor((F.col("_position") - 1) / size).cast("long"))
            .drop("_position"))


def request_id(target: str, run_date) -> Column:
    """Hash of a request's target, run date, email (if it has one) and body."""
    return F.md5(F.concat_ws("|", F.lit(target), F.lit(str(run_date)), F.coalesce("email", F.lit("")), "body"))


def by_email(item: Column) -> Column:
    """Aggregate: the items of a batch in the order of their emails."""
    return F.transform(F.sort_array(F.collect_list(F.struct("email", item.alias("item")))), lambda x: x["item"])


def channel_keys(state: DataFrame, unset_only: bool = False) -> DataFrame:
    """Distinct email keys of the channel export; ``unset_only`` keeps keys
    with at least one null or empty channel (a padded value counts as set)."""
    rows = state.withColumn("email", email_key("email"))
    if unset_only:
        rows = rows.where(F.col("sales_channel").isNull() | (F.col("sales_channel") == ""))
    return rows.select("email").distinct()


def channel_key_flags(state: DataFrame) -> DataFrame:
    """Distinct email keys of the channel export with ``unset``: whether the
    key has at least one null or empty channel (``channel_keys`` in one pass)."""
    unset = F.col("sales_channel").isNull() | (F.col("sales_channel") == "")
    return (state.withColumn("email", email_key("email"))
            .groupBy("email").agg(F.max(unset).alias("unset")))


def field_updates(leads: DataFrame, id_map: DataFrame, catalog: DataFrame, tag: str,
                  value: Column) -> DataFrame:
    """One update of field ``tag`` per lead that has a CRM A contact id.

    The field id comes from the tag-to-id catalog (one row per tag of the CRM's
    field dictionary, small by nature), joined on the tag.
    """
    return tagged_field_updates(leads.select("email", F.lit(tag).alias("tag"), value.alias("value")),
                                id_map, catalog)


def tagged_field_updates(updates: DataFrame, id_map: DataFrame, catalog: DataFrame) -> DataFrame:
    """One update per (email, tag, value) row whose email has a CRM A contact id.

    Several fields of the same leads share one join with the id map.
    """
    return (updates.join(id_map.select("email", "contact_id"), "email", "inner")
            .join(F.broadcast(catalog.select("tag", "field_id")), "tag", "inner")
            .select("email", "contact_id", "field_id", "value"))


def field_update_body() -> Column:
    return F.to_json(F.struct(
        F.struct(F.col("contact_id").alias("contact"), F.col("field_id").alias("field"),
                 F.col("value").alias("value")).alias("fieldValue"),
        F.lit(False).alias("useDefaults")), {"ignoreNullFields": "false"})


def attribute_rows(leads: DataFrame) -> DataFrame:
    """Channel from the arm and the status, per CRM B lead."""
    return leads.select("email", channel_for(F.col("arm")).alias("channel"), "status")


def attribute_batch_bodies(batched: DataFrame) -> DataFrame:
    """One request body per batch: ``{contacts: [{attributes: {Channel, Status}, email}]}``."""
    item = F.struct(F.struct(F.col("channel").alias("Channel"), F.col("status").alias("Status"))
                    .alias("attributes"), F.col("email").alias("email"))
    return (batched.groupBy("batch_no")
            .agg(by_email(item).alias("contacts"))
            .select("batch_no", F.to_json(F.struct("contacts"), {"ignoreNullFields": "false"})
                    .alias("body")))


def removal_bodies(batched: DataFrame) -> DataFrame:
    return (batched.groupBy("batch_no")
            .agg(F.sort_array(F.collect_list("email")).alias("emails"))
            .select("batch_no", F.to_json(F.struct("emails")).alias("body")))


def promotion_rows(leads: DataFrame, promo: str, duration: str, vat: Column | None = None) -> DataFrame:
    """``{email, type, promo, duration, vat}`` per lead; a missing VAT is ''."""
    vat = vat if vat is not None else F.col("vat")
    return leads.select("email", F.lit("business").alias("type"), F.lit(promo).alias("promo"),
                        F.lit(duration).alias("duration"), F.coalesce(vat, F.lit("")).alias("vat"))


def promotion_bodies(batched: DataFrame) -> DataFrame:
    item = F.struct("email", "type", "promo", "duration", "vat")
    return (batched.groupBy("batch_no")
            .agg(F.sort_array(F.collect_list(item)).alias("request"))
            .select("batch_no", F.to_json(F.struct("request"), {"ignoreNullFields": "false"})
                    .alias("body")))


def not_yet_sent(rows: DataFrame, sent_keys: DataFrame, key: str = "email") -> DataFrame:
    """Rows whose key was never put in the outbox before."""
    return rows.join(sent_keys.select(key).distinct(), key, "left_anti")


def channel_for_arm() -> Column:
    return channel_for(F.col("arm"))

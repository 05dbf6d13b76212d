"""Raw API replies as they were landed: contacts, field values and account envelopes.

A reply counts only if it succeeded and its body is a complete JSON object.  Bodies
are parsed once, with a declared schema; a body that was cut off is told apart from
one that lacks a field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from leadflow.functions.keys import email_key

CRM_A, CRM_B, BACK_OFFICE = "crm_a", "crm_b", "back_office"
# Contact lists that a run reads: source, list and contacts per page.
READS = [*[(CRM_A, lid, 100) for lid in (1, 2, 3, 4)], (CRM_B, 21, 500), (CRM_B, 22, 500)]
CONTACT = ("id string, email string, firstName string, lastName string, phone string, "
           "attributes map<string, string>")
FIELD_VALUE = "field string, value string, id string"


def parsed(replies: DataFrame, content: str) -> DataFrame:
    """``replies`` with ``reply``, the body's content, and ``good``.

    ``content`` declares the fields to read.  ``reply`` is null unless ``good``.
    """
    reply = F.from_json("body", f"{content}, broken string", {"columnNameOfCorruptRecord": "broken"})
    whole = F.ltrim("body").startswith("{") & F.col("reply").isNotNull() & F.col("reply.broken").isNull()
    return (replies.withColumn("reply", reply)
            .withColumn("good", F.coalesce((F.col("status_code") == 200) & whole, F.lit(False)))
            .withColumn("reply", F.when(F.col("good"), F.col("reply"))))


def list_pages(pages: DataFrame) -> DataFrame:
    """Pages of the contact lists with ``good`` and ``contacts``."""
    return (parsed(pages.where(F.col("source").isin(CRM_A, CRM_B)), f"contacts array<struct<{_fields(CONTACT)}>>")
            .withColumn("contacts", F.col("reply.contacts")))


def _fields(columns: str) -> str:
    """Column declarations in the form that a nested struct takes."""
    return ", ".join(c.replace(" ", ": ", 1) for c in columns.replace("map<string, string>", "map<string,string>").split(", "))


def detail_answers(replies: DataFrame) -> DataFrame:
    """Custom-field replies with ``good`` and ``answers``."""
    return (parsed(replies, f"fieldValues array<struct<{_fields(FIELD_VALUE)}>>")
            .withColumn("answers", F.col("reply.fieldValues")))


def broken_replies(*replies: DataFrame) -> DataFrame:
    """Replies that claim success but whose body is no complete JSON object."""
    out = None
    for df in replies:
        key = "page_id" if "page_id" in df.columns else "detail_id"
        rows = df.where("status_code = 200 and not good").select(
            "run_id", F.lit(key.removesuffix("_id")).alias("kind"), F.col(key).alias("reply_id"), "body", "fetched_at")
        out = rows if out is None else out.unionByName(rows)
    return out


def contacts_of(pages: DataFrame, source: str) -> DataFrame:
    """One row per contact on the pages of ``source``, in the columns of its contact table.

    A page read several times counts once, the last read winning.  ``seq`` orders
    contacts by page and place.
    """
    counted = (pages.where(F.col("good") & (F.col("source") == source)).groupBy("run_id", "list_id", "page_offset")
               .agg(F.max_by("contacts", "page_id").alias("contacts")))
    rows = counted.select("run_id", "list_id", "page_offset", F.posexplode("contacts").alias("place", "contact"))
    seq = F.struct("page_offset", "place").alias("seq")
    if source == CRM_B:
        return rows.select("run_id", "list_id", seq, "contact.email", "contact.attributes")
    return rows.select("run_id", "list_id", seq, F.col("contact.id").alias("contact_id"), "contact.email",
                       F.col("contact.firstName").alias("first_name"), F.col("contact.lastName").alias("last_name"),
                       "contact.phone")


def field_values_of(details: DataFrame) -> DataFrame:
    """One row per field value, from the last good reply for each contact of a run."""
    counted = details.where("good").groupBy("run_id", "contact_id").agg(F.max_by("answers", "detail_id").alias("answers"))
    return (counted.select("run_id", "contact_id", F.posexplode("answers").alias("seq", "answer"))
            .select("run_id", "contact_id", "seq", F.col("answer.field").alias("field_id"), "answer.value"))


def unread_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """List pages that a run (run_id) needs but has no good reply for.

    A list is read page by page up to its first empty page.  Where none arrived, it is
    needed up to the last page asked for, and one page further if that one is good.
    """
    key = ["run_id", "source", "list_id", "page_offset"]
    tried = pages.groupBy(*key).agg(F.bool_or("good").alias("good"), F.bool_or(
        F.coalesce(F.col("good") & (F.size("contacts") == 0), F.lit(False))).alias("empty"))
    reach = tried.groupBy("run_id", "source", "list_id").agg(
        F.min(F.when(F.col("empty"), F.col("page_offset"))).alias("end"),
        F.max("page_offset").alias("top"), F.max_by("good", "page_offset").alias("top_good"))
    reads = F.inline(F.array(*[F.struct(F.lit(s).alias("source"), F.lit(lid).alias("list_id"), F.lit(n).alias("page_size"))
                               for s, lid, n in READS]))
    last = F.coalesce("end", F.col("top") + F.when(F.col("top_good"), F.col("page_size")).otherwise(0), F.lit(0))
    needed = F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"), F.col("page_size").cast("long")))
    return (runs.select("run_id").distinct().select("run_id", reads)
            .join(reach, ["run_id", "source", "list_id"], "left")
            .select("run_id", "source", "list_id", needed.alias("page_offset"))
            .join(tried, key, "left").where(~F.coalesce("good", F.lit(False)))
            .select(*key, F.lit(None).cast("string").alias("contact_id"), _reason("good")))


def unread_details(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Contacts of CRM A that were listed in a run whose custom fields did not arrive."""
    listed = (pages.where(F.col("good") & (F.col("source") == CRM_A)).select("run_id", F.explode("contacts.id").alias("contact_id"))
              .where("contact_id is not null").distinct())
    tried = details.groupBy("run_id", "contact_id").agg(F.bool_or("good").alias("good"))
    return (listed.join(tried, ["run_id", "contact_id"], "left").where(~F.coalesce("good", F.lit(False)))
            .select("run_id", F.lit("crm_a_detail").alias("source"), F.lit(None).cast("int").alias("list_id"),
                    F.lit(None).cast("long").alias("page_offset"), "contact_id", _reason("good")))


def _reason(tried: str) -> Column:
    return F.when(F.col(tried).isNull(), F.lit("not_read")).otherwise(F.lit("failed")).alias("reason")


def account_items(pages: DataFrame) -> DataFrame:
    """(run_id, customer_id, item) of each run's last good account envelope.

    An item is a map, as its fields are not fixed.  Of repeated customers the last counts.
    """
    envelopes = parsed(pages.where(F.col("source") == BACK_OFFICE), "Items array<map<string,string>>")
    items = (envelopes.where("reply.Items is not null").groupBy("run_id").agg(F.max_by("reply.Items", "page_id").alias("items"))
             .select("run_id", F.posexplode_outer("items").alias("place", "item")))
    return (items.withColumn("customer_id", F.try_element_at("item", F.lit("Customer_id")))
            .groupBy("run_id", "customer_id").agg(F.max_by("item", "place").alias("item")))


def changed_items(items: DataFrame) -> DataFrame:
    """What differs between each run's accounts and those of the run before.

    Runs without an envelope, and those after one, have no rows.
    """
    runs = items.select("run_id").distinct()
    compared = runs.join(runs.select((F.col("run_id") + 1).alias("run_id")), "run_id", "left_semi")
    known = items.where("customer_id is not null")
    after = known.join(compared, "run_id", "left_semi").withColumnRenamed("item", "new")
    before = (known.withColumn("run_id", F.col("run_id") + 1).join(compared, "run_id", "left_semi")
              .withColumnRenamed("item", "old"))
    names = F.array_union(F.map_keys("new"), F.map_keys("old"))
    differing = F.array_sort(F.filter(names, lambda name: ~F.try_element_at(F.col("new"), name).eqNullSafe(
        F.try_element_at(F.col("old"), name))))
    change = F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed")).otherwise(F.lit("changed"))
    user = F.try_element_at(F.coalesce("new", "old"), F.lit("Username"))
    none = F.array().cast("array<string>")
    return (after.join(before, ["run_id", "customer_id"], "full")
            .select("run_id", "customer_id", email_key(user).alias("email"), change.alias("change"),
                    F.coalesce(differing, none).alias("fields"))
            .where("change != 'changed' or size(fields) > 0"))

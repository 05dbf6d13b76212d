"""Connectors: paged list reads, per-contact detail reads, batched stats
fetches and request delivery, all executed by Spark tasks.

* ``CrmPagesDataSource`` is a Python data source.  Partition ``i`` of ``n``
  reads pages ``i, i + n, i + 2n, ...`` of every list until a page comes back
  empty, so no total count is needed and lists are read in parallel.
* Detail reads, stats fetches and deliveries use ``mapInPandas``: one
  transport per partition, rows streamed in Arrow batches.  The partition
  count caps the concurrency against the remote API.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from leadflow.session import ship_package
from leadflow.sources import transport as tp
from leadflow.sources.files import read_or_empty

PAGE = T.StructType([
    T.StructField("list_id", T.IntegerType()), T.StructField("seq", T.LongType()),
    T.StructField("record", T.StringType())])


class _Stripe(InputPartition):
    def __init__(self, index: int, stripes: int):
        self.index = index
        self.stripes = stripes


class CrmPagesReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.spec = json.loads(options["transport"])
        self.lists = [int(x) for x in options["lists"].split(",") if x.strip()]
        self.page_size = int(options.get("page_size", "100"))
        self.stripes = int(options.get("stripes", "4"))

    def partitions(self):
        return [_Stripe(i, self.stripes) for i in range(self.stripes)]

    def read(self, partition: _Stripe):
        client = tp.build(self.spec)
        for list_id in self.lists:
            page = partition.index
            while records := client.get_page(list_id, page * self.page_size, self.page_size):
                for pos, rec in enumerate(records):
                    yield (list_id, page * self.page_size + pos, json.dumps(rec))
                page += partition.stripes


class CrmPagesDataSource(DataSource):
    """``spark.read.format("leadflow_crm_pages")``: raw contact records of CRM lists.

    Options: ``transport`` (JSON spec), ``lists`` (comma-separated ids),
    ``page_size`` (100 for CRM A, 500 for CRM B), ``stripes`` (partitions).
    Emits ``list_id``, ``seq`` (page offset plus position: the read order)
    and the raw ``record`` JSON, parsed downstream with a declared schema.
    """

    @classmethod
    def name(cls):
        return "leadflow_crm_pages"

    def schema(self):
        return PAGE

    def reader(self, schema: T.StructType):
        return CrmPagesReader(self.options, schema)


def register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(CrmPagesDataSource)


def read_paged(spark: SparkSession, spec: dict, lists: list[int], page_size: int,
               stripes: int = 4) -> DataFrame:
    register(spark)
    return (spark.read.format("leadflow_crm_pages")
            .option("transport", json.dumps(spec)).option("lists", ",".join(map(str, lists)))
            .option("page_size", str(page_size)).option("stripes", str(stripes)).load())


CRMA_RECORD = "id string, email string, firstName string, lastName string, phone string"
CRMB_RECORD = "email string, attributes map<string,string>"


def parse_records(pages: DataFrame, record_schema: str) -> DataFrame:
    return pages.select("list_id", "seq", F.from_json("record", record_schema).alias("r")).select(
        "list_id", "seq", "r.*")


DETAIL = T.StructType([T.StructField(n, T.StringType()) for n in
                       ("contact_id", "field_id", "value_id", "value")])


def fetch_details(contacts: DataFrame, spec: dict, partitions: int = 8) -> DataFrame:
    """One request per contact for its custom-field values, as long rows."""
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = tp.build(spec)
        for batch in batches:
            out = []
            for cid in batch["contact_id"]:
                for v in client.get_details(cid):
                    out.append((cid, v.get("field"), v.get("id"), v.get("value")))
            yield pd.DataFrame(out, columns=list(DETAIL.fieldNames()))

    ship_package(contacts.sparkSession)
    ids = contacts.select("contact_id").distinct().repartition(partitions, "contact_id")
    return ids.mapInPandas(fetch, DETAIL)


REPLY = T.StructType([T.StructField("batch_no", T.LongType()),
                      T.StructField("requested_at", T.TimestampType()),
                      T.StructField("status_code", T.IntegerType()),
                      T.StructField("body", T.StringType())])


def fetch_stats(batches: DataFrame, spec: dict, target: str = "users/stats",
                partitions: int = 8) -> DataFrame:
    """POST each batch of emails (``batch_no``, ``emails``) and land the reply."""
    def post(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = tp.build(spec)
        for part in parts:
            out = []
            for batch_no, emails in zip(part["batch_no"], part["emails"]):
                request_id = f"stats-{batch_no}"
                attempts = tp.send_with_retry(client, target, request_id, {"emails": list(emails)},
                                              sleep=lambda s: None)
                _, code, payload = attempts[-1]
                out.append((int(batch_no), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                            int(code), json.dumps(payload) if payload is not None else None))
            yield pd.DataFrame(out, columns=list(REPLY.fieldNames()))

    ship_package(batches.sparkSession)
    return batches.repartition(partitions, "batch_no").mapInPandas(post, REPLY)


ATTEMPT = T.StructType([T.StructField("request_id", T.StringType()),
                        T.StructField("target", T.StringType()),
                        T.StructField("email", T.StringType()),
                        T.StructField("attempt", T.IntegerType()),
                        T.StructField("status_code", T.IntegerType()),
                        T.StructField("attempted_at", T.TimestampType())])


def deliver(outbox: DataFrame, spec: dict, log_path: str,
            max_attempts: int = 5, backoff: float = 1.0, partitions: int = 8) -> DataFrame:
    """Send outbox requests (``request_id``, ``target``, ``email``, ``body``) now.

    Every attempt becomes a row of the log table at ``log_path``; the rows of this
    call are returned as read from there, so using the result sends nothing again.
    Requests that the log shows as finished (204 or 404) are skipped, and a request
    listed twice is sent once.  429 and network errors are retried with bounded
    backoff.  A task lost while it sends is run again with all of its requests.
    """
    spark = outbox.sparkSession
    done = read_or_empty(spark, log_path, ATTEMPT).where(F.col("status_code").isin(204, 404)).select("request_id")
    todo = outbox.join(done, "request_id", "left_anti").dropDuplicates(["request_id"])

    def send(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = tp.build(spec)
        for part in parts:
            out = []
            for rid, target, email, body in zip(part["request_id"], part["target"],
                                                part["email"], part["body"]):
                for attempt, code, _ in tp.send_with_retry(
                        client, target, rid, json.loads(body) if body else {},
                        max_attempts=max_attempts, backoff=backoff):
                    out.append((rid, target, email, attempt, int(code),
                                dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(out, columns=list(ATTEMPT.fieldNames()))

    ship_package(spark)
    sent = f"{log_path.rstrip('/')}/delivery={uuid.uuid4().hex}"
    (todo.select("request_id", "target", "email", "body")
     .repartition(partitions, "request_id").mapInPandas(send, ATTEMPT).write.parquet(sent))
    return spark.read.schema(ATTEMPT).parquet(sent)

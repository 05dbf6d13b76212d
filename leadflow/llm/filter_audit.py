"""How text filters interact: what each removes alone, after others, and in every order.

Five filters judge a document; a letter stands for each one that it fails:

* A: fewer than 50 words;
* B: fewer than 65 % of the words are distinct;
* C: more than 5 % of the characters are capitals A-Z;
* D: holds one of ``#$%&*|``;
* E: the whole text is that of a document with a smaller id.

Repeated texts are found in two steps.  Every text first raises a few counters of a
counting Bloom filter.  Tasks count on their own, and the counts are added up.  A text
with a counter that only it has raised is unique.  Only the others are shuffled, to
find the smallest id of each text.

The failed filters make a mask.  Documents are counted once for each mask, and these
counts, which add up, give the effect of all orders of the filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import text as tx
from leadflow.llm.quality import repeated_per_document
from leadflow.llm.storage import read_table

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
COUNTERS_PER_TEXT = 16
MAX_COUNTERS = 1 << 30  # 128 MB of bits; beyond 67 million texts fewer unique ones are recognised, results stay the same
BITMAP = 1 << 15  # counters in one of Spark's bitmaps


def raised_counters(text_hash: str, counters: int) -> list[F.Column]:
    """The two counters of a text, from 0, read from different bits of its hash."""
    return [F.col(text_hash).bitwiseAND(counters - 1), F.shiftrightunsigned(text_hash, 32).bitwiseAND(counters - 1)]


def repeated_counters(docs: DataFrame) -> np.ndarray:
    """One bit for each counter, set if at least two of ``docs`` (text_hash) raised it.

    The number of counters is a power of two that grows with the documents.
    """
    counters = min(MAX_COUNTERS, max(BITMAP, 1 << (COUNTERS_PER_TEXT * docs.count()).bit_length()))
    raised = (docs.select(F.explode(F.array(*raised_counters("text_hash", counters))).alias("counter"))
              .groupBy("counter").agg(F.count("*").alias("n")).where("n > 1").select(F.col("counter") + 1))
    raised = raised.toDF("counter")  # bitmaps count from 1
    maps = (raised.groupBy(F.bitmap_bucket_number("counter").alias("map"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("counter")).alias("bits")).toArrow())
    bits = np.zeros((counters // BITMAP, BITMAP // 8), np.uint8)
    for place, found in zip(maps["map"].to_pylist(), maps["bits"]):
        bits[place - 1] = np.frombuffer(found.as_buffer(), np.uint8)
    return bits.ravel()


def perhaps_repeated(text_hash: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """False for texts that are certainly unique."""
    code = text_hash.view(np.uint64)
    last = np.uint64(8 * len(bits) - 1)
    out = np.ones(len(code), bool)
    for counter in (code & last, (code >> np.uint64(32)) & last):
        out &= (bits[counter >> np.uint64(3)] >> (counter & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return out


def failures_within(text: tx.Bytes) -> list[np.ndarray]:
    """Whether each document fails filters A, B, C and D."""
    data, offsets = text
    words = tx.split_words(text)
    total = np.diff(words.first)
    _, again = repeated_per_document(tx.SpanHasher(data)(words.start, words.end), words.documents())
    distinct = total - tx.sums_by_document(again, words.first)
    characters = tx.sums_by_document((data & 0xC0) != 0x80, offsets)
    capitals = tx.sums_by_document((data >= 65) & (data <= 90), offsets)
    return [total < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * total,
            100 * capitals > MAX_CAPITAL_PERCENT * characters, tx.sums_by_document(SYMBOLS[data], offsets) > 0]


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, fails) of every document; ``fails`` holds the letters of the filters it fails.

    A null text counts as an empty one and a null source as an empty ``part``.  A
    document without an id never repeats another.
    """
    docs = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    bits = docs.sparkSession.sparkContext.broadcast(repeated_counters(docs))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = np.array([1, 2, 4, 8])
        for batch in tx.slices(batches, "text"):
            failed = letters @ np.array(failures_within(tx.flat_bytes(batch.column("text"))))
            names = ["".join(f for k, f in enumerate(FILTERS) if mask >> k & 1) for mask in range(16)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), batch.column("text_hash"),
                 pa.array(names).take(pa.array(failed)),
                 pa.array(perhaps_repeated(batch.column("text_hash").to_numpy(), bits.value))],
                ["doc_id", "part", "text_hash", "fails", "perhaps"])

    @F.arrow_udf("boolean")
    def perhaps(text_hash: pa.Array) -> pa.Array:
        return pa.array(perhaps_repeated(text_hash.to_numpy(), bits.value))

    judged = docs.mapInArrow(judge, "doc_id long, part string, text_hash long, fails string, perhaps boolean")
    first = (docs.where(perhaps("text_hash")).groupBy("text").agg(F.min("doc_id").alias("doc_id"))
             .select("doc_id", F.xxhash64("text").alias("text_hash"), F.lit(True).alias("first")))
    repeats = F.col("perhaps") & F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (judged.join(first, ["doc_id", "text_hash"], "left")
            .select("doc_id", "part", F.when(repeats, F.concat("fails", F.lit("E"))).otherwise(F.col("fails")).alias("fails")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, with the documents counted there.

    kept: left after the step.  removed: by this step.  redundant: failed the step's
    filter, but were gone.  unique_fails: fail this filter only.  good_lost and
    toxic_lost: removed here although labelled good, and labelled toxic.  shapley:
    removed by this filter in all orders together, its fair share of the removals
    times the number of orders.
    """
    marks = (labels.where("doc_id is not null").groupBy("doc_id")
             .agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")))
    masks = (failed_filters(docs).join(marks, "doc_id", "left").groupBy("part", "fails")
             .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                  F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = (masks.withColumn("filter_order", F.explode(orders))
             .withColumn("gone_at", F.expr("if(fails = '', 9, regexp_instr(filter_order, concat('[', fails, ']')))"))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1))))

    def total(condition: str, value: str = "n") -> F.Column:
        return F.sum(F.when(F.expr(condition), F.col(value)).otherwise(0))

    counted = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total("gone_at > step").alias("kept"), total("gone_at = step").alias("removed"),
        total("gone_at < step and contains(fails, filter)").alias("redundant"), total("fails = filter").alias("unique_fails"),
        total("gone_at = step", "good").alias("good_lost"), total("gone_at = step", "toxic").alias("toxic_lost"))
    share = counted.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return counted.join(share, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit over all documents."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

"""Quality rules: is a text closer to trusted documents than to the raw corpus?

Two multinomials over hashed byte n-grams are counted, one over every document
and one over trusted documents.  A text's score is the mean log-likelihood
ratio of its n-grams (trusted over raw), so length does not matter.  A text is
kept if it passes the base rules and scores at least ``min_score``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import text as tx
from leadflow.llm.storage import read_table

NGRAM = 4
BUCKETS = 1 << 16
TRUSTED_LIMIT = 20_000
MIN_SCORE = -0.75
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, base_failed boolean, score double, kept boolean")


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_LIMIT) -> DataFrame:
    """At most ``limit`` ids of documents labelled good and not toxic, chosen by hash."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null")
    return (good.select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))


def ngram_buckets(text: tx.Bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram at each byte, and whether the n-gram lies in one document."""
    low = tx.LOWER[text.data].astype(np.uint32)
    count = max(0, len(low) - NGRAM + 1)
    code = low[:count].copy()
    for k in range(1, NGRAM):
        code |= low[k:k + count] << np.uint32(8 * k)
    code *= np.uint32(2654435761)
    code ^= code >> np.uint32(15)
    code *= np.uint32(2246822519)
    return code >> np.uint32(16), tx.full_windows(text.offsets, NGRAM)


def count_ngrams(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """(2, BUCKETS) n-gram counts: over all documents, and over trusted ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in tx.slices(batches, "text"):
            text = tx.flat_bytes(batch.column("text"))
            code, whole = ngram_buckets(text)
            totals[0] += np.bincount(code[whole], minlength=BUCKETS)
            good = np.repeat(batch.column("trusted").to_numpy(zero_copy_only=False), np.diff(text.offsets))
            totals[1] += np.bincount(code[whole & good[:len(code)]], minlength=BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.astype(np.int32)), pa.array(totals[0, seen]), pa.array(totals[1, seen])],
            ["bucket", "raw", "good"])

    marked = (docs.select(F.col("doc_id"), F.col("text"))
              .join(F.broadcast(trusted.select("doc_id", F.lit(True).alias("trusted"))), "doc_id", "left")
              .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")))
    table = (marked.mapInArrow(count, "bucket int, raw long, good long")
             .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toArrow())
    totals = np.zeros((2, BUCKETS), np.int64)
    totals[:, table["bucket"].to_numpy()] = [table["raw"].to_numpy(), table["good"].to_numpy()]
    return totals


def ratio_weights(totals: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each bucket; all zero if nothing is trusted.

    The raw model smooths the trusted counts with one pseudo-count per bucket on
    average, so a bucket that trusted text never shows gets a finite penalty.
    """
    raw, good = totals.astype(np.float64)
    if not good.sum():
        return np.zeros(BUCKETS, np.float32)
    background = (raw + 1) / (raw + 1).sum()
    trusted = (good + BUCKETS * background) / (good.sum() + BUCKETS)
    return np.log(trusted / background).astype(np.float32)


def repeated_per_document(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mask of keys found twice or more in their document, and of all but one of them."""
    keys = tx.mix(keys + owner.astype(np.uint64) * np.uint64(tx.BASE))
    order = np.argsort(keys)
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    often[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return often, later


def measure(text: tx.Bytes, weights: np.ndarray, min_score: float) -> list[np.ndarray]:
    """The columns of ``COLUMNS`` for every document of a flat text array."""
    data, offsets = text
    words = tx.split_words(text)
    hasher = tx.SpanHasher(data)
    owner = words.documents()
    n_words = np.diff(words.first)
    letters = ~tx.WHITE[data] & ((data & 0xC0) != 0x80)

    # Lines end at a line feed or at the document's end; only lines with a word count.
    feeds = np.flatnonzero(data == 10)
    ends = np.sort(np.concatenate([feeds, offsets[1:]]))
    starts = np.sort(np.concatenate([feeds + 1, offsets[:-1]]))
    filled = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[filled], ends[filled]
    line_owner = np.searchsorted(offsets, starts, "right") - 1
    _, again = repeated_per_document(hasher(starts, ends), line_owner)

    windows = tx.shingle_hashes(hasher(words.start, words.end), WINDOW)
    whole = np.flatnonzero(tx.full_windows(words.first, WINDOW))
    often, _ = repeated_per_document(windows[whole], owner[whole])
    cover = np.zeros(len(owner) + 1, np.int64)
    np.add.at(cover, whole[often], 1)
    np.subtract.at(cover, whole[often] + WINDOW, 1)
    n_repeat = tx.sums_by_document(np.cumsum(cover[:-1]) > 0, words.first)

    code, inside = ngram_buckets(text)
    value = np.where(inside, weights[code], np.float32(0))
    at = np.minimum(offsets, len(code))
    grams = np.maximum(np.diff(offsets) - NGRAM + 1, 0)
    score = tx.sums_by_document(value, at) / np.maximum(grams, 1)

    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    return [n_words, tx.sums_by_document(letters, offsets), tx.sums_by_document(SYMBOLS[data], offsets),
            np.bincount(line_owner[again], minlength=len(n_words)), n_repeat, failed, score,
            ~failed & (score >= min_score)]


def score_documents(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """One row per document: its id, rule measures, score and verdict.

    A null or empty text has no words and is rejected.  Without trusted labels
    every score is 0 and only the base rules reject.
    """
    weights = ratio_weights(count_ngrams(docs, trusted_ids(labels)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", *(c.split()[0] for c in COLUMNS.split(", "))]
        for batch in tx.slices(batches, "text"):
            found = measure(tx.flat_bytes(batch.column("text")), weights, min_score)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found)], names)

    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id long, {COLUMNS}")


def keep_good(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents that pass, with all their columns."""
    weights = ratio_weights(count_ngrams(docs, trusted_ids(labels)))

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            yield batch.filter(pa.array(measure(tx.flat_bytes(batch.column("text")), weights, min_score)[-1]))

    return docs.mapInArrow(sift, docs.schema)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

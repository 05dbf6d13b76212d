"""Language identification with error-correcting output codes.

Every language gets a codeword.  For each bit of the code a binary classifier
over hashed byte n-grams tells the languages with that bit set from the rest.
A text's bits are decoded to the codeword with the least weighted loss, so a
few wrong classifiers do not change the answer; two codewords with nearly equal
loss mark the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import text as tx
from leadflow.llm.storage import read_table

NGRAM = 3
BUCKETS = 1 << 13
UNKNOWN = "und"
MIN_SCORE = 0.51
SHARPNESS = 20.0


class Model(NamedTuple):
    """Languages, their codewords (+1/-1), bit weights and classifier weights."""

    languages: list[str]
    codes: np.ndarray
    bit_weight: np.ndarray
    weights: np.ndarray


def codewords(count: int) -> np.ndarray:
    """(count, bits) matrix of +1/-1 rows, any two of which differ in half a block.

    The rows come from a Hadamard matrix of at least twice as many rows; columns
    on which all languages agree tell nothing and are left out.
    """
    block = np.ones((1, 1), np.int8)
    while len(block) < max(8, 2 * count):
        block = np.block([[block, block], [block, -block]])
    rows = block[1:count + 1]
    return rows[:, np.abs(rows.sum(axis=0)) < count]


def ngram_buckets(text: tx.Bytes) -> np.ndarray:
    """Bucket of the n-gram at each byte; white space stands in beyond a document's end."""
    low = tx.LOWER[text.data].astype(np.uint32)
    low[tx.WHITE[text.data]] = 32
    code = low.copy()
    for k in range(1, NGRAM):
        code[:-k] |= low[k:] << np.uint32(8 * k)
        for j in range(k):
            last = text.offsets[1:] - 1 - j
            last = last[last >= text.offsets[:-1]]
            code[last] = code[last] & np.uint32((1 << 8 * k) - 1) | np.uint32(32 << 8 * k)
    code *= np.uint32(2654435761)
    code ^= code >> np.uint32(15)
    code *= np.uint32(2246822519)
    return code >> np.uint32(32 - BUCKETS.bit_length() + 1)


def count_by_language(docs: DataFrame) -> dict[str, np.ndarray]:
    """N-gram counts of each language, over all given documents with one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in tx.slices(batches, "text"):
            text = tx.flat_bytes(batch.column("text"))
            names = batch.column("lang").dictionary_encode()
            known = names.dictionary.to_pylist()
            owner = np.repeat(names.indices.to_numpy(), np.diff(text.offsets)).astype(np.int64)
            found = np.bincount(owner * BUCKETS + ngram_buckets(text), minlength=len(known) * BUCKETS)
            for name, row in zip(known, found.reshape(-1, BUCKETS)):
                totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            seen = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(row[seen])],
                ["lang", "bucket", "n"])

    table = (docs.where("lang is not null and text is not null").select("text", F.col("lang").cast("string"))
             .mapInArrow(count, "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    out = {}
    for name, rows in table.groupby("lang"):
        out[name] = np.zeros(BUCKETS)
        out[name][rows["bucket"]] = rows["n"]
    return out


def train(docs: DataFrame) -> Model:
    """Fit every bit's classifier on the text and lang of all given documents.

    A bit's weight for an n-gram is the log ratio of its mean share among the
    languages with the bit set and among the others.
    """
    counts = count_by_language(docs)
    languages = sorted(counts)
    codes = codewords(len(languages))
    share = np.array([(counts[x] + 0.5) / (counts[x] + 0.5).sum() for x in languages]).reshape(-1, BUCKETS)
    weights = np.zeros((codes.shape[1], BUCKETS), np.float32)
    for bit, column in enumerate(codes.T):
        weights[bit] = np.log(share[column > 0].mean(axis=0) / share[column < 0].mean(axis=0))
    # A classifier counts as much as its two sides differ.
    gaps = np.array([np.abs(codes[:, b] @ (share @ w)) / len(languages) for b, w in enumerate(weights)])
    return Model(languages, codes, gaps / gaps.sum() if len(gaps) else gaps, weights)


def predict(text: tx.Bytes, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Language number and score (0 to 1) of each document."""
    count = len(text.offsets) - 1
    if len(model.languages) < 2:
        return np.zeros(count, np.int64), np.ones(count)
    code = ngram_buckets(text)
    length = np.maximum(np.diff(text.offsets), 1)
    margins = np.stack([tx.sums_by_document(w[code], text.offsets) / length for w in model.weights], axis=1)
    losses = np.stack([np.log1p(np.exp(-SHARPNESS * margins * row)) @ model.bit_weight for row in model.codes], axis=1)
    odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
    best = losses.argmin(axis=1)
    return best, 1 / odds.sum(axis=1)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred, score and ambiguous for every document.

    A null text, one without a letter, or a model without languages gives
    ``und`` with score 0.  Equal losses go to the language first in the alphabet.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in tx.slices(batches, "text"):
            best, score = predict(tx.flat_bytes(batch.column("text")), model)
            usable = batch.column("has_letter").to_numpy(zero_copy_only=False) & (len(model.languages) > 0)
            score = np.where(usable, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[np.where(usable, best, -1)], pa.string()),
                 pa.array(score), pa.array(score < MIN_SCORE)], ["doc_id", "lang_pred", "score", "ambiguous"])

    return (docs.select("doc_id", "text", has_letter())
            .mapInArrow(label, "doc_id long, lang_pred string, score double, ambiguous boolean"))


def has_letter() -> F.Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")


def keep_identified(docs: DataFrame, model: Model) -> DataFrame:
    """The documents with a clear language, with all their columns.

    Texts without a letter and ambiguous mixtures go.
    """

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            _, score = predict(tx.flat_bytes(batch.column("text")), model)
            yield batch.filter(pa.array(score >= MIN_SCORE))

    return docs.where(has_letter()).mapInArrow(sift, docs.schema)


def held_out() -> F.Column:
    """True for the fifth of the documents that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned without the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    return (identify(docs, train(docs.where(~held_out())))
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"))

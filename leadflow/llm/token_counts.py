"""Token counts with a whole-token shortcut.

The vocabulary strings that the tokenizer keeps as one token when they stand
alone are found once.  A text is cut into pre-tokens; those on the list count as
one token, and only the rest go through the merges, each distinct one once a task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from leadflow.llm import bpe
from leadflow.llm import text as tx
from leadflow.llm.storage import read_table

# Pre-token pattern of byte-level files that carry none of their own.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TOKEN_LIMIT = 1024
REMEMBERED = 1_000_000


def whole_tokens(source: str) -> list[str]:
    """Vocabulary strings that are one pre-token and that the library encodes as one token."""
    split, strings = regex.compile(PATTERN), []
    for raw in bpe.Vocabulary(source).ids:
        try:
            strings.append(raw.decode())
        except UnicodeDecodeError:
            continue  # part of a character: no text holds it alone
    strings = [s for s in strings if split.findall(s) == [s]]
    found = Tokenizer.from_str(source).encode_batch_fast(strings, add_special_tokens=False)
    return [s for s, tokens in zip(strings, found) if len(tokens.ids) == 1]


class PieceCounts(dict):
    """Tokens of each pre-token; unknown ones are merged when first met."""

    def __init__(self, whole: list[str], source: str):
        super().__init__(dict.fromkeys(whole, 1))
        self.whole = whole
        self.encode = bpe.Vocabulary(source).engine(r"(?s).+").encode_ordinary

    def __missing__(self, piece: str) -> int:
        if len(self) > REMEMBERED + len(self.whole):
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        self[piece] = count = len(self.encode(piece))
        return count


def check_supported(source: str) -> list[str]:
    """The file's special strings; raises for files whose rules this module does not follow."""
    spec = json.loads(source)
    step = spec.get("pre_tokenizer") or {}
    if spec.get("normalizer") or step.get("type") != "ByteLevel" or step.get("add_prefix_space") \
            or not step.get("use_regex", True) or spec["model"].get("end_of_word_suffix"):
        raise ValueError("needs a byte-level BPE file without normaliser and prefix blank")
    return [t["content"] for t in spec.get("added_tokens", [])]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every document's whole text (null: 0 and 0).

    A special string inside a text is one token, as by the library's default.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        source = file.read()
    special = check_supported(source)
    shared = docs.sparkSession.sparkContext.broadcast((source, whole_tokens(source)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, whole = shared.value
        table, find = PieceCounts(whole, text), regex.compile(PATTERN).findall
        cut = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")

        def tokens(document: str) -> int:
            plain = cut.split(document) if special else [document]
            return len(plain) - 1 + sum(sum(map(table.__getitem__, find(part))) for x in plain for part in bpe.parts(x))

        for batch in tx.slices(batches, "text"):
            texts = batch.column("text").fill_null("")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.cast(pc.binary_length(texts), pa.int64()),
                 pa.array(map(tokens, texts.to_pylist()), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed the context of 1024."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", counts["n_tokens"] > TOKEN_LIMIT)

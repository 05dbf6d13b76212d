"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents are cut only where they exceed a sequence.  The pieces, longest first,
then go to the tightest open gap in bulk-synchronous sweeps.  Pieces of one
length are interchangeable and so are gaps of one size: a sweep therefore
matches the sorted length classes with the sorted gap classes, of which there are
at most as many as a sequence has tokens, however many documents there are.  A
piece's rank within its class settles which of the matched gaps it takes, and
each piece looks its place up in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.llm import bpe
from leadflow.llm import text as tx
from leadflow.llm.storage import cut, read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
REMEMBERED = 800_000
# Words the fast path may take: printable characters that composing never changes.
PLAIN = re.compile("[!-~¡-ſ]*")
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordIds(dict):
    """Token ids of each blank-separated word, as little-endian 32-bit integers.

    The tokenizer drops white space, so a text's ids are those of its words in
    order.  Words with rare characters or special strings go to the library itself.
    """

    def __init__(self, source: str):
        super().__init__({"": b""})
        vocabulary = bpe.Vocabulary(source)
        self.ids = np.array(vocabulary.id_of_rank(), "<u4")
        self.encode = vocabulary.engine(r"[^\n]+\n").encode_ordinary
        self.library = Tokenizer.from_str(source)
        self.find = regex.compile(WORD_PARTS).findall

    def __missing__(self, word: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        if PLAIN.fullmatch(word) and "<|" not in word:
            found = self.ids[self.encode("\n".join(self.find(word.lower())) + "\n")]
        else:
            found = np.array(self.library.encode(word, add_special_tokens=False).ids, "<u4")
        self[word] = ids = found.tobytes()
        return ids


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS,
                    keep_ids: bool = True) -> DataFrame:
    """Pieces of at most ``size`` tokens: doc_id, piece, start, length, ids_crc32 and ids.

    A document is its text's ids and an end id; a null or empty text is the end
    id alone.  Without ``keep_ids`` the ids column is left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = WordIds(source.value), np.array([END_ID], "<u4").tobytes()
        for batch in tx.slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = b"".join(b"".join(map(table.__getitem__, part.replace("\n", " ").split(" ")))
                               for part in bpe.parts(text or "")) + end
                for k, at in enumerate(range(0, len(ids), 4 * size)):
                    piece = ids[at:at + 4 * size]
                    rows.append((doc_id, k, at // 4, len(piece) // 4, zlib.crc32(piece), piece)[:5 + keep_ids])
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + keep_ids])

    return docs.select("doc_id", "text").mapInArrow(tokenize, schema)


def plan_sweeps(lengths: dict[int, int], size: int) -> np.ndarray:
    """Places for ``lengths[n]`` pieces of each length n.

    Returns rows (length, first rank, first sequence, offset), sorted: the piece
    of rank r from there on takes sequence ``first sequence + r - first rank``.
    """
    gaps: list[int] = []  # sizes of open gaps, ascending
    runs: dict[int, list[tuple[int, int]]] = {}  # gap size: (first sequence, count)
    rows, opened = [], 0

    def leave(gap: int, first: int, count: int) -> None:
        if gap:
            if gap not in runs:
                insort(gaps, gap)
            runs.setdefault(gap, []).append((first, count))

    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, count = runs[gap].pop()
            else:  # as many new sequences as the rest of the class fills
                gap, first, count = size, opened, -(-left // (size // length))
                opened += count
            taken = min(left, count)
            if taken < count:
                runs.setdefault(gap, []).append((first + taken, count - taken))
                if gap not in gaps[at:at + 1]:
                    insort(gaps, gap)
            elif gap in runs and not runs[gap]:
                del runs[gap], gaps[at]
            rows.append((length, rank, first, size - gap))
            leave(gap - length, first, taken)
            rank, left = rank + taken, left - taken
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces with doc_id, piece and length (1 to ``size``).

    Every piece gets one place, sequences have no holes, and an empty input gives
    an empty result.  Ties within a length go by partition, doc_id and piece.
    """
    pieces = cut(pieces.withColumn("_part", F.spark_partition_id()))
    counts = pieces.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    places = plan_sweeps({r["length"]: r["n"] for r in
                          counts.groupBy("length").agg(F.sum("_n").alias("n")).toLocalIterator()}, size)
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("_rank", F.row_number().over(within) - 1)
              .join(counts.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")),
                    ["length", "_part"])
              .select(*[c for c in pieces.columns if c != "_part"], (F.col("_rank") + F.col("_before")).alias("_rank")))
    columns = [f for f in ranked.schema.fields if f.name != "_rank"]
    schema = ranked.select(*[f.name for f in columns], F.lit(0).cast("long").alias("sequence_id"),
                           F.lit(0).cast("long").alias("offset")).schema

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            row = places[np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in columns), pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                schema.names)

    return ranked.mapInArrow(place, schema)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document piece in sequences of 4096 tokens; a checksum stands for its ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir, keep_ids=False)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = True) -> DataFrame:
    """Tokenize and pack all documents: every piece with its place and, unless left out, its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(tokenize_pieces(docs, os.path.join(folder, "word_bpe_49k.json"), keep_ids=keep_ids))

"""SentencePiece encoding and decoding by shortest paths through a transducer.

The transducer reads normalised text and writes pieces.  Its arcs are the
vocabulary's pieces, and for characters that no piece holds their UTF-8 bytes.
A state remembers the last piece: of a merge-based vocabulary's paths, the model's
own is the one on which every two neighbours would also come out of merging the
two of them alone, so all other steps have infinite weight.  Composing the machine
with a word and taking the path of least weight gives the word's pieces.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from leadflow.llm import text as tx
from leadflow.llm.storage import read_table

BLANK = "▁"
REMEMBERED = 1_200_000
LONGEST_REMEMBERED = 64


def load_pieces(model_file: str) -> tuple[dict[str, tuple[int, float]], list[int]]:
    """Id and score of every text piece, and the ids of the 256 byte pieces.

    Raises for models that normalise text other than by marking blanks, and for those
    that weigh pieces by probability; merge-based ones rank them by whole numbers.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    if model.normalize(" a  ﬁ ") != f"{BLANK}{BLANK}a{BLANK}{BLANK}ﬁ{BLANK}":
        raise ValueError("needs a model without normalisation rules")
    pieces, codes = {}, [0] * 256
    for number in range(model.vocab_size()):
        name = model.id_to_piece(number)
        if model.is_byte(number):
            codes[int(name[3:5], 16)] = number
        elif not (model.is_control(number) or model.is_unknown(number) or model.is_unused(number)):
            pieces[name] = number, model.get_score(number)
    if any(score != int(score) for _, score in pieces.values()):
        raise ValueError("needs a merge-based model")
    return pieces, codes


class Transducer:
    """Encoder and decoder of one vocabulary; words met before are remembered.

    ``words`` and ``joins`` are memories to go on with, such as an earlier encoder's.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], codes: list[int],
                 words: dict[str, bytes] | None = None, joins: dict[tuple[str, str], str] | None = None):
        self.pieces, self.codes = pieces, codes
        # Every beginning of a piece, and the longest piece (or lone character) that begins it.
        self.arcs = {"": ""}
        for piece in pieces:
            for k in range(1, len(piece) + 1):
                start = piece[:k]
                if start not in self.arcs:
                    self.arcs[start] = start if k == 1 or start in pieces else self.arcs[start[:-1]]
        self.ids = {piece: number.to_bytes(4, "little") for piece, (number, _) in pieces.items()}
        self.texts = ({number: bytes([byte]) for byte, number in enumerate(codes)}
                      | {number: piece.encode() for piece, (number, _) in pieces.items()})
        self.joins = {} if joins is None else joins
        self.split: dict[str, list[str]] = {}
        self.words = {} if words is None else words

    def merged(self, text: str, parts_left: int = 1) -> list[str]:
        """Pieces of a short text by repeatedly merging the best pair, leftmost first."""
        parts = list(text)
        while len(parts) > parts_left:
            ranks = [(-self.pieces[a + b][1], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.pieces]
            if not ranks:
                break
            at = min(ranks)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def longest_after(self, left: str, piece: str) -> str:
        """The longest arc that begins ``piece`` and may follow ``left``, or nothing."""
        if piece not in self.pieces:  # a character spelled in bytes
            return piece
        found = piece
        while left and found in self.pieces and not self.stays_apart(left, found):
            found = self.arcs[found[:-1]]
        if len(self.joins) > REMEMBERED:
            self.joins.clear()
        self.joins[left, piece] = found
        return found

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` would give just these two pieces.

        Undoes their merges, latest first, looking for a better one across the border.
        """
        if 2 * BLANK in left + right:  # runs of blanks all have one score
            return self.merged(left + right) == [left, right]
        bar = np.inf
        while True:
            across = self.pieces.get(left + right)
            if across and -across[1] < bar:
                return False
            before = -self.pieces[left][1] if len(left) > 1 else -1.0
            after = -self.pieces[right][1] if len(right) > 1 else -1.0
            if before == after == -1.0:
                return True
            if before > after:
                bar, left = before, self.halves(left)[1]
            else:  # of equal merges the left one comes first
                bar, right = after + 0.5, self.halves(right)[0]

    def halves(self, piece: str) -> list[str]:
        """The two pieces whose merge makes ``piece``."""
        if piece not in self.split:
            self.split[piece] = self.merged(piece, 2)
        return self.split[piece]

    def shortest_path(self, word: str) -> list[str]:
        """Pieces of a word; a character outside the vocabulary stands for its bytes.

        Neighbours that fit all along make up the model's own pieces of the text
        so far, so at most one path of finite weight leads to each position.  The
        search follows long arcs first and enters no position twice.
        """
        arcs, joins, total = self.arcs, self.joins, len(word)
        path, start, closed = [""], 0, set()
        while start < total:
            piece = word[start]
            for end in range(start + 2, total + 1):
                longer = word[start:end]
                if longer not in arcs:
                    break
                piece = longer
            piece = arcs.get(piece, piece)
            while True:
                found = joins.get((path[-1], piece))
                if found is None:
                    found = self.longest_after(path[-1], piece)
                if found and start + len(found) not in closed:
                    break
                piece = arcs[found[:-1]]
                if not piece:  # no arc leads on from here
                    closed.add(start)
                    piece = path.pop()
                    start -= len(piece)
            path.append(found)
            start += len(found)
        return path[1:]

    def encode(self, text: str) -> bytes:
        """Piece ids as little-endian 32-bit integers."""
        return b"".join([self.words.get(w) or self.encode_word(w)
                         for w in re.findall(f"{BLANK}+[^{BLANK}]*", BLANK + text.replace(" ", BLANK))]) if text else b""

    def encode_word(self, word: str) -> bytes:
        found = b"".join([self.ids.get(piece) or np.array([self.codes[b] for b in piece.encode()], "<u4").tobytes()
                          for piece in self.shortest_path(word)])
        if len(word) <= LONGEST_REMEMBERED:
            if len(self.words) > REMEMBERED:
                self.words.clear()
            self.words[word] = found
        return found

    def decode(self, ids: bytes) -> str:
        """The text of piece ids, without the blank that encoding put in front."""
        out = b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return out.decode(errors="replace").replace(BLANK, " ")[1:]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_pieces, ids_crc32, restored and ids of every document's whole text.

    ``restored`` tells whether decoding gives the text back, which fails only for
    texts that hold the blank mark itself.  A null or empty text has no pieces.
    """
    # A Python worker keeps a broadcast value from task to task, and with it the memories filled there.
    machine = docs.sparkSession.sparkContext.broadcast((*load_pieces(model_file), {}, {}))
    names = ["doc_id", "n_pieces", "ids_crc32", "restored", "ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = Transducer(*machine.value)
        for batch in tx.slices(batches, "text"):
            texts = batch.column("text").fill_null("").to_pylist()
            ids = list(map(transducer.encode, texts))
            columns = [batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                       pa.array(map(zlib.crc32, ids), pa.int64()),
                       pa.array([transducer.decode(x) == text for x, text in zip(ids, texts)], pa.bool_()),
                       pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_pieces long, ids_crc32 long, restored boolean, ids binary")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, with their count, checksum and round trip."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))

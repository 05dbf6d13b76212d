"""Spelling variants: words one letter apart, found in a trie of letter counts.

Each word is described by how often it holds the letters of each group.  One
inserted letter adds one to a single count; one replaced letter also takes one
from another.  Words are arranged in a trie by their counts, group after group.
A depth-first search walks two tries together and spends a budget of one surplus
and one deficit on the way down.  The words of the leaves it reaches are compared
letter by letter.

The word's length and its counts of the first groups make a cell.  Every word is
stored in its own cell and looked up in those that one change can lead to.  Cells
with very many words are divided, so no task holds more than a fixed number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.storage import cut

MIN_LENGTH = 7  # letters of a word
MIN_COUNT = 2  # occurrences of a word
DOMINANCE = 10  # a form occurs so many times as often as its variant
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN = f"[A-Za-z\\u00C0-\\u00FF]{{{MIN_LENGTH},}}"
GROUPS = ["e", "a", "i", "n", "o", "r", "s", "t", "l", "u", "d", "c", "m", "gh", "bp", "fvw", "jkqxyz"]  # others: the last
CELL_GROUPS = 2  # counts that a cell's key holds
CELL_WORDS = 100_000  # stored words, and as many looked up from each cell, in one task
BLOCK = 1 << 19  # pairs of nodes, or of words, handled at once
GROUP_OF = np.full(256, len(GROUPS))
for number, letters in enumerate(GROUPS):
    GROUP_OF[[ord(letter) for letter in letters]] = number


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every maximal run of at least ``MIN_LENGTH`` letters; a null text has none.

    A-Z become small letters; other capitals stay as they are.
    """
    found = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(RUN), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word"))


def count_words(runs: DataFrame) -> DataFrame:
    """(word, n) of all words that are long and frequent enough."""
    return (runs.where(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= MIN_COUNT))


def cell_of(word: str, length: int = 0, counts: tuple[int, ...] = (0,) * CELL_GROUPS) -> Column:
    """The key of a word's cell, or of the one that differs from it by the given length and counts."""
    held = [F.length(word) - F.length(F.translate(word, letters, "")) for letters in GROUPS[:CELL_GROUPS]]
    return F.concat_ws(" ", F.length(word) + length, *[own + more for own, more in zip(held, counts)])


def one_change_away() -> list[tuple[int, tuple[int, ...]]]:
    """Differences (length, counts) to the cells a word is looked up in.

    Of two words of the same length, only one is looked up in the other's cell,
    unless they share one.
    """
    unit = [tuple(int(k == g) for k in range(CELL_GROUPS)) for g in range(CELL_GROUPS)]
    none = (0,) * CELL_GROUPS
    swaps = [tuple(np.subtract(a, b).tolist()) for k, a in enumerate(unit) for b in unit[k + 1:]]
    return [(length, counts) for length in (0, 1) for counts in [none, *unit]] + [(0, counts) for counts in swaps]


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n) for all words (word, n) that differ by one letter, both ways round."""
    places = [F.struct(cell_of("word", *change).alias("cell"), F.lit(not k).alias("home"))
              for k, change in enumerate(one_change_away())]
    stored = words.select("word", "n", cell_of("word").alias("cell"), F.lit(True).alias("home"))
    sought = words.select("word", "n", F.inline(F.array(*places)))
    parts = (stored.groupBy("cell").agg(F.count("*").alias("words"))
             .select("cell", F.ceil(F.col("words") / CELL_WORDS).cast("int").alias("parts")))
    own, every = F.pmod(F.hash("word"), "parts"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    stored = (stored.join(parts, "cell")
              .select("cell", own.alias("row"), every.alias("column"), "word", "n", "home", F.lit(True).alias("stored")))
    sought = (sought.join(parts, "cell")
              .select("cell", every.alias("row"), own.alias("column"), "word", "n", "home", F.lit(False).alias("stored")))
    pairs = (stored.union(sought).groupBy("cell", "row", "column")
             .applyInArrow(compare_cell, "word string, n long, home boolean, other string, other_n long")
             .where("not home or word < other"))  # words of one cell find each other twice
    return pairs.select(F.inline(F.array(
        F.struct("word", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))))


class Trie:
    """Words of one length by letter counts; level k's nodes are the distinct first k counts, in order."""

    def __init__(self, letters: np.ndarray, width: int):
        count, length = letters.shape
        owner = np.repeat(np.arange(count), length)
        held = np.bincount(owner * (len(GROUPS) + 1) + GROUP_OF[letters.ravel()], minlength=count * (len(GROUPS) + 1))
        held = held.reshape(count, -1)
        self.order = np.lexsort(held.T[::-1])
        node, self.keys, self.first = np.zeros(count, np.int64), [], []
        for counts in held[self.order].T:
            key = node * width + counts + 1
            new = np.diff(key, prepend=-1) != 0
            self.keys.append(key[new])
            self.first.append(np.searchsorted(key[new], np.arange(node[-1] + 2) * width))
            node = np.cumsum(new) - 1
        self.first.append(np.searchsorted(node, np.arange(node[-1] + 2)))


def expand(first: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every child of the nodes, and the position of its parent in ``nodes``."""
    size = first[nodes + 1] - first[nodes]
    parent = np.repeat(np.arange(len(nodes)), size)
    return parent, np.arange(len(parent)) - np.repeat(np.cumsum(size) - size, size) + first[nodes][parent]


def search(sought: Trie, stored: Trie, width: int, deficit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of word pairs whose counts differ by a surplus of one at most, and a deficit of ``deficit``."""
    root = np.zeros(1, np.int64)
    stack = [(0, root, root, root, root)]
    while stack:
        level, a, b, more, less = stack.pop()
        if len(a) > BLOCK:
            half = len(a) // 2
            stack += [(level, *(x[half:] for x in (a, b, more, less))), (level, *(x[:half] for x in (a, b, more, less)))]
        elif level == len(stored.keys):
            at, one = expand(sought.first[level], a)
            for start in range(0, len(one), BLOCK):
                part = slice(start, start + BLOCK)
                again, two = expand(stored.first[level], b[at[part]])
                yield sought.order[one[part][again]], stored.order[two]
        elif len(a):
            at, child = expand(sought.first[level], a)
            count = sought.keys[level][child] % width
            reached = []
            for change in range(-deficit, 2):
                free = np.flatnonzero(more[at] < 1) if change > 0 else np.flatnonzero(less[at] < 1) if change else slice(None)
                key = b[at[free]] * width + count[free] + change
                found = np.searchsorted(stored.keys[level], key)
                hit = stored.keys[level][np.minimum(found, len(stored.keys[level]) - 1)] == key
                parent = at[free][hit]
                reached.append((child[free][hit], found[hit], more[parent] + (change > 0), less[parent] + (change < 0)))
            stack.append((level + 1, *map(np.concatenate, zip(*reached))))


def one_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one replaced letter, or by one that only ``b`` has."""
    length = a.shape[1]
    if b.shape[1] == length:
        return (a != b).sum(1) == 1
    before, after = a != b[:, :-1], a != b[:, 1:]
    same_until = np.where(before.any(1), before.argmax(1), length)
    same_after = np.where(after.any(1), length - after[:, ::-1].argmax(1), 0)
    return same_until >= same_after


def compare_cell(cell: pa.Table) -> pa.Table:
    """Pairs of a word looked up in the cell and a word stored there that are one letter apart."""
    words = cell["word"].to_pylist()
    is_stored, sizes = cell["stored"].to_numpy(), np.array([len(word) for word in words])
    members = np.flatnonzero(is_stored)
    ones, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(members):
        length = int(sizes[members[0]])
        width = length + 4
        letters = letter_rows(words, members, length)
        stored = Trie(letters, width)
        for shorter in (0, 1):
            rows = np.flatnonzero(~is_stored & (sizes == length - shorter))
            if not len(rows):
                continue
            mine = letter_rows(words, rows, length - shorter)
            for a, b in search(Trie(mine, width), stored, width, 1 - shorter):
                step = max(1, (BLOCK * 16) // length)
                for start in range(0, len(a), step):
                    x, y = a[start:start + step], b[start:start + step]
                    near = one_apart(mine[x], letters[y])
                    ones.append(rows[x[near]])
                    others.append(members[y[near]])
    one, other = pa.array(np.concatenate(ones)), pa.array(np.concatenate(others))
    return pa.table({"word": cell["word"].take(one), "n": cell["n"].take(one), "home": cell["home"].take(one),
                     "other": cell["word"].take(other), "other_n": cell["n"].take(other)})


def letter_rows(words: list[str], rows: np.ndarray, length: int) -> np.ndarray:
    """One row of letter codes for each word; all have ``length`` letters."""
    text = "".join([words[row] for row in rows.tolist()])
    return np.frombuffer(text.encode("latin-1"), np.uint8).reshape(len(rows), length)


def variant_forms(words: DataFrame) -> DataFrame:
    """word, form, root, n, n_near and form_n of all words (word, n).

    A word's form is the most frequent word one letter apart, if that occurs at least
    ``DOMINANCE`` times as often; of equally frequent ones the first in code-point order.
    ``root`` follows the forms to the last one.
    """
    words = cut(words)
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    chosen = F.when(-F.col("best.rank") >= DOMINANCE * F.col("n"), F.col("best"))
    found = cut(words.join(near, "word", "left").select(
        "word", chosen["other"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        (-chosen["rank"]).alias("form_n")))

    # Every step multiplies the count, so the most frequent word bounds the length of a chain.
    roots, steps = found.where("form is not null").select("word", F.col("form").alias("root")), 1
    longest = len(str((words.agg(F.max("n")).first()[0] or 0) // MIN_COUNT))
    while steps < longest:
        further = roots.toDF("root", "next")
        roots, steps = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), 2 * steps
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

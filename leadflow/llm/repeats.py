"""Removal of long passages that already occur earlier in the corpus.

A byte goes if a ``WINDOW``-byte string that covers it also starts earlier, in a
document with a smaller id or further up in the same one.  Equal windows share an
anchor (see ``anchors``), so the corpus falls into small independent groups:

1. each document is cut into runs of windows with one anchor, known by hash;
2. runs whose anchor occurs once are free of repeats;
3. of runs with equal text the earliest stays and the others go as a whole;
4. the different runs of one anchor are suffix sorted together, which puts equal
   windows side by side, and the earliest of them stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm import text as tx
from leadflow.llm.anchors import window_runs
from leadflow.llm.storage import read_table, stored
from leadflow.llm.suffix_array import suffix_array

WINDOW = 100
CROWD = 10_000  # different runs of one anchor that are sorted together at most


def later_copies(body: np.ndarray, anchor: np.ndarray, doc_id: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Mask of the runs whose text another of these runs holds further up."""
    order = np.lexsort((span, doc_id, body))
    body, anchor, doc_id, span = (x[order] for x in (body, anchor, doc_id, span))
    new = np.ones(len(order), bool)
    new[1:] = (body[1:] != body[:-1]) | (anchor[1:] != anchor[:-1])
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    found = np.zeros(len(order), bool)
    found[order] = (doc_id != doc_id[head]) | (span != span[head])
    return found


def find_runs(docs: DataFrame) -> DataFrame:
    """anchor, body, doc_id, span and copied of every run of windows with one anchor.

    ``body`` is the hash of the run's text.  ``span`` packs its first window's
    start, the number of further windows and the anchor's distance from the start.

    Runs that repeat an earlier one of the same batch need no more comparing.  What
    they cover comes as ``copied`` ranges, joined where they touch: ``span`` is the
    start, ``body`` the end, and ``anchor`` a number that spreads them evenly.  So a
    passage held by very many documents leaves only one run a batch to bring together.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            text = tx.flat_bytes(batch.column("text"))
            anchor, at, first, last = window_runs(text, WINDOW)
            body = tx.SpanHasher(text.data)(first, last + WINDOW)
            owner = np.searchsorted(text.offsets, first, "right") - 1
            begin = text.offsets[owner]
            span = (first - begin << 14) | (last - first << 7) | (at - first)
            ids = batch.column("doc_id").cast(pa.int64())
            number = ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)[owner]
            copied = later_copies(body, anchor, number, span)
            goes_on = np.zeros(len(copied) + 1, bool)  # whether a copied run continues the one before it
            goes_on[1:-1] = copied[1:] & copied[:-1] & (owner[1:] == owner[:-1])
            head, tail = copied & ~goes_on[:-1], copied & ~goes_on[1:]
            rest = np.flatnonzero(~copied)
            spread = tx.mix(number[head].view(np.uint64)) >> np.uint64(40)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([anchor[rest], spread]).view(np.int64)),
                 pa.array(np.concatenate([body[rest].view(np.int64), (last - begin)[tail] + WINDOW])),
                 ids.take(pa.array(np.concatenate([owner[rest], owner[head]]))),
                 pa.array(np.concatenate([span[rest], (first - begin)[head]])),
                 pa.array(np.arange(len(rest) + head.sum()) >= len(rest))],
                ["anchor", "body", "doc_id", "span", "copied"])

    return docs.select("doc_id", "text").mapInArrow(
        runs, "anchor long, body long, doc_id long, span long, copied boolean")


def with_texts(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """anchor, doc_id, first, at and text of each run in (anchor, doc_id, span)."""
    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "span")).alias("runs"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            rows = []
            for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs"))):
                data = text.encode()
                for run in spans:
                    first, more, at = run["span"] >> 14, run["span"] >> 7 & 127, run["span"] & 127
                    rows.append((run["anchor"], doc_id, first, at, data[first:first + more + WINDOW]))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)],
                                             ["anchor", "doc_id", "first", "at", "data"])

    return (docs.select("doc_id", "text").join(wanted, "doc_id")
            .mapInArrow(fetch, "anchor long, doc_id long, first long, at int, data binary"))


def common_length(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    size = min(len(a), len(b))
    differs = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differs.bit_length() + 7) // 8


def longest_shared(parts: list[bytes]) -> list[int]:
    """For each string, its longest common prefix with any of the others."""
    order = sorted(range(len(parts)), key=parts.__getitem__)
    best = [0] * len(parts)
    for a, b in zip(order, order[1:]):
        size = common_length(parts[a], parts[b])
        best[a], best[b] = max(best[a], size), size
    return best


def repeated_windows(runs: list[tuple[int, int, int, bytes]]) -> list[tuple[int, int, int]]:
    """Byte ranges (doc_id, start, end) of windows that an earlier run also holds.

    ``runs`` are (doc_id, first, at, data) of one anchor, which lies at ``at``.
    What no other run shares around the anchor is left out before sorting.
    """
    right = longest_shared([data[at:] for _, _, at, data in runs])
    left = longest_shared([data[:at][::-1] for _, _, at, data in runs])
    texts, places = [], []
    for (doc_id, first, at, data), before, after in zip(runs, left, right):
        if before + after >= WINDOW:
            texts.append(np.frombuffer(data, np.uint8)[at - before:at + after].astype(np.int16) + 1)
            places.append((doc_id, first + at - before))
    if len(texts) < 2:
        return []
    joined = np.concatenate([x for text in texts for x in (text, np.zeros(1, np.int16))])
    raw = joined.astype("<i2").tobytes()
    owner: list[int] = []
    for k, text in enumerate(texts):
        owner += [k] * (len(text) - WINDOW + 1) + [-1] * WINDOW
    starts = np.cumsum([0] + [len(t) + 1 for t in texts]).tolist()

    found, same, last = [], [], b""
    for at in [*suffix_array(joined), -1]:
        if at >= 0 and owner[at] < 0:
            continue
        window = raw[2 * at:2 * (at + WINDOW)] if at >= 0 else b""
        if window != last:
            if len(same) > 1:
                same.sort()
                found += same[1:]
            same, last = [], window
        if at >= 0:
            doc_id, first = places[owner[at]]
            same.append((doc_id, first + at - starts[owner[at]]))
    return merge_windows(sorted(found))


def merge_windows(starts: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Join sorted window starts (doc_id, start) that overlap or touch into ranges."""
    ranges: list[tuple[int, int, int]] = []
    for doc_id, start in starts:
        if ranges and ranges[-1][0] == doc_id and start <= ranges[-1][2]:
            ranges[-1] = (doc_id, ranges[-1][1], start + WINDOW)
        else:
            ranges.append((doc_id, start, start + WINDOW))
    return ranges


def sort_groups(runs: DataFrame) -> DataFrame:
    """Repeated ranges (doc_id, start, end) among the different runs of each anchor."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ranges(group: list) -> pa.RecordBatch:
            found = repeated_windows(group)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([],) * 3)],
                                              ["doc_id", "start", "end"])

        current, group = None, []
        for batch in batches:
            for anchor, *run in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc_id", "first", "at", "data"))):
                if anchor != current:
                    if len(group) > 1:
                        yield ranges(group)
                    current, group = anchor, []
                group.append(run)
        if len(group) > 1:
            yield ranges(group)

    return (runs.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "doc_id long, start long, end long"))


def compare_crowds(runs: DataFrame) -> DataFrame:
    """The same for anchors with too many runs for one task: windows are grouped by text."""
    windows = runs.select("doc_id", F.posexplode(F.expr(
        f"transform(sequence(0, length(data) - {WINDOW}), k -> substring(data, k + 1, {WINDOW}))")).alias("k", "window"),
        "first").select("window", "doc_id", (F.col("first") + F.col("k")).alias("start"))
    place = F.struct("doc_id", "start")
    earliest = windows.groupBy("window").agg(F.min(place).alias("place"), F.count("*").alias("n")).where("n > 1")
    return (windows.join(earliest, "window").where(place != F.col("place"))
            .select("doc_id", "start", (F.col("start") + WINDOW).alias("end")))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges (doc_id, start, end) to remove; they may overlap.

    ``docs`` should come from a stored table: a batch that is read again after a
    lost executor has to hold the same rows.
    """
    same_anchor = F.count("*").over(Window.partitionBy("anchor"))
    found = stored(find_runs(docs).withColumn("n", same_anchor).where("copied or n > 1").drop("n"))
    runs = found.where("not copied")
    place = F.struct("doc_id", "span")
    bodies = runs.groupBy("anchor", "body").agg(F.min(place).alias("place"), F.count("*").alias("n"))
    first = F.shiftright("span", 14)
    later = (runs.join(bodies.where("n > 1").select("anchor", "body", "place"), ["anchor", "body"])
             .where(place != F.col("place"))
             .select("doc_id", first.alias("start"), (first + F.shiftright("span", 7).bitwiseAND(127) + WINDOW).alias("end")))
    copies = found.where("copied").select("doc_id", F.col("span").alias("start"), F.col("body").alias("end")).union(later)

    several = bodies.groupBy("anchor").agg(F.count("*").alias("runs")).where("runs > 1")
    different = bodies.join(several, "anchor").select("anchor", "place.doc_id", "place.span", "runs")
    sorted_apart = sort_groups(with_texts(different.where(F.col("runs") <= CROWD), docs))
    crowds = different.where(F.col("runs") > CROWD)
    if crowds.isEmpty():
        return copies.union(sorted_apart)
    return copies.union(sorted_apart).union(compare_crowds(with_texts(crowds, docs)))


def merged(ranges: list[dict]) -> list[tuple[int, int]]:
    """Disjoint ranges in order, from overlapping or touching ones."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def kept_bytes(data: bytes, ranges: list[tuple[int, int]]) -> bytes:
    """``data`` without the given disjoint ranges."""
    starts, ends = [0, *(e for _, e in ranges)], [*(s for s, _ in ranges), len(data)]
    return b"".join(data[a:b] for a, b in zip(starts, ends))


def with_ranges(docs: DataFrame) -> DataFrame:
    """The documents and their ranges to remove, null where there are none."""
    found = repeated_ranges(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("_ranges"))
    return docs.join(found, "doc_id", "left")


def removal_report(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every document.

    Null texts count as empty.  Rows with one doc_id count as one document's
    copies and get the same ranges.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            rows = []
            for doc_id, text, ranges in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "_ranges"))):
                data, spans = (text or "").encode(), merged(ranges or [])
                rows.append((doc_id, len(data), sum(e - s for s, e in spans), len(spans),
                             hashlib.sha256(kept_bytes(data, spans)).hexdigest()))
            kinds = [pa.int64()] * 4 + [pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return with_ranges(docs.select("doc_id", "text")).mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages taken out of their text.

    A character of which only some bytes go is dropped; null texts stay null.
    """
    columns = docs.columns

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            texts = [text if not ranges else kept_bytes(text.encode(), merged(ranges)).decode(errors="ignore")
                     for text, ranges in zip(batch.column("text").to_pylist(), batch.column("_ranges").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, batch.column(c).type) if c == "text" else batch.column(c) for c in columns], columns)

    return with_ranges(docs).select(*columns, "_ranges").mapInArrow(rewrite, docs.schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to passages that occur earlier."""
    return removal_report(read_table(spark, data_dir, "documents"))

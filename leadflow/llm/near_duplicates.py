"""Near-duplicate documents through a MinHash LSH forest.

Equal shingle sets are first collapsed to one representative.  Each tree of the
forest orders the representatives by the same MinHash signature read from
another place.  Documents that agree on the first values of a tree form a
region.  Candidates come from regions in two ways:

* every member is compared with the region's smallest id, which joins a large
  group of near copies with one comparison each;
* where a region still holds documents that are not connected, their shingle sets
  are compared with all others of the region.

Links are confirmed on the full shingle sets.  Very long documents are compared by
a sample of their sets first, and only likely pairs are looked at in full.

The documents of regions too crowded for that, or with more likely pairs than are
looked at, are joined on their rarest shingles instead: two sets that are similar enough always share one of these, while a
template that many documents follow is common and brings no two of them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import text as tx
from leadflow.llm.components import link_components
from leadflow.llm.quality import repeated_per_document
from leadflow.llm.storage import cut, read_table

SHINGLE = 5  # words
SIMILAR_PERCENT = 80
TREES = 21
DEPTH = 3  # signature values shared in a region
VALUES = TREES * DEPTH
LEAF = 4000  # documents of a region, or holders of a rare shingle, that one task compares
SLOT_BITS = 18  # shingles are counted by so many leading bits of their hash
SAMPLE = 512  # smallest shingle hashes that stand for a larger set within a region
LIKELY_PERCENT = 70  # estimated from samples; similar sets reach 80, give or take 2
CLOSEST = 20  # likely pairs of a document that are looked at in full; with more, its region is joined
FACTORS = np.random.default_rng(7).integers(1, 1 << 31, (VALUES, 2), dtype=np.uint32) * 2 + np.uint32(1)


def shingle_sets(text: tx.Bytes, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all documents in order, and where each document's begin.

    A text of fewer words than ``size`` has its whole word sequence as one shingle.
    """
    text = tx.Bytes(tx.LOWER[text.data], text.offsets)
    words = tx.split_words(text)
    hashes = tx.SpanHasher(text.data)(words.start, words.end)
    count = np.diff(words.first)
    whole = np.flatnonzero(tx.full_windows(words.first, size))
    found, owner = [tx.shingle_hashes(hashes, size)[whole]], [words.documents()[whole]]
    for length in range(1, size):
        short = np.flatnonzero(count == length)
        at = words.first[short]
        code = np.full(len(short), length, np.uint64)
        for k in range(length):
            code = tx.mix(code * np.uint64(tx.BASE) + hashes[at + k])
        found.append(code)
        owner.append(short)
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    found, owner = found[order], owner[order]
    _, again = repeated_per_document(found, owner)
    return found[~again], np.searchsorted(owner[~again], np.arange(len(count) + 1))


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """(documents, VALUES) smallest permuted hash of each set; 0 for empty sets."""
    out = np.zeros((len(first) - 1, VALUES), np.uint32)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
        for k, (a, b) in enumerate(FACTORS):
            out[filled, k] = np.minimum.reduceat(low * a + high * b, first[filled])
    return out


def sketch(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """doc_id, n_shingles, two set hashes and signature of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            hashes, first = shingle_sets(tx.flat_bytes(batch.column("text")), size)
            values = signatures(hashes, first)
            totals = [tx.sums_by_document(tx.mix(hashes + np.uint64(salt)).view(np.int64), first) for salt in (1, 2)]
            places = pa.array(np.arange(len(first), dtype=np.int32) * VALUES)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), *map(pa.array, totals),
                 pa.ListArray.from_arrays(places, pa.array(values.view(np.int32).ravel()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        measure, "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>")


def full_sets(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """doc_id and distinct shingle hashes of every document."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            hashes, first = shingle_sets(tx.flat_bytes(batch.column("text")), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(
                    pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(collect, "doc_id long, shingles array<long>")


def region_key(tree: F.Column) -> F.Column:
    """Hash of the first signature values in a tree's order."""
    return F.xxhash64(tree, F.slice("signature", tree * DEPTH + 1, DEPTH))


def confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(first, "a").join(second, "b")
            .where(100 * both >= SIMILAR_PERCENT * (F.size("x") + F.size("y") - both)).select("a", "b"))


def similar_size(a: str, b: str) -> F.Column:
    return 100 * F.least(a, b) >= SIMILAR_PERCENT * F.greatest(a, b)


def unfinished(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members (key, id, n) of the regions that hold several labels, with label and the region's count of members."""
    rows = members.join(labels, "id", "left").select("key", "id", "n", F.coalesce("component", "id").alias("label"))
    sizes = (rows.groupBy("key").agg(F.count("*").alias("members"), F.min("label").alias("l"), F.max("label").alias("h"))
             .where("l != h").select("key", "members"))
    return cut(rows.join(sizes, "key"))


def region_links(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (home, a, b, sure, more) between documents of a region that are not connected so far.

    ``home`` is the region's key.  Pairs that are not sure are likely only; ``more``
    marks those of documents with further likely pairs, which are not given.
    """
    samples = sets.select("id", F.slice(F.array_sort("shingles"), 1, SAMPLE).alias("sample"))
    return (rows.select(F.col("key").alias("home"), "id", "n", "label").join(samples, "id")
            .groupBy("home").applyInArrow(compare_region, "home long, a long, b long, sure boolean, more boolean"))


def rarest_shingles(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The rarest shingles of documents (id, label): id, n, label, shingle, place and short.

    All sets are ordered alike, rare shingles first.  Of two sets that are similar
    enough, the first shingle they share has such a low ``place`` (from 1) in both that
    the larger set lists it here, and the smaller one too, as one of its ``short`` list.
    """
    wanted = sets.join(docs, "id")
    slots = (wanted.select(F.explode("shingles").alias("shingle"))
             .select(F.shiftrightunsigned("shingle", 64 - SLOT_BITS).alias("slot")))
    counted = slots.groupBy("slot").agg(F.count("*").alias("n")).toArrow()
    holders = np.zeros(1 << SLOT_BITS, np.int64)
    holders[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    common = docs.sparkSession.sparkContext.broadcast(holders)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("shingles")
            values, size = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(size)), size)
            often = common.value[values.view(np.uint64) >> np.uint64(64 - SLOT_BITS)]
            order = np.lexsort((values, often, owner))
            place = np.arange(len(values)) - np.repeat(np.cumsum(size) - size, size) + 1
            n = size[owner]
            listed = 100 * (n - place + 1) >= SIMILAR_PERCENT * n
            short = (100 + SIMILAR_PERCENT) * (n - place + 1) >= 2 * SIMILAR_PERCENT * n
            rows = pa.array(owner[listed])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), pa.array(n[listed]), batch.column("label").take(rows),
                 pa.array(values[order][listed]), pa.array(place[listed]), pa.array(short[listed])],
                ["id", "n", "label", "shingle", "place", "short"])

    return wanted.select("id", "label", "shingles").mapInArrow(
        choose, "id long, n long, label long, shingle long, place long, short boolean")


def rare_pairs(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs (a, b) of documents (id, label) with different labels that can be similar enough.

    Among the holders of a shingle, those of the most frequent label meet only the
    others, and the holders that meet are dealt out ``LEAF`` at a time.
    """
    listed = cut(rarest_shingles(docs, sets))
    held = (listed.groupBy("shingle", "label").agg(F.count("*").alias("c")).groupBy("shingle")
            .agg(F.max_by("label", "c").alias("most"), F.sum("c").alias("holders"), F.count("*").alias("labels"))
            .where("labels > 1").select("shingle", "most", F.ceil(F.col("holders") / LEAF).cast("int").alias("shares")))
    rows = listed.join(held, "shingle").withColumn("other", F.col("label") != F.col("most"))
    larger = rows.select("shingle", "other", F.pmod(F.hash("id"), "shares").alias("share"),
                         F.struct("id", "n", "label", "place").alias("x"))
    meets = F.when(F.col("other"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    smaller = (rows.where("short")
               .select("shingle", "shares", F.explode(meets).alias("other"), F.struct("id", "n", "label", "place").alias("y"))
               .select("shingle", "other", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), "y"))
    # What two sets can share from a common shingle on.
    rest = 1 + F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    return (larger.join(smaller, ["shingle", "other", "share"])
            .where("x.label != y.label and x.n >= y.n").where(similar_size("x.n", "y.n"))
            .where((100 + SIMILAR_PERCENT) * rest >= SIMILAR_PERCENT * (F.col("x.n") + F.col("y.n")))
            .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct())


def compare_region(region: pa.Table) -> pa.Table:
    """Compare each document outside the region's largest label with all others.

    Between sets of up to ``SAMPLE`` shingles the links are sure, and one is given
    for every two labels that they join.  Where a larger set takes part, each
    document's ``CLOSEST`` likeliest partners with other labels are given.
    """
    ids, sizes, labels = (region[c].to_numpy() for c in ("id", "n", "label"))
    samples = region["sample"].combine_chunks()
    values, counts = samples.flatten().to_numpy(), samples.value_lengths().to_numpy()
    first = np.concatenate([[0], np.cumsum(counts)])
    order = np.argsort(values, kind="stable")
    holders = np.repeat(np.arange(len(ids)), counts)[order]  # of each shingle in turn
    ranked = values[order]
    starts, ends = np.searchsorted(ranked, values), np.searchsorted(ranked, values, "right")
    sampled = sizes > SAMPLE
    reach = np.where(sampled, values[first[1:] - 1], np.iinfo(np.int64).max)  # a sample is complete up to here

    _, group, members = np.unique(labels, return_inverse=True, return_counts=True)
    links = []
    for row in np.flatnonzero(group != members.argmax()):
        own = slice(first[row], first[row + 1])
        both = np.bincount(np.concatenate([holders[a:b] for a, b in zip(starts[own].tolist(), ends[own].tolist())]),
                           minlength=len(ids))
        theirs = np.add.reduceat(values <= reach[row], first[:-1], dtype=np.int64) if sampled[row] else counts
        either = theirs + np.searchsorted(values[own], reach, "right") - both
        unsure = sampled | sampled[row]
        linked = ~unsure & (100 * both >= SIMILAR_PERCENT * either)
        while len(other := np.flatnonzero(linked & (group != group[row]))):
            links.append((row, other[0], True, False))
            group[group == group[other[0]]] = group[row]
        likely = np.flatnonzero(unsure & (100 * both >= LIKELY_PERCENT * either) & (group != group[row]))
        best = np.lexsort((ids[likely], -both[likely] / either[likely]))[:CLOSEST]
        links += [(row, other, False, len(likely) > CLOSEST) for other in likely[best]]
    a, b, sure, more = np.array(links, np.int64).reshape(-1, 4).T
    return pa.table({"home": np.repeat(region["home"].to_numpy()[:1], len(a)),
                     "a": np.maximum(ids[a], ids[b]), "b": np.minimum(ids[a], ids[b]),
                     "sure": sure.astype(bool), "more": more.astype(bool)})


def group_documents(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document, by shingles of ``size`` words.

    Texts without a word have no shingle and stand alone, copies included.  A
    component is named by its smallest doc_id, the one that is kept.
    """
    sketches = cut(sketch(docs, size))
    reps = cut(sketches.where("n_shingles > 0").groupBy("set_a", "set_b")
               .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")))
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    rows = (reps.select("id", "n", "signature", trees)
            .select("id", "n", "tree", region_key(F.col("tree")).alias("key")))
    regions = rows.groupBy("key").agg(F.count("*").alias("members"), F.min(F.struct("id", "n")).alias("hub"))
    members = cut(rows.join(regions.where("members > 1").drop("members"), "key"))

    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = cut(full_sets(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), size)
               .withColumnRenamed("doc_id", "id"))
    stars = (members.where("id != hub.id").where(similar_size("n", "hub.n"))
             .select(F.col("id").alias("a"), F.col("hub.id").alias("b")).distinct())
    labels = link_components(confirm(stars, sets))
    rows = unfinished(members, labels)
    pairs = cut(region_links(rows.where(F.col("members") <= LEAF), sets))
    likely = pairs.where("not sure").select("a", "b").distinct()
    labels = link_components(labels.toDF("a", "b").union(pairs.where("sure").select("a", "b")).union(confirm(likely, sets)))
    left = rows.where(F.col("members") > LEAF).select("key").union(pairs.where("more").select("home")).distinct()
    rows = unfinished(members.join(left, "key", "left_semi"), labels)
    if not rows.isEmpty():
        found = confirm(rare_pairs(rows.select("id", "label").distinct(), sets), sets)
        labels = link_components(labels.toDF("a", "b").union(found))

    classes = (reps.withColumnRenamed("id", "rep").join(labels.withColumnRenamed("id", "rep"), "rep", "left")
               .select("set_a", "set_b", F.coalesce("component", "rep").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (sketches.drop("signature").join(classes, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """The documents without all but one of each group of near duplicates."""
    surplus = group_documents(docs, size).where("not kept").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by shingles of four words."""
    return group_documents(read_table(spark, data_dir, "documents"), 4)

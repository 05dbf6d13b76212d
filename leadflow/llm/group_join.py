"""Exact similarity join of documents through a token-group matrix.

Similar documents are put into groups, and the matrix stores the union of each
group's shingles.  A document can only have a partner in a group whose union holds
at least 80 % of its own shingles, so only such groups are opened, and their members
are compared on full sets.

* Equal sets are one document here.
* A document is left out once more than 20 % of its shingles are in no other
  document; part of the shingles is enough to see that of most documents.
* Documents with the same smallest or the same largest shingle hash form the first groups.
  These are opened at once, and documents that turn out to be linked form the groups of the matrix.
* The matrix then finds every link between these groups.  A document looks for groups
  by its rarest shingles only, as one of them must lie in a group that qualifies.

No link between different groups is lost.  Within a group only as many are made
as it takes to connect it, so thousands of near copies do not give all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm import text as tx
from leadflow.llm.components import link_components
from leadflow.llm.near_duplicates import SHINGLE, SIMILAR_PERCENT, confirm, full_sets, shingle_sets, similar_size
from leadflow.llm.storage import bucketed, cut, read_table, stored

OTHER_PERCENT = 100 - SIMILAR_PERCENT  # of a set's shingles, at most, are missing in a similar one
PART_SHINGLES = 100_000  # of a group's members that one task compares
SAMPLED = (2, 5)  # share of all shingles that shows whether a document can have a partner


def set_hashes(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles and two hashes of each document's shingle set."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            hashes, first = shingle_sets(tx.flat_bytes(batch.column("text")), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), *whole_set_hashes(hashes, first)],
                ["doc_id", "n_shingles", "set_a", "set_b"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, n_shingles long, set_a long, set_b long")


def whole_set_hashes(hashes: np.ndarray, first: np.ndarray) -> list[pa.Array]:
    return [pa.array(tx.sums_by_document(tx.mix(hashes + np.uint64(salt)).view(np.int64), first)) for salt in (1, 2)]


def lone_shingles(docs: DataFrame, size: int) -> DataFrame:
    """(set_a, lone): how many of a set's sampled shingles are in no other set; sets without any are left out."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            hashes, first = shingle_sets(tx.flat_bytes(batch.column("text")), size)
            chosen = hashes % np.uint64(SAMPLED[1]) < SAMPLED[0]
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))[chosen]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[chosen].view(np.int64)), whole_set_hashes(hashes, first)[0].take(pa.array(owner))],
                ["shingle", "set_a"])

    return (docs.select("text").mapInArrow(sample, "shingle long, set_a long")
            .groupBy("shingle").agg(F.min("set_a").alias("set_a"), F.max("set_a").alias("last")).where("set_a = last")
            .groupBy("set_a").agg(F.count("*").alias("lone")))


def compare_group(group: pa.Table) -> pa.Table:
    """Links (a, b) that connect all similar members (id, shingles) of a group."""
    ids, lists = group["id"].to_numpy(), group["shingles"].combine_chunks()
    counts = lists.value_lengths().to_numpy().astype(np.int64)
    first = np.concatenate([[0], np.cumsum(counts)])
    _, token, often = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(ids)), counts)[np.argsort(token, kind="stable")]
    start = np.concatenate([[0], np.cumsum(often)])
    label, links = np.arange(len(ids)), []

    def connect(row: int) -> None:
        own = token[first[row]:first[row + 1]]
        both = np.bincount(np.concatenate([holders[start[t]:start[t + 1]] for t in own.tolist()]), minlength=len(ids))
        linked = 100 * both >= SIMILAR_PERCENT * (counts + counts[row] - both)
        while len(other := np.flatnonzero(linked & (label != label[row]))):
            links.append((row, other[0]))
            label[label == label[other[0]]] = label[row]

    often = np.add.reduceat(often[token], first[:-1]) / counts
    connect(int(often.argmax()))
    # Of two members in different components, one at least is not in the largest.
    for row in np.flatnonzero(label != np.bincount(label).argmax()):
        connect(row)
    a, b = ids[np.array(links, np.int64).reshape(-1, 2).T]
    return pa.table({"a": a, "b": b})


def typical_member(group: pa.Table) -> pa.Table:
    """The member whose shingles are the most frequent in the group, which most near copies are similar to."""
    lists = group["shingles"].combine_chunks()
    _, token, often = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    counts = lists.value_lengths().to_numpy()
    mean = np.add.reduceat(often[token], np.cumsum(counts) - counts) / counts
    return group.select(["home", "id"]).slice(int(mean.argmax()), 1)


def first_groups(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links inside the first groups of documents (id, n, shingles), and the centres (id) of the large groups.

    Large groups are divided by hash.  Each part also holds the group's centre, which
    connects near copies in different parts.
    """
    homes = F.explode(F.array_distinct(F.array(F.array_min("shingles"), F.array_max("shingles")))).alias("home")
    keyed = sets.select("id", "n", homes)
    parts = F.ceil(F.sum("n") / PART_SHINGLES).cast("int").alias("parts")
    groups = keyed.groupBy("home").agg(F.count("*").alias("members"), parts).where("members > 1")
    placed = cut(keyed.join(groups, "home").select("home", "id", "parts", F.pmod(F.hash("id"), "parts").alias("part")))
    shingles = sets.select("id", "shingles")
    centres = cut(placed.where("parts > 1 and part = 0").select("home", "id").join(shingles, "id")
                  .groupBy("home").applyInArrow(typical_member, "home long, id long"))
    everywhere = centres.join(groups, "home").select(
        "home", "id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    links = (placed.select("home", "id", "part").union(everywhere).distinct().join(shingles, "id")
             .groupBy("home", "part").applyInArrow(compare_group, "a long, b long"))
    return links, centres.select("id").distinct()


def with_partners(sets: DataFrame) -> DataFrame:
    """The documents (id, n, label, shingles) that can have a partner with another label.

    At least 80 % of their shingles must be held under other labels too.  ``shared`` counts these.
    """
    tokens = sets.select("id", "n", "label", F.explode("shingles").alias("shingle"))
    held = stored(tokens.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                  .where("low < high").select("shingle"))
    shared = tokens.join(held, "shingle").groupBy("id", "n").agg(F.count("*").alias("shared"))
    found = stored(shared.where(100 * F.col("shared") >= SIMILAR_PERCENT * F.col("n")).select("id", "shared"))
    return sets.select("id", "n", "label", "shingles").join(found, "id")


def group_unions(matrix: DataFrame) -> DataFrame:
    """(group, union): each group's shingles of the matrix (group, shingle), in arrays of bounded size."""
    slices = matrix.groupBy("group").agg(F.ceil(F.count("*") / PART_SHINGLES).cast("int").alias("slices"))
    return (matrix.join(slices, "group").groupBy("group", F.pmod(F.xxhash64("shingle"), "slices").alias("slice"))
            .agg(F.collect_list("shingle").alias("union")).drop("slice"))


def links_between_groups(sets: DataFrame, labels: DataFrame, centres: DataFrame) -> DataFrame:
    """Links that connect all similar documents (id, n, shingles) in different groups (id, component).

    The smaller document of a pair looks for the larger one.  Two similar sets share so
    much of the smaller one that this leaves few documents and few groups.
    """
    grouped = sets.join(labels, "id", "left").select("id", "n", F.coalesce("component", "id").alias("label"), "shingles")
    left = stored(with_partners(with_partners(grouped)))
    tokens = left.select("id", "n", "label", F.explode("shingles").alias("shingle"))
    matrix = cut(tokens.groupBy("shingle", F.col("label").alias("group")).agg(F.count("*").alias("holders")))

    # Sets of n and m >= n shingles share (n + m) * 80 / 180 at least.  All are sorted alike, rare shingles
    # first, so the first one that two similar sets share has at least so many after it in both.
    missing = F.floor(F.col("n") * OTHER_PERCENT / (100 + SIMILAR_PERCENT))
    common = matrix.groupBy("shingle").agg(F.sum("holders").alias("holders"))
    before = F.row_number().over(Window.partitionBy("id").orderBy("holders", "shingle")) - 1
    first = cut(tokens.join(common, "shingle").withColumn("before", before)
                .where(100 * F.col("before") <= OTHER_PERCENT * F.col("n")).drop("holders"))
    seekers = left.where(F.col("n") - F.col("shared") <= missing).select("id")
    rarest = first.where(F.col("before") <= missing).join(seekers, "id", "left_semi")
    reach = 100 * F.col("n") - (100 + SIMILAR_PERCENT) * F.col("before")
    groups = first.groupBy("shingle", F.col("label").alias("group")).agg(F.max(reach).alias("reach"), F.min("n").alias("least"))
    sought = (rarest.join(groups, "shingle").where("group != label").where(F.col("reach") >= SIMILAR_PERCENT * F.col("n"))
              .where(reach >= SIMILAR_PERCENT * F.greatest("least", "n")).select("id", "group").distinct())
    held = (sought.join(left.select("id", "n", "shingles"), "id").join(group_unions(matrix), "group")
            .groupBy("id", "n", "group").agg(F.sum(F.size(F.array_intersect("shingles", "union"))).alias("held")))
    opened = cut(held.where(F.col("n") - F.col("held") <= missing).select("id", "group"))

    # A group's centre comes first: where it is similar, the other members need not be looked at.
    centre = (matrix.select("group").distinct()
              .join(centres.join(labels, "id").groupBy(F.col("component").alias("group")).agg(F.min("id").alias("b")), "group", "left")
              .select("group", F.coalesce("b", "group").alias("b")))
    close = cut(confirm(opened.join(centre, "group").select(F.col("id").alias("a"), "b"), sets))
    joined = close.join(centre, "b").select(F.col("a").alias("id"), "group")
    members = tokens.select(F.col("label").alias("group"), "shingle", F.col("id").alias("b"), F.col("n").alias("m"))
    pairs = (opened.join(joined, ["id", "group"], "left_anti").join(rarest.select("id", "n", "shingle"), "id").join(members, ["group", "shingle"])
             .where("m >= n").where(similar_size("n", "m")).select(F.col("id").alias("a"), "b").distinct())
    return close.union(confirm(pairs, left))


def join_similar(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """doc_id, n_shingles and component_id of every document, by shingles of ``size`` words.

    Documents are linked if they share 80 % of their shingles; a component is named by
    its smallest doc_id.  Case of A-Z does not matter.  Texts of fewer words than ``size``
    are one shingle; those without a word have none and stand alone.
    """
    hashed = cut(set_hashes(docs, size))
    reps = (hashed.where("n_shingles > 0").groupBy("set_a", "set_b")
            .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n")))
    wanted = stored(reps.join(lone_shingles(docs, size), "set_a", "left")
                    .where(100 * F.coalesce("lone", F.lit(0)) <= OTHER_PERCENT * F.col("n")).select("id", "n"))
    texts = docs.select("doc_id", "text").join(wanted.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    sets = bucketed(full_sets(texts, size).select(F.col("doc_id").alias("id"), F.size("shingles").cast("long").alias("n"), "shingles"), "id")

    links, centres = first_groups(sets)
    groups = link_components(links)
    labels = link_components(groups.toDF("a", "b").union(links_between_groups(sets, groups, centres)))
    classes = (reps.withColumnRenamed("id", "rep").join(labels.withColumnRenamed("id", "rep"), "rep", "left")
               .select("set_a", "set_b", F.coalesce("component", "rep").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (hashed.join(classes, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document, by shingles of five words."""
    return join_similar(read_table(spark, data_dir, "documents"))

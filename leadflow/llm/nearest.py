"""Approximate nearest neighbours over shards of proximity graphs.

Equal vectors are one node, which carries as many of their ids as a result can
hold.  Nodes are dealt to shards by hash; each shard's graph is built once and
searched with every block of queries, and the shards' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm import proximity_graph as pg
from leadflow.llm.storage import cut, read_table

NEIGHBOURS = 20
SHARD_NODES = 6000
QUERY_BLOCK = 2000
SEARCH_WIDTH = 160
QUERY_STEP = 20


def usable(vector: str = "embedding") -> F.Column:
    """True for vectors with finite components of which one at least is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def build_shard(nodes: pa.Table) -> pa.Table:
    """One row with a shard's vectors, ids and graph."""
    vectors = matrix(nodes["embedding"]).astype(np.float32)
    edges, entry = pg.build(pg.level(vectors))
    ids = nodes["ids"].combine_chunks()
    return pa.table({
        "shard": nodes["shard"][:1], "dim": pa.array([vectors.shape[1]], pa.int32()), "entry": pa.array([entry], pa.int32()),
        "vectors": [vectors.tobytes()], "edges": [edges.astype(np.int32).tobytes()],
        "ids": [ids.flatten().to_numpy().tobytes()], "counts": [ids.value_lengths().to_numpy().astype(np.int32).tobytes()]})


def pack_block(queries: pa.Table) -> pa.Table:
    """One row with a block's query nodes and vectors."""
    return pa.table({"block": queries["block"][:1], "nodes": [queries["node"].to_numpy().tobytes()],
                     "queries": [matrix(queries["embedding"]).astype(np.float32).tobytes()]})


def search_shard(row: dict, limit: int) -> pa.RecordBatch:
    """Best ``limit`` ids of a shard for every query of a block."""
    vectors = np.frombuffer(row["vectors"], np.float32).reshape(-1, row["dim"])
    edges = np.frombuffer(row["edges"], np.int32).reshape(len(vectors), -1)
    ids, counts = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["counts"], np.int32)
    first = np.concatenate([[0], np.cumsum(counts)])
    nodes = np.frombuffer(row["nodes"], np.int64)
    queries = np.frombuffer(row["queries"], np.float32).reshape(len(nodes), -1)
    points, out = pg.level(vectors), []
    for start in range(0, len(nodes), pg.BATCH):
        part = queries[start:start + pg.BATCH]
        wide = np.concatenate([part, np.zeros((len(part), 1), np.float32)], axis=1)
        found, _ = pg.beam_search(points, edges, wide, SEARCH_WIDTH, row["entry"])
        for node, query, near in zip(nodes[start:], part.astype(np.float64), found):
            near = near[near >= 0]
            score = np.repeat(vectors[near].astype(np.float64) @ query, counts[near])
            vec = np.concatenate([ids[first[n]:first[n + 1]] for n in near])
            best = np.lexsort((vec, -score))[:limit]
            out.append((np.full(len(best), node), vec[best], score[best]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["node", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: F.Column, limit: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score of the ``limit`` nearest others of each query.

    ``vectors`` has vec_id and embedding; unusable vectors take no part, and ties
    go to the smaller id.
    """
    good = vectors.where(usable()).select("vec_id", "embedding")
    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    # A query leaves out itself, so one id more than the limit can matter.
    nodes = cut(good.withColumn("_rank", rank).where(F.col("_rank") <= limit + 1)
                .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                .withColumn("node", F.col("ids")[0]))
    shards = max(1, -(-nodes.count() // SHARD_NODES))
    graphs = cut(nodes.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int"))
                 .select("shard", "embedding", "ids").groupBy("shard").applyInArrow(
                     build_shard, "shard int, dim int, entry int, vectors binary, edges binary, ids binary, counts binary"))

    asked = good.where(is_query).join(nodes.select("embedding", "node"), "embedding").select(
        F.col("vec_id").alias("query_id"), "node")
    wanted = nodes.join(asked.select("node").distinct(), "node", "left_semi").select("node", "embedding")
    wanted = cut(wanted)
    blocks = max(1, -(-wanted.count() // QUERY_BLOCK))
    packed = (wanted.withColumn("block", F.pmod(F.hash("node"), F.lit(blocks)))
              .groupBy("block").applyInArrow(pack_block, "block int, nodes binary, queries binary"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                yield search_shard(batch.slice(k, 1).to_pylist()[0], limit + 1)

    found = (packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
             .join(graphs, "shard").drop("shard", "block").mapInArrow(search, "node long, vec_id long, score double"))

    def best(rows: DataFrame, key: str, count: int) -> DataFrame:
        order = Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    merged = best(found, "node", limit + 1).drop("rank")
    return (best(asked.join(merged, "node").where("vec_id != query_id"), "query_id", limit)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)

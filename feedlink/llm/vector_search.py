"""Approximate nearest neighbours by inner product.

Vectors are dealt by hash into shards of bounded size, each with a small-world graph of
its own. Queries travel in blocks to every shard, and the best results of the shards are
merged. A shard or a block is all that a task ever holds.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlink.llm.small_world import SmallWorld
from feedlink.llm.vectors import matrix, usable_vectors
from feedlink.session import materialize

SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 1024
SEARCH_WIDTH = 128  # candidates held during a search, on top of the neighbours asked for

INDEX_SCHEMA = "shard int, ids binary, counts binary, vectors binary, links binary, levels int, entry int"
FOUND_SCHEMA = "query_id long, vec_id long, score double"


def build_index(vectors: DataFrame, kept_copies: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard: its distinct vectors, who has them, and the graph over them.

    Of identical vectors a search for k neighbours can only ever return the k smallest
    ids besides the query's own, so ``kept_copies`` ids per vector lose no result.
    """
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (vectors.withColumn("_copy", F.row_number().over(by_id)).where(F.col("_copy") <= kept_copies)
                .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    distinct = materialize(distinct, "distinct-vectors")
    shards = max(1, math.ceil(distinct.count() / shard_rows))

    def build(shard: pa.Table) -> pa.Table:
        points = matrix(shard.column("vector"))
        graph = SmallWorld(points)
        ids = shard.column("ids").to_pylist()
        return pa.table({
            "shard": pa.array([shard.column("shard")[0].as_py()], pa.int32()),
            "ids": [np.concatenate(ids).astype(np.int64).tobytes()],
            "counts": [np.array([len(x) for x in ids], np.int64).tobytes()],
            "vectors": [points.tobytes()], "links": [graph.links.tobytes()],
            "levels": pa.array([len(graph.links)], pa.int32()), "entry": pa.array([int(graph.entry)], pa.int32())})

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    return materialize(dealt.groupBy("shard").applyInArrow(build, INDEX_SCHEMA), "vector-index")


def search(index: DataFrame, queries: DataFrame, neighbours: int, width: int = SEARCH_WIDTH,
           block_rows: int = QUERY_BLOCK_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's nearest other vectors."""
    blocks = max(1, math.ceil(queries.count() / block_rows))
    shards = index.select("shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "ids",
                          "counts", "vectors", "links", "levels", "entry")
    last = index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(last))).alias("shard"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), "vec_id", "vector")

    def find(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids, vec_ids, scores = [], [], []
        if shard.num_rows and block.num_rows:
            row = shard.to_pylist()[0]
            counts = np.frombuffer(row["counts"], np.int64)
            ids, first = np.frombuffer(row["ids"], np.int64), np.cumsum(counts) - counts
            points = np.frombuffer(row["vectors"]).reshape(len(counts), -1)
            links = np.frombuffer(row["links"], np.int32).reshape(row["levels"], len(counts), -1)
            graph = SmallWorld(points, links, row["entry"])
            for query_id, query in zip(block.column("vec_id").to_pylist(), matrix(block.column("vector"))):
                near = graph.nearest(query, neighbours + 1 + width)
                score = points[near] @ query
                owners = np.concatenate([ids[first[i]:first[i] + counts[i]] for i in near])
                score = np.repeat(score, counts[near])
                others = owners != query_id
                owners, score = owners[others], score[others]
                best = np.lexsort((owners, -score))[:neighbours]
                query_ids += [query_id] * len(best)
                vec_ids += owners[best].tolist()
                scores += score[best].tolist()
        return pa.table({"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(vec_ids, pa.int64()),
                         "score": pa.array(scores, pa.float64())})

    found = shards.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(find, FOUND_SCHEMA)
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(embeddings: DataFrame, is_query: str, neighbours: int) -> DataFrame:
    """Search the rows that fit the condition ``is_query`` among all others.

    Vectors that are null, all zero, of an unusual length or not finite take no part. Equal
    scores go to the smaller ``vec_id``; an empty table gives no rows; other columns are
    left out.
    """
    vectors = materialize(usable_vectors(embeddings), "usable-vectors")
    return search(build_index(vectors, neighbours + 1), vectors.where(is_query), neighbours)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 20 = 0", 20)

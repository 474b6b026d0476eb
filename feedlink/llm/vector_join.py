"""All pairs of vectors within a cosine threshold, by epsilon grid order.

Unit vectors within the threshold are at most a certain distance apart, in every projection
too. Vectors are sorted by their cells in a grid of that width over the leading principal
directions and cut into blocks of bounded size. Intervals of the sequence are then joined
recursively, from the whole down to single blocks, skipping every pair of intervals whose
bounding boxes are farther apart. Only pairs of blocks that remain are compared.

Consecutive blocks travel together as a tile, so each vector is sent once per tile and not once
per block. There are about ``TILES`` tiles, so the data sent grows with the rows, until tiles reach
the size that a task should hold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlink.llm.vectors import matrix, usable_vectors
from feedlink.operators.graph import link_components
from feedlink.operators.keys import sequential_ids
from feedlink.session import materialize

DIRECTIONS = 6  # leading principal directions of the grid
BLOCK_ROWS = 4096
FAN_OUT = 8  # intervals that form one interval of the next level
TILES = 16  # aimed at, for enough pairs of them to share out
TILE_BLOCKS = 32  # at most: two tiles of 64 dimensions take 140 MB
SLAB_ROWS = 512  # rows of a block compared at once
DOUBT = 1e-5  # single-precision products this near to the threshold are computed again

BLOCK_SCHEMA = "block long, ids binary, copies binary, units binary, low array<double>, high array<double>"
PAIR_SCHEMA = "vec_id long, links long, linked_to long"


def grid_blocks(distinct: DataFrame, width: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of consecutive rows in grid order, with the bounding box of each."""
    size = distinct.select(F.size("unit")).first()
    directions = min(DIRECTIONS, size[0]) if size else 1
    points = distinct.withColumn("_point", array_to_vector("unit"))
    if size:
        points = PCA(k=directions, inputCol="_point", outputCol="_leading").fit(points).transform(points)
        points = points.withColumn("_leading", vector_to_array("_leading"))
    else:
        points = points.withColumn("_leading", F.col("unit"))
    cells = [F.floor(F.col("_leading")[i] / width).alias(f"_cell{i}") for i in range(directions)]
    ordered = sequential_ids(points.select("vec_id", "copies", "unit", "_leading", *cells),
                             [*(f"_cell{i}" for i in range(directions)), "vec_id"], "_place", start=0)

    def gather(block: pa.Table) -> pa.Table:
        leading = matrix(block.column("_leading"))
        return pa.table({
            "block": block.column("block")[:1],
            "ids": [block.column("vec_id").to_numpy().tobytes()],
            "copies": [block.column("copies").to_numpy().tobytes()],
            "units": [matrix(block.column("unit")).tobytes()],
            "low": pa.array([leading.min(axis=0).tolist()], pa.list_(pa.float64())),
            "high": pa.array([leading.max(axis=0).tolist()], pa.list_(pa.float64()))})

    blocks = (ordered.withColumn("block", F.floor(F.col("_place") / block_rows))
              .select("block", "vec_id", "copies", "unit", "_leading").groupBy("block")
              .applyInArrow(gather, BLOCK_SCHEMA))
    return materialize(blocks, "vector-blocks")


def merge_boxes(boxes: DataFrame, number: str, size: int, directions: int) -> DataFrame:
    """Bounding boxes of every ``size`` consecutive ones."""
    bounds = lambda extreme, column: F.array(*[extreme(F.col(column)[i]) for i in range(directions)]).alias(column)
    return boxes.groupBy(F.floor(F.col(number) / size).alias(number)).agg(bounds(F.min, "low"), bounds(F.max, "high"))


def near_blocks(boxes: DataFrame, width: float) -> DataFrame:
    """Pairs ``(a, b)`` of blocks, a <= b, that are not provably farther apart than ``width``."""
    levels = [boxes.select(F.col("block").alias("id"), "low", "high")]
    directions, last = boxes.agg(F.coalesce(F.max(F.size("low")), F.lit(0)), F.coalesce(F.max("block"), F.lit(0))).first()
    while last > 0:
        last //= FAN_OUT
        levels.append(merge_boxes(levels[-1], "id", FAN_OUT, directions))
    pairs = levels.pop().select(F.col("id").alias("a"), F.col("id").alias("b"))
    for level in reversed(levels):
        parts = level.select(F.floor(F.col("id") / FAN_OUT).alias("parent"), F.struct("id", "low", "high").alias("box"))
        expanded = (pairs.join(parts.select(F.col("parent").alias("a"), F.col("box").alias("x")), "a")
                    .join(parts.select(F.col("parent").alias("b"), F.col("box").alias("y")), "b"))
        apart = F.aggregate(
            F.zip_with(F.zip_with("x.low", "y.high", lambda p, q: p - q),
                       F.zip_with("y.low", "x.high", lambda p, q: p - q),
                       lambda p, q: F.greatest(p, q, F.lit(0.0))),
            F.lit(0.0), lambda total, d: total + d * d)
        pairs = (expanded.where((F.col("x.id") <= F.col("y.id")) & (apart <= width * width * (1 + 1e-9)))
                 .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    return pairs


def linked_slabs(a: np.ndarray, b: np.ndarray, threshold: float, same: bool) -> Iterator[tuple[int, np.ndarray]]:
    """First row and link matrix of slabs of ``a`` against ``b`` that may hold links, decided in double precision."""
    a32, b32 = a.astype(np.float32), b.astype(np.float32).T
    for start in range(0, len(a), SLAB_ROWS):
        near = a32[start:start + SLAB_ROWS] @ b32
        if same:
            rows = np.arange(len(near))
            near[rows, start + rows] = -1
        if near.max() < threshold - DOUBT:
            continue
        links = near >= threshold - DOUBT
        i, j = np.nonzero(links)
        doubtful = near[i, j] < threshold + DOUBT
        for i, j in zip(i[doubtful], j[doubtful]):
            links[i, j] = a[start + i] @ b[j] >= threshold
        if same:
            links[rows, start + rows] = False
        yield start, links


def spanning_links(links: np.ndarray) -> Iterator[tuple[int, bool, int]]:
    """(row, member is a column, member) pairs that connect what the link matrix connects."""
    rows_open, columns_open = links.any(axis=1), links.any(axis=0)
    for root in range(len(links)):
        if not rows_open[root]:
            continue
        rows_open[root] = False
        rows = np.array([root])
        while len(rows):
            columns = np.flatnonzero(links[rows].any(axis=0) & columns_open)
            columns_open[columns] = False
            yield from ((root, True, int(j)) for j in columns)
            rows = np.flatnonzero(links[:, columns].any(axis=1) & rows_open) if len(columns) else columns
            rows_open[rows] = False
            yield from ((root, False, int(i)) for i in rows)


def read_blocks(tile: pa.Table) -> list[tuple[np.ndarray, ...]]:
    """Ids, copies, unit vectors and bounding box of each block of a tile, in grid order."""
    tile = tile.sort_by("block")
    blocks = []
    for i in range(len(tile)):
        ids, copies, units = (np.frombuffer(tile.column(name)[i].as_buffer(), dtype)
                              for name, dtype in (("ids", np.int64), ("copies", np.int64), ("units", np.float64)))
        low, high = (np.array(tile.column(name)[i].as_py()) for name in ("low", "high"))
        blocks.append((ids, copies, units.reshape(len(ids), -1), low, high))
    return blocks


def join_groups(groups: np.ndarray, links: np.ndarray) -> np.ndarray:
    """``groups`` names a member of each row's group; returned with the groups of linked rows joined."""
    def first(i: int) -> int:
        while groups[i] != i:
            i = groups[i]
        return i

    for i, j in links[groups[links[:, 0]] != groups[links[:, 1]]]:
        i, j = first(i), first(j)
        groups[max(i, j)] = min(i, j)
    while (groups[groups] != groups).any():
        groups = groups[groups]
    return groups


def compare_tiles(left: pa.Table, right: pa.Table, threshold: float, width: float) -> pa.Table:
    """Per vector its number of links in this pair of tiles, and a vector that it is connected with.

    Without ``right``, the tile is compared with itself."""
    same = len(right) == 0
    sides = [read_blocks(left)] if same else [read_blocks(left), read_blocks(right)]
    blocks = [block for side in sides for block in side]
    ids = np.concatenate([block[0] for block in blocks])
    starts = np.cumsum([0] + [len(block[0]) for block in blocks])
    counts, groups = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for x, (_, copies, units, low, high) in enumerate(blocks[:len(sides[0])]):
        for y in range(x if same else len(sides[0]), len(blocks)):
            _, other_copies, other_units, other_low, other_high = blocks[y]
            apart = np.maximum(np.maximum(low - other_high, other_low - high), 0)
            if apart @ apart > width * width * (1 + 1e-9):
                continue
            links = np.zeros((len(units), len(other_units)), bool)
            for start, slab in linked_slabs(units, other_units, threshold, x == y):
                links[start:start + len(slab)] = slab
            if not links.any():
                continue
            rows, columns = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
            found = links[np.ix_(rows, columns)]
            counts[starts[x] + rows] += found @ other_copies[columns]
            if x != y:
                counts[starts[y] + columns] += copies[rows] @ found
            spanning = np.array([(starts[x] + root, starts[y if is_column else x] + member)
                                 for root, is_column, member in spanning_links(links)])
            groups = join_groups(groups, spanning)
    linked = counts > 0
    return pa.table({"vec_id": ids[linked], "links": counts[linked], "linked_to": ids[groups[linked]]})


def link_vectors(embeddings: DataFrame, threshold: float = 0.9, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row.

    Two vectors link when their cosine is at least ``threshold``; a component is named by
    its smallest ``vec_id``. Rows whose vector is null, all zero, of an unusual length or
    not finite link with nothing. Identical vectors are compared once and counted with
    their number. An empty table gives no rows; other columns are left out.
    """
    width = math.sqrt(max(2 - 2 * threshold, 0)) + 1e-9
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    units = materialize(usable_vectors(embeddings).withColumn("_norm", norm)
                        .select("vec_id", F.transform("vector", lambda x: x / F.col("_norm")).alias("unit")),
                        "unit-vectors")
    distinct = materialize(units.groupBy("unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
                           "distinct-vectors")
    blocks = grid_blocks(distinct, width, block_rows)
    number, directions = blocks.agg(F.count("*"), F.coalesce(F.max(F.size("low")), F.lit(0))).first()
    tile_blocks = min(max(math.ceil(number / TILES), 1), TILE_BLOCKS)
    tiles = merge_boxes(blocks.select("block", "low", "high"), "block", tile_blocks, directions)
    pairs = materialize(near_blocks(tiles, width), "near-tiles")
    data = blocks.withColumn("tile", F.floor(F.col("block") / tile_blocks))
    left, right = (chosen.join(data, F.col(side) == F.col("tile")).toDF(*pairs.columns, *data.columns)
                   for side, chosen in (("a", pairs), ("b", pairs.where("a <> b"))))
    found = (left.groupBy("a", "b").cogroup(right.groupBy("a", "b"))
             .applyInArrow(lambda x, y: compare_tiles(x, y, threshold, width), PAIR_SCHEMA))
    found = materialize(found, "vector-links")

    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = link_components(found.where("linked_to <> vec_id"), "vec_id", "linked_to")
    classes = (distinct.join(counts, "vec_id", "left")
               .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
               .select("unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "vec_id").alias("component")))
    classes = materialize(classes, "vector-classes")
    members = materialize(units.join(classes, "unit").select(F.col("vec_id").alias("member"), "links", "component"),
                          "vector-members")
    return (embeddings.select("vec_id").join(members, F.col("vec_id") == F.col("member"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors: links and component of each, and whether it is the one to keep."""
    linked = link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))

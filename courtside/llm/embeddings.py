"""Exact near-duplicate join of embeddings with pivots and the triangle inequality.

On unit vectors a cosine bound is a distance bound.  Each vector belongs to the
cell of its nearest pivot.  A vector within the radius of another cell's border
is also sent there, if that cell has the lower number; so any two vectors within
the radius meet in exactly one cell, and cells are joined independently.  Inside
a cell, tiles of vectors whose distances to the pivot differ by more than the
radius are skipped.

Equal vectors are joined once, with their number as weight, and large cells are
split into blocks, so no task grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import connected_components, read_table
from courtside.session import saved

COSINE = 0.9
#: One cell per so many distinct vectors, at most ``MAX_PIVOTS`` cells; pivots come from a bounded sample.
CELL_ROWS = 8192
MAX_PIVOTS = 64
PIVOT_SAMPLE = 2048
BLOCK_ROWS = 4096
TILE = 1024
_SLACK = 1e-6


def _unit(column: pa.Array, dimension: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # squares of extreme values stay finite
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Farthest-first choice of ``count`` rows."""
    chosen = [0]
    distance = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(count, len(sample)) and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def cells(vectors: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each vector, and which lower cells have a border within ``radius`` of it (a boolean matrix)."""
    squared = 2 - 2 * vectors @ pivots.T
    home = squared.argmin(axis=1)
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)[home]
    beyond = squared - squared[np.arange(len(home)), home][:, None]
    near = beyond <= 2 * apart * (radius + _SLACK)
    return home, near & (np.arange(len(pivots)) < home[:, None])


def linked_blocks(a: np.ndarray, b: np.ndarray, pivot: np.ndarray, cosine: float) -> np.ndarray:
    """Boolean matrix of the pairs with at least ``cosine``; rows of ``a`` and ``b`` are unit vectors."""
    links = np.zeros((len(a), len(b)), bool)
    radius = (2 - 2 * cosine) ** 0.5 + _SLACK
    order_a, order_b = (np.argsort(np.linalg.norm(x - pivot, axis=1)) for x in (a, b))
    far_a, far_b = (np.linalg.norm(x[o] - pivot, axis=1) for x, o in ((a, order_a), (b, order_b)))
    single_a, single_b = a.astype(np.float32), b.astype(np.float32)
    margin = 1e-5 + 1e-6 * a.shape[1]
    for i in range(0, len(a), TILE):
        for j in range(0, len(b), TILE):
            rows, columns = order_a[i:i + TILE], order_b[j:j + TILE]
            if (far_a[i] - far_b[min(j + TILE, len(b)) - 1] > radius
                    or far_b[j] - far_a[min(i + TILE, len(a)) - 1] > radius):
                continue
            close = single_a[rows] @ single_b[columns].T >= cosine - margin
            if close.any():  # decide in double precision
                rows, columns = rows[close.any(axis=1)], columns[close.any(axis=0)]
                links[np.ix_(rows, columns)] = a[rows] @ b[columns].T >= cosine
    return links


def _summary(links: np.ndarray, ids: tuple, weights: tuple, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a block pair: linked ids, the weight linked to each, and the smallest id connected to it in the block pair."""
    if same:
        np.fill_diagonal(links, False)
    rows, columns = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
    links = links[np.ix_(rows, columns)]
    root_a, root_b = ids[0][rows], ids[1][columns]
    none = np.iinfo(np.int64).max
    while len(rows):
        before = root_a.sum(), root_b.sum()
        for k in range(0, len(rows), TILE):
            root_a[k:k + TILE] = np.minimum(root_a[k:k + TILE],
                                            np.where(links[k:k + TILE], root_b, none).min(axis=1))
            root_b = np.minimum(root_b, np.where(links[k:k + TILE], root_a[k:k + TILE, None], none).min(axis=0))
        if before == (root_a.sum(), root_b.sum()):
            break
    weight_a = links @ weights[1][columns].astype(np.float64)
    if same:
        return ids[0][rows], weight_a, root_a
    weight_b = weights[0][rows].astype(np.float64) @ links
    return (np.concatenate([ids[0][rows], ids[1][columns]]), np.concatenate([weight_a, weight_b]),
            np.concatenate([root_a, root_b]))


def join_distinct(vectors: DataFrame, dimension: int, count: int, cosine: float) -> DataFrame:
    """Links among ``count`` distinct vectors (``id, n, embedding``): ``id, links, root`` per block pair with links."""
    sample = vectors.orderBy(F.xxhash64("id")).limit(PIVOT_SAMPLE).select("embedding").toArrow()["embedding"]
    pivots = choose_pivots(_unit(sample.combine_chunks(), dimension), min(MAX_PIVOTS, 1 + count // CELL_ROWS))
    radius = (2 - 2 * cosine) ** 0.5

    def place(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            home, near = cells(_unit(column, dimension), pivots, radius)
            rows = [[(int(h), False), *((int(c), True) for c in np.flatnonzero(n))]
                    for h, n in zip(home, near, strict=True)]
            yield pa.array([[{"cell": c, "guest": g} for c, g in row] for row in rows],
                           pa.list_(pa.struct([("cell", pa.int32()), ("guest", pa.bool_())])))

    kind = "array<struct<cell:int,guest:boolean>>"
    placed = saved(vectors.withColumn("at", F.arrow_udf(place, kind)("embedding")), "embedding-cells")
    spread = placed.select("id", "n", "embedding", F.inline("at"))
    sizes = {(r["cell"], r["guest"]): r["n"] for r in
             placed.select(F.inline("at")).groupBy("cell", "guest").agg(F.count("*").alias("n")).collect()}
    # one row per cell: its number of home blocks and of guest blocks
    blocks = placed.sparkSession.createDataFrame(
        [(c, *(-(-sizes.get((c, g), 0) // BLOCK_ROWS) for g in (False, True))) for c in range(len(pivots))],
        "cell int, homes int, guests int")
    spread = spread.join(F.broadcast(blocks), "cell").withColumn(
        "own", F.pmod(F.xxhash64("id"), F.when(F.col("guest"), F.col("guests")).otherwise(F.col("homes"))).cast("int"))
    # home blocks meet each other (lower number first) and every guest block; ``b`` counts guests from -1 down
    with_homes = F.transform(F.sequence(F.lit(0), F.col("homes") - 1), lambda k: F.struct(
        F.least(k, F.col("own")).alias("a"), F.greatest(k, F.col("own")).alias("b"), (F.col("own") <= k).alias("first")))
    with_guests = F.transform(F.sequence(F.lit(1), F.col("guests")), lambda k: F.struct(
        F.col("own").alias("a"), (-k).alias("b"), F.lit(True).alias("first")))
    as_guest = F.transform(F.sequence(F.lit(0), F.col("homes") - 1), lambda k: F.struct(
        k.alias("a"), (-F.col("own") - 1).alias("b"), F.lit(False).alias("first")))
    meetings = (F.when(F.col("guest") & (F.col("homes") > 0), as_guest).when(F.col("guest"), F.slice(with_homes, 1, 0))
                .when(F.col("guests") > 0, F.concat(with_homes, with_guests)).otherwise(with_homes))

    def join(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        cell, a, b = (k.as_py() for k in key)
        first = table["first"].to_numpy()
        unit = _unit(table["embedding"].combine_chunks(), dimension)
        ids, weights = table["id"].to_numpy(), table["n"].to_numpy()
        sides = (first, first if a == b else ~first)
        links = linked_blocks(unit[sides[0]], unit[sides[1]], pivots[cell], cosine)
        found = _summary(links, tuple(ids[s] for s in sides), tuple(weights[s] for s in sides), a == b)
        return pa.table([found[0], np.rint(found[1]).astype(np.int64), found[2]], ["id", "links", "root"])

    return (spread.select("id", "n", "embedding", "cell", F.inline(meetings))
            .groupBy("cell", "a", "b").applyInArrow(join, "id long, links long, root long"))


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Near-duplicate groups of ``vec_id, embedding`` (array of float or double).

    Returns one row per input row: ``vec_id``; ``n_links``, how many other rows
    have a cosine of at least ``cosine`` with it; ``component_id``, the smallest
    ``vec_id`` reachable over links; ``kept``, whether that is its own.  Vectors
    that are null, empty or zero or hold a null or non-finite value link with
    nothing, nor do vectors of different lengths.  A row without ``vec_id`` counts
    as a link of others but names no group.
    """
    value = F.col("embedding")
    usable = (F.size(value) > 0) & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & (
        F.exists(value, lambda x: x != 0))
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(usable, value).alias("embedding"))
    distinct = saved(rows.where("embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("n"))
        .withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")
    found = None
    for size in distinct.groupBy(F.size("embedding").alias("d")).agg(F.count("*").alias("n")).collect():
        part = join_distinct(distinct.where(F.size("embedding") == size["d"]).select("id", "n", "embedding"),
                             size["d"], size["n"], cosine)
        found = part if found is None else found.unionAll(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "id long, links long, root long")
    found = saved(found, "embedding-links")
    groups = saved(connected_components(found, "id", "root").join(distinct.select("id", "first"), "id"), "embedding-groups")
    roots = groups.groupBy("component").agg(F.min("first").alias("root"))
    groups = groups.join(roots, "component").select("id", F.col("root").alias("component"))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (distinct.join(linked, "id", "left").join(groups, "id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component")))
    return rows.join(classes, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))

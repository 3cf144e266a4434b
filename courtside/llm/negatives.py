"""Hard negatives for training embeddings, found through segment summaries.

For an anchor and one of its positives (close rows of the same label), a hard
negative is a row of another label that scores high, but clearly lower than the
positive, so that it is unlikely to be a positive with a wrong label.

Each vector is cut into segments, and each segment's mean and deviation are
stored.  Per segment, the product of two vectors is the product of their means
plus at most the product of their deviations, either way; so the summaries bound
the score from both sides.  A task compares a block of anchors with a block of
rows: a few wide segments first, then more and narrower ones for the rows still
open, and only what is left gets its exact score.  What it has found so far
raises the lower bound for the rest.

Every anchor meets every row, in blocks of bounded size.  Each block pair passes
on its best few rows per anchor, and a window picks the best of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import saved

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative scores at least and at most so many tenths of the positive.
BAND = (3, 9)
ANCHOR_EVERY = 100
#: Stored segments of a vector, and the coarser cuts tried before them.
SEGMENTS = 16
COARSER = (4,)
BLOCK_VALUES = 1 << 19
_ANCHORS, _ROWS = 64, 4096  # one tile of exact scores
_NONE = np.iinfo(np.int64).min
#: Scores of vectors with a smaller squared length fit a long, tenths included.
_SQUARED = 2.0 ** 58


def summaries(values: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each row's segments; a row has at most as many segments as values."""
    edges = _edges(values.shape[1], segments)
    parts = [values[:, lo:hi] for lo, hi in zip(edges, edges[1:], strict=False)]
    return np.stack([p.mean(axis=1) for p in parts], axis=1), np.stack([p.std(axis=1) for p in parts], axis=1)


def _edges(width: int, segments: int) -> list[int]:
    segments = min(segments, width)
    return [width * k // segments for k in range(segments + 1)]


@dataclass
class Block:
    """Rows of one block: whole values and, per level, the parts of the bounds."""

    key: np.ndarray
    id: np.ndarray
    label: np.ndarray
    values: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, table: pa.Table, width: int) -> Block:
        # a segment of length n adds n * mean * mean and at most n * deviation * deviation
        n = np.diff(_edges(width, SEGMENTS))
        column = lambda name: table[name].combine_chunks()
        matrix = lambda name, size: column(name).flatten().to_numpy(zero_copy_only=False).reshape(len(table), size)
        mean, deviation = (matrix(name, len(n)) * n ** 0.5 for name in ("means", "deviations"))
        levels = [(mean, deviation)]
        for count in COARSER:
            if count < len(n):
                starts = _edges(len(n), count)[:-1]
                wide = np.add.reduceat(mean * n ** 0.5, starts, axis=1) / np.add.reduceat(n, starts) ** 0.5
                rest = np.add.reduceat(mean ** 2 + deviation ** 2, starts, axis=1) - wide ** 2
                levels.insert(0, (wide, np.sqrt(np.maximum(rest, 0))))
        return cls(column("place").to_numpy(), column("vec_id").to_numpy(), column("label").to_numpy(),
                   matrix("values", width), levels)

    def take(self, rows: np.ndarray) -> Block:
        return Block(self.key[rows], self.id[rows], self.label[rows], self.values[rows],
                     [(m[rows], d[rows]) for m, d in self.levels])

    def largest(self) -> float:
        return float(np.sqrt((self.values.astype(np.float64) ** 2).sum(axis=1).max(initial=0)))


def open_rows(a: Block, b: Block, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Places in ``b`` whose score with some row of ``a`` can lie between that row's ``low`` and ``high``."""
    left = np.arange(len(b.id))
    slack = 1 + 1e-9 * a.largest() * b.largest()
    for (mean_a, spread_a), (mean_b, spread_b) in zip(a.levels, b.levels, strict=True):
        middle, reach = mean_a @ mean_b[left].T, spread_a @ spread_b[left].T + slack
        left = left[((middle + reach >= low[:, None]) & (middle - reach <= high[:, None])).any(axis=0)]
        if not len(left):
            break
    return left


def scores(a: Block, b: Block) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if a.largest() * b.largest() < 2.0 ** 53:  # no partial sum is larger, so doubles are exact
        return (a.values.astype(np.float64) @ b.values.T.astype(np.float64)).astype(np.int64)
    return a.values @ b.values.T


def _first(group: np.ndarray, score: np.ndarray, ident: np.ndarray, count: int) -> np.ndarray:
    """Places of each group's ``count`` highest scores; ties go to the smaller id."""
    order = np.lexsort((ident, -score, group))
    begins = np.flatnonzero(np.append(True, np.diff(group[order]) != 0)) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    return order[rank < count]


def best_rows(a: Block, b: Block, low: np.ndarray, high: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """Of every row of ``a``, per column of ``low`` and ``high``, the ``count`` best other rows of ``b`` in those bounds.

    Returns places in ``a``, columns, scores and ids.
    """
    low, found = low.copy(), [(np.zeros(0, np.int64),) * 4]
    for start in range(0, len(b.id), _ROWS):
        tile = b.take(np.arange(start, min(start + _ROWS, len(b.id))))
        tile = tile.take(open_rows(a, tile, low.min(axis=1), high.max(axis=1)))
        if not len(tile.id):
            continue
        exact = np.where(a.key[:, None] == tile.key, _NONE, scores(a, tile))
        for k in range(low.shape[1]):
            inside = np.where((exact >= low[:, k:k + 1]) & (exact <= high[:, k:k + 1]), exact, _NONE)
            if inside.shape[1] > count:  # rows under the last of the best are out, here and in later tiles
                last = np.partition(inside, -count, axis=1)[:, -count]
                low[:, k] = np.maximum(low[:, k], last)
            row, column = np.nonzero((inside >= low[:, k:k + 1]) & (inside > _NONE))
            score, ident = inside[row, column], tile.id[column]
            first = _first(row, score, ident, count)
            found.append((row[first], np.full(len(first), k), score[first], ident[first]))
    row, column, score, ident = (np.concatenate(x) for x in zip(*found, strict=True))
    first = _first(row * low.shape[1] + column, score, ident, count)
    return row[first], column[first], score[first], ident[first]


def _prepared(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable rows with whole numbers and segment summaries; ``place`` tells repeated rows apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = np.diff(batch.column(2).offsets.to_numpy())
            flat = np.floor(scale * batch.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            for size in np.unique(width):
                rows = np.flatnonzero(width == size)
                values = flat[np.repeat(width == size, width)].reshape(len(rows), size)
                rows, values = (x[np.square(values).sum(axis=1) < _SQUARED] for x in (rows, values))
                means, deviations = summaries(values, SEGMENTS)
                lists = [pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], np.int32), pa.array(x.ravel()))
                         for x in (values.astype(np.int64), means, deviations)]
                some = pa.array(rows)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(some), batch.column(1).take(some), *lists],
                                                 ["vec_id", "label", "values", "means", "deviations"])

    value = F.col("embedding")
    usable = (F.size(value) > 0) & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), value).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    made = rows.mapInArrow(
        run, "vec_id long, label long, values array<long>, means array<double>, deviations array<double>")
    return saved(made.withColumn("place", F.monotonically_increasing_id()), "vector-summaries")


def _meet(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], find) -> DataFrame:
    """``find(anchor block, row block)`` for all pairs of blocks: ``anchor, positive, score, id``.

    ``anchors`` has an array column ``bounds`` of the scores of its positives.
    """
    own = lambda n: F.pmod(F.xxhash64("place"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["place", "vec_id", "label", "values", "means", "deviations"]
    left = anchors.select(*columns, "bounds", own(blocks[0]).alias("a"), every(blocks[1]).alias("b"))
    right = rows.select(*columns, F.lit(None).cast("array<long>").alias("bounds"), own(blocks[1]).alias("b"),
                        every(blocks[0]).alias("a")).select(left.columns)

    def join(key: tuple, table: pa.Table) -> pa.Table:
        width, is_anchor = key[2].as_py(), table["bounds"].is_valid()
        a, b = Block.of(table.filter(is_anchor), width), Block.of(table.filter(pc.invert(is_anchor)), width)
        bounds = table.filter(is_anchor)["bounds"].to_pylist()
        out = [(np.zeros(0, np.int64),) * 4]
        for label in np.unique(a.label):
            of_label = np.flatnonzero(a.label == label)
            for start in range(0, len(of_label), _ANCHORS):
                tile = of_label[start:start + _ANCHORS]
                row, column, score, ident = find(a.take(tile), b, label, [bounds[k] for k in tile])
                out.append((a.key[tile][row], column, score, ident))
        return pa.table([np.concatenate(x).astype(np.int64) for x in zip(*out, strict=True)],
                        ["anchor", "positive", "score", "id"])

    return left.unionAll(right).groupBy("a", "b", F.size("values").alias("width")).applyInArrow(
        join, "anchor long, positive long, score long, id long")


def _ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column | None = None, scale: int = SCALE, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, band: tuple[int, int] = BAND) -> DataFrame:
    """Hard negatives for each anchor and positive among the rows ``vec_id, embedding, label``.

    Components are scaled and rounded down to whole numbers, so that scores (inner
    products) and their ties are exact.  ``anchors`` is a condition on ``vec_id``
    (by default every hundredth id).  An anchor's positives are its ``positives``
    highest-scoring other rows of the same label; its negatives for each of them
    the ``negatives`` highest-scoring rows of other labels within ``band`` tenths
    of the positive's score.  Ties go to the smaller ``vec_id``.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``.  Rows without id, label or components, with a
    null or non-finite component, or so long that scores do not fit a long take no
    part.  Vectors of different lengths never meet.  A repeated row is another row
    with the same content.  Other columns are ignored.
    """
    rows = _prepared(vectors, scale)
    chosen = rows.where(F.col("vec_id") % ANCHOR_EVERY == 0 if anchors is None else anchors)
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("values")).alias("width")).first()
    per_block = max(1, BLOCK_VALUES // (size["width"] or 1))
    blocks = (-(-chosen.count() // per_block) or 1, -(-size["n"] // per_block) or 1)
    far = np.iinfo(np.int64).max

    def closest(a: Block, b: Block, label: int, _: list) -> tuple[np.ndarray, ...]:
        b = b.take(np.flatnonzero(b.label == label))
        low = np.full((len(a.id), 1), _NONE + 1)
        return best_rows(a, b, low, np.full_like(low, far), positives)

    def confusable(a: Block, b: Block, label: int, bounds: list) -> tuple[np.ndarray, ...]:
        b = b.take(np.flatnonzero(b.label != label))
        score = np.array([x + [-1] * (positives - len(x)) for x in bounds])  # nothing lies in a negative score's band
        return best_rows(a, b, -(-band[0] * score // 10), band[1] * score // 10, negatives)

    near = _ranked(_meet(chosen.withColumn("bounds", F.array().cast("array<long>")), rows, blocks, closest),
                   ["anchor"], positives)
    near = saved(near.join(chosen.select(F.col("place").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor").select(
        "anchor", "anchor_id", (F.col("rank") - 1).cast("long").alias("positive"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")

    bounds = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("positive", "positive_score"))).alias("p"))
    bounded = chosen.join(bounds, chosen["place"] == bounds["anchor"]).withColumn("bounds", F.col("p.positive_score"))
    found = _ranked(_meet(bounded, rows, blocks, confusable), ["anchor", "positive"], negatives)
    return found.join(near, ["anchor", "positive"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))

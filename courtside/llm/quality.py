"""Text quality from compression: texts like the good examples shrink more with their dictionary.

Two zstandard dictionaries are trained, one on good and one on bad labelled
texts.  Every text is compressed with both, in pieces so that the dictionaries
matter throughout a long text.  The normalised difference of the two sizes, with
the share of the text that is left at all (repetition compresses away under
either dictionary), goes through a logistic curve fitted on labelled texts that
the dictionaries had not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import read_table, text_chunks

#: Labelled texts used per class: the bound of what reaches the driver.
SAMPLE_PER_CLASS = 1500
DICTIONARY_BYTES = 112 << 10
PIECE_BYTES = 1024
LEVEL = 3
FOLDS = 3
CUTOFF = 0.3


class Model(NamedTuple):
    good: bytes
    bad: bytes
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.mean) / self.scale
        return 1 / (1 + np.exp(-np.clip(np.column_stack([x, np.ones(len(x))]) @ self.weights, -30, 30)))


def _dictionary(texts: list[bytes]) -> bytes:
    pieces = [t[k:k + PIECE_BYTES] for t in texts for k in range(0, len(t), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too few examples to train on: they are the dictionary themselves
        return b"".join(pieces)[:DICTIONARY_BYTES]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    plain = {"level": LEVEL, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(**plain)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, **plain)


def features(texts: list[bytes], good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> np.ndarray:
    """Normalised size difference, and the share that the better dictionary leaves, of each text."""
    out = np.zeros((len(texts), 2))
    for row, text in enumerate(texts):
        pieces = [text[k:k + PIECE_BYTES] for k in range(0, len(text), PIECE_BYTES)] or [b""]
        g = sum(len(good.compress(p)) for p in pieces)
        b = sum(len(bad.compress(p)) for p in pieces)
        out[row] = (b - g) / max(b, g), np.log(min(b, g) / (len(text) + 16))
    return out


def fit(texts: list[bytes], labels: np.ndarray, good_rate: float) -> Model:
    """Dictionaries from all texts; the curve from texts scored by dictionaries of the other folds.

    ``good_rate`` is the share of good texts among all labelled ones: the sample
    holds as many texts of either class, and the curve is weighted back.
    """
    labels = np.asarray(labels, bool)
    fold = np.arange(len(texts)) % FOLDS
    seen = np.zeros((len(texts), 2))

    def dictionary(keep: np.ndarray) -> bytes:
        return _dictionary([texts[k] for k in np.flatnonzero(keep)])

    for f in range(FOLDS):
        held = np.flatnonzero(fold == f)
        seen[held] = features([texts[k] for k in held], _compressor(dictionary((fold != f) & labels)),
                              _compressor(dictionary((fold != f) & ~labels)))
    mean, scale = (seen.mean(0), seen.std(0) + 1e-9) if len(texts) else (np.zeros(2), np.ones(2))
    x = np.column_stack([(seen - mean) / scale, np.ones(len(seen))])
    share = labels.mean() if len(texts) else 0.5
    weight = np.where(labels, good_rate / max(share, 1e-9), (1 - good_rate) / max(1 - share, 1e-9))
    w = np.zeros(3)
    for _ in range(25):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(3) * 0.1
        w += np.linalg.solve(hessian, x.T @ (weight * (labels - p)) - 0.1 * w)
    return Model(dictionary(labels), dictionary(~labels), mean, scale, w)


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on at most ``SAMPLE_PER_CLASS`` labelled texts of each class, the same ones at every run.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); null labels and
    null texts are left out.  An id with several texts gives one of them.  Without labelled texts every score is one half.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)")
    counts = {r["quality"]: r["n"] for r in known.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    chosen = None
    for quality in counts:
        part = (known.where(F.col("quality") == quality).select("doc_id", "quality")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS))
        chosen = part if chosen is None else chosen.unionAll(part)
    if chosen is None:
        return fit([], np.zeros(0), 0.5)
    # the ids are bounded by the sample size, so they can go to every task
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
            .groupBy("doc_id", "quality").agg(F.min("text").alias("text")).collect())
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["text"]))
    return fit([r["text"].encode() for r in rows], np.array([r["quality"] for r in rows]),
               counts.get(1, 0) / sum(counts.values()))


def quality_score(text: Column, model: Model) -> Column:
    """Probability that a text is good; null counts as empty."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        good, bad = _compressor(model.good), _compressor(model.bad)
        for column in columns:
            scores = [np.zeros(0)]
            for first, end, data, offsets in text_chunks(column):
                data, at = data.tobytes(), offsets.tolist()
                scores.append(model.score(features(
                    [data[at[k]:at[k + 1]] for k in range(end - first)], good, bad)))
            yield pa.array(np.concatenate(scores))

    return F.arrow_udf(run, "double")(text)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four fifths of them."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = learn(docs, labels.where(~_held_out()))
    scored = docs.select("doc_id", _held_out().alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))

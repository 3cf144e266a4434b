"""Language of a text by prediction by partial matching: the language that encodes it in the fewest bits.

Each language has a tree of byte contexts with the counts of the bytes that
followed them.  A byte is coded in the longest context that has seen it; each
shorter step costs an escape (method C: a context with ``n`` observations of
``t`` different bytes escapes with probability ``t / (n + t)``).  The statistics
are frozen after learning, so the code length of every (context, byte) pair is a
table entry and whole batches of texts are scored by array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import read_table, text_chunks

ORDER = 3
#: Texts used per language (expected number).
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    symbols: np.ndarray  # byte -> symbol; bytes never seen share the last symbol
    state: np.ndarray  # three symbols -> row of ``bits``: their longest known suffix
    bits: np.ndarray  # row, symbol, language -> code length


def _codes(symbols: np.ndarray, length: int, base: int) -> np.ndarray:
    """Number of the ``length`` symbols before and including each position (from the first full one)."""
    code = np.zeros(max(len(symbols) - length + 1, 0), np.int64)
    for k in range(length):
        code = code * base + symbols[k:len(symbols) - length + 1 + k]
    return code


def fit(texts: dict[str, list[bytes]]) -> Model:
    """Context trees of the languages in ``texts``."""
    languages = sorted(texts)
    start = b" " * ORDER
    joined = {lang: np.frombuffer(b"".join(start + t for t in texts[lang]) + b" ", np.uint8) for lang in languages}
    seen = np.unique(np.concatenate([*joined.values(), np.frombuffer(b" ", np.uint8)]))
    base = len(seen) + 1
    symbols = np.full(256, base - 1, np.int64)
    symbols[seen] = np.arange(len(seen))
    grams = {(lang, n): np.unique(_codes(symbols[joined[lang]], n + 1, base), return_counts=True)
             for lang in languages for n in range(ORDER + 1)}

    longest = np.zeros(1, np.int64)  # row of the longest known suffix of each context so far
    bits = np.full((1, base, len(languages)), np.log2(256.0))  # no context at all: any byte
    for n in range(ORDER + 1):
        known = np.unique(np.concatenate([np.zeros(0, np.int64), *(grams[lang, n][0] // base for lang in languages)]))
        table = bits[longest[known % base ** max(n - 1, 0)]]  # a context new to a language costs it no escape
        for k, lang in enumerate(languages):
            code, count = grams[lang, n]
            at = np.searchsorted(known, code // base)
            total, kinds = np.bincount(at, count, len(known)), np.bincount(at, minlength=len(known))
            has = kinds > 0
            table[has, :, k] += np.log2((total[has] + kinds[has]) / kinds[has])[:, None]
            table[at, code % base, k] = np.log2((total + kinds)[at] / count)
        longest = np.tile(longest, base if n else 1)
        longest[known] = len(bits) + np.arange(len(known))
        bits = np.concatenate([bits, table])
    return Model(languages, symbols, longest.astype(np.int32), bits.astype(np.float32))


def code_lengths(data: np.ndarray, offsets: np.ndarray, model: Model) -> np.ndarray:
    """Bits of each text (row) under each language (column)."""
    starts, ends = offsets[:-1], offsets[1:]
    out = np.zeros((len(starts), len(model.languages)))
    full = ends > starts
    if not full.any():
        return out
    symbols, base = model.symbols[data], model.bits.shape[1]
    context, blank = np.zeros(len(data), np.int64), model.symbols[32]
    for back in range(ORDER, 0, -1):
        earlier = np.concatenate([np.full(min(back, len(data)), blank), symbols[:-back]])
        for k in range(back):  # before its first byte, a text has blanks
            first = starts[full] + k
            earlier[first[first < ends[full]]] = blank
        context = context * base + earlier
    bits = model.bits[model.state[context], symbols]
    out[full] = np.add.reduceat(bits, starts[full], axis=0, dtype=np.float64)
    return out


def learn(docs: DataFrame) -> Model:
    """Fit on about ``SAMPLE_PER_LANGUAGE`` texts of each value of ``lang``, the same ones at every run.

    Null texts are left out.  An id with several texts gives one of them.
    """
    known = docs.where("lang is not null and text is not null")
    counts = known.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.lit(float(SAMPLE_PER_LANGUAGE)) / F.col("n")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) / float(1 << 30)
    # one row per language
    rows = (known.select("doc_id", "lang", "text").join(F.broadcast(counts), "lang").where(draw < share)
            .groupBy("lang", "doc_id").agg(F.min("text").alias("text")).select("lang", F.lower("text").alias("text")).collect())
    texts: dict[str, list[bytes]] = {}
    for row in sorted(rows):
        texts.setdefault(row["lang"], []).append(row["text"].encode())
    return fit(texts)


def predicted_language(text: Column, model: Model) -> Column:
    """Struct of ``lang`` and ``score``, its probability if the languages are equally likely.

    A text that is null or has no letter is ``und`` with score 0.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            best, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
            for _, _, data, offsets in text_chunks(column):
                bits = code_lengths(data, offsets, model)
                least = bits.min(axis=1, keepdims=True)
                best.append(bits.argmin(axis=1))
                scores.append(1 / np.exp2(np.maximum(least - bits, -1000)).sum(axis=1))
            yield pa.StructArray.from_arrays(
                [pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(scores))],
                ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    found = F.arrow_udf(run, "lang string, score double")(F.lower(F.coalesce(text, F.lit(""))))
    return F.when(text.rlike(r"\p{L}"), found).otherwise(unknown)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = learn(docs.where(~_held_out()))
    found = docs.select("doc_id", _held_out().alias("held_out"),
                        predicted_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")

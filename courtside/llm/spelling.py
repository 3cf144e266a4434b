"""Spelling variants: words one edit apart, each traced back to the common form.

Comparing all words is out of reach, and so is listing every string one edit from
a word over a whole alphabet.  So letters are hashed to a few symbols.  Words one
edit apart stay at most one edit apart, and the reduced words have neighbourhoods
small enough to list in full.  These are joined with the reduced vocabulary, and
the pairs found are verified on the words as written.

A pair is listed from one side only: from the longer word if a letter is missing,
else from the one with the lower symbol in the place that differs.  Reduced words
travel as hashes that follow an edit without reading the word again, so a very
long word costs no more than its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import saved

WORD = "[A-Za-zÀ-ÿ]+"
MIN_CHARS = 5
MIN_COUNT = 3
#: A word is a variant of a near word that occurs at least so many times as often.
TIMES = 2
SYMBOLS = 8

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_PART = 1 << 20
_HELD = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_UNDO = np.uint64(pow(_BASE, -1, 1 << 64))


def _lower(word: str) -> str:
    return word.encode().translate(_LOWER).decode()


def count_words(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``word, n``: how often each word of at least ``min_chars`` letters occurs in the column ``text``.

    Words are runs of Latin letters, with A-Z in lower case and accented letters as
    they are.  Null texts have none.
    """
    words, gap = re.compile(WORD), re.compile(WORD.replace("[", "[^").rstrip("+"))

    def rows(counts: Counter) -> pa.RecordBatch:
        kept = [(w, n) for w, n in counts.items() if len(w) >= min_chars]
        return pa.RecordBatch.from_arrays([pa.array([_lower(w) for w, _ in kept], pa.string()),
                                           pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                text, start = text.as_py() or "", 0
                while start < len(text):  # in parts that end between words
                    end = gap.search(text, start + _PART)
                    end = end.start() if end else len(text)
                    counts.update(words.findall(text, start, end))
                    start = end
                if len(counts) > _HELD:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def reduced_neighbours(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of reduced words and of their neighbours.

    ``words`` holds code points, one word per row, all of one length.  Returns one
    hash per row, then row and hash of every reduced word that is the same, lacks
    one symbol, or has a higher symbol in one place.
    """
    count, length = words.shape
    symbols = 1 + ((words.astype(np.uint64) * np.uint64(0x9E3779B1) >> np.uint64(16)) % np.uint64(SYMBOLS))
    powers = np.cumprod(np.append(np.uint64(1), np.full(length - 1, _BASE, np.uint64)), dtype=np.uint64)
    sums = np.zeros((count, length + 1), np.uint64)
    np.cumsum(symbols * powers, axis=1, dtype=np.uint64, out=sums[:, 1:])
    own = sums[:, -1]
    shorter = sums[:, :-1] + (own[:, None] - sums[:, 1:]) * _UNDO
    first = np.ones(symbols.shape, bool)  # leaving out any of several equal symbols in a row gives the same
    first[:, 1:] = symbols[:, 1:] != symbols[:, :-1]
    found = [(np.arange(count), own), (np.nonzero(first)[0], shorter[first])]
    for higher in range(2, SYMBOLS + 1):
        below = symbols < higher
        found.append((np.nonzero(below)[0], (own[:, None] + (np.uint64(higher) - symbols) * powers)[below]))
    rows, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    return own, rows, hashes


def _with_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.utf8_length(batch.column(0)).to_numpy()
        for length in np.unique(lengths):
            places = np.flatnonzero(lengths == length)
            step = max(1, _PART // int(length))
            for start in range(0, len(places), step):
                part = batch.take(pa.array(places[start:start + step]))
                codes = np.frombuffer("".join(part.column(0).to_pylist()).encode("utf-32-le"), "<u4").reshape(-1, length)
                own, rows, hashes = reduced_neighbours(codes)
                order = np.argsort(rows, kind="stable")
                offsets = np.searchsorted(rows[order], np.arange(len(own) + 1)).astype(np.int32)
                near = pa.ListArray.from_arrays(offsets, pa.array(hashes[order].view(np.int64)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(own.view(np.int64)), near],
                                                 ["word", "n", "own", "near"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced code point: ``a, a_n, b, b_n``, each pair once.

    ``vocabulary`` holds distinct non-empty words: ``word, n``.
    """
    reduced = saved(vocabulary.select("word", "n").mapInArrow(
        _with_neighbours, "word string, n long, own long, near array<long>"), "reduced-words")
    left = reduced.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("own").alias("a_own"),
                          F.explode("near").alias("key"))
    right = reduced.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.col("own").alias("key"))
    once = (F.col("a_own") != F.col("key")) | (F.col("a") < F.col("b"))
    pairs = left.join(right, "key").where(once & (F.levenshtein("a", "b", 1) == 1))
    return pairs.select("a", "a_n", "b", "b_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Last form of every word that has one: ``word, root``.  Each round doubles the steps followed."""
    roots, left = saved(forms.select("word", F.col("form").alias("root")), "roots"), True
    while left:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        left = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return roots


def spelling_variants(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                      times: int = TIMES) -> DataFrame:
    """Common form of every word in the column ``text`` of ``docs``.

    Words (see ``count_words``) need ``min_chars`` letters and ``min_count``
    occurrences.  Two are near if they differ by exactly one letter inserted,
    deleted or replaced.  Returns one row per word: ``word``; ``form``, its most
    frequent near word (the first in code-point order among equals) if that is at
    least ``times`` as frequent, else null; ``root``, where following forms ends, or
    the word itself; ``n``, occurrences; ``n_near``, near words; ``form_n``,
    occurrences of the form.  ``times`` must be over 1, so that forms never lead in a
    circle.  Null and empty texts and tables give no words; repeated rows count
    again; other columns are ignored.
    """
    vocabulary = saved(count_words(docs, min_chars).where(F.col("n") >= min_count), "vocabulary")
    pairs = saved(near_words(vocabulary), "near-words")
    both = pairs.select("a", "b", "b_n").unionAll(pairs.select("b", "a", "a_n")).toDF("word", "near", "near_n")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    forms = saved(vocabulary.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")), "forms")
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Long byte strings that occur more than once, by prefix doubling over sampled positions.

Ranking every position of a corpus by its next ``LENGTH`` bytes would sort more
rows than there are bytes.  But every window of ``LENGTH`` bytes has an anchor:
the position with the smallest hash among its first ``REACH``.  Equal windows
have their anchor at the same place, so only anchors are ranked, about one for
every ``REACH / 2`` bytes.

The windows of one anchor share the bytes right after it.  Three rounds rank
strings of growing length around the anchors; each pairs a rank with the bytes
that extend its string, counts equal pairs, and drops what is unique:

1. the bytes that all windows of an anchor share;
2. the bytes shared by each ``PART`` neighbouring windows of the anchors left;
3. whole windows, where the second round could not settle a part.

A part is settled early if all the bytes that its windows span occur again:
then every window does.  One row then stands for all equal ones in the next
round, so a passage shared by a third of all documents is not compared pairwise.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside.llm.common import read_table, text_chunks
from courtside.session import run_dir, saved

LENGTH = 400
REACH = 256
PART = 16
_GRAM = 32
_PLACE = np.uint64((1 << 24) - 1)
_SEGMENT = 4 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Stands for what lies before or after a text; no UTF-8 text holds it.
_OUTSIDE = b"\xff"


def _hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``_GRAM`` bytes from each position, doubling the length at each step."""
    value = np.ndarray(len(data), "<u8", data.tobytes() + bytes(8), strides=(1,)) * _MIX
    value ^= value >> np.uint64(31)
    step = 8
    while step < _GRAM:
        value[:-step] = (value[:-step] * np.uint64(3) + value[step:]) * _MIX
        value ^= value >> np.uint64(29)
        step *= 2
    return value


def _segment_anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of the windows of joined texts, each window ending by its start's entry of ``ends``."""
    windows = len(data) - LENGTH + 1
    least, span = (_hashes(data) & ~_PLACE) | np.arange(len(data), dtype=np.uint64), 1
    while span < REACH:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    window = np.flatnonzero(np.arange(LENGTH, windows + LENGTH) <= ends[:windows])
    anchor = (least[window] & _PLACE).astype(np.int64)
    if not len(window):
        return window, window, window
    begins = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(window) != 1)))
    return anchor[begins], window[begins], window[np.append(begins[1:], len(window)) - 1]


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors in joined texts with the first and last start of their windows."""
    found = [(np.zeros(0, np.int64),) * 3]
    for start in range(0, len(data) - LENGTH + 1, _SEGMENT):
        part = data[start:start + _SEGMENT + LENGTH - 1]
        ends = np.repeat(offsets[1:], np.diff(offsets))[start:start + len(part)] - start
        found.append(tuple(x + start for x in _segment_anchors(part, ends)))
    anchor, first, last = (np.concatenate(x) for x in zip(*found, strict=True))
    # an anchor whose windows lie in two segments is one
    again = np.flatnonzero(np.diff(anchor) == 0) + 1
    last[again - 1] = last[again]
    return tuple(np.delete(x, again) for x in (anchor, first, last))


def _first_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rank, span = xxhash.xxh3_64_intdigest, REACH - 1
    for batch in batches:
        for row, _, data, offsets in text_chunks(batch.column(1)):
            anchor, first, last = anchors(data, offsets)
            text = np.searchsorted(offsets, first, side="right") - 1
            begin, end, data = offsets[text], offsets[text + 1], data.tobytes()
            ranks = [rank(data[a:a + LENGTH - span]) for a in anchor.tolist()]
            left = np.minimum(anchor - begin, span)
            sides = [rank(data[a - x:min(a + LENGTH, e)], x)
                     for a, x, e in zip(anchor.tolist(), left.tolist(), end.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text + row)), pa.array(anchor - begin), pa.array(anchor - last),
                 pa.array(anchor - first), pa.array(np.array(ranks, np.uint64).view(np.int64)),
                 pa.array(np.array(sides, np.uint64).view(np.int64))], ["key", "at", "near", "far", "rank", "sides"])


def _second_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["key", "at", "near", "far", "done", "rank", "sides"]
    types = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary()]
    for batch in batches:
        for key, text, places in zip(*batch.columns, strict=True):
            key, text, rows = key.as_py(), text.as_py(), []
            padded = _OUTSIDE * PART + text + _OUTSIDE * PART
            for place in places.as_py():
                at, near, far = place["at"], place["near"], place["far"]
                for low in range(near - near % PART, far + 1, PART):
                    high = low + PART - 1  # windows that begin ``low`` to ``high`` bytes before the anchor
                    start, end = at - low, at - high + LENGTH
                    sides = padded[start + 1:start + PART] + padded[end + PART:end + 2 * PART - 1]
                    rows.append((key, at, max(low, near), min(high, far), place["done"],
                                 xxhash.xxh3_128_digest(text[start:end]), sides))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _settled(rows: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """One round: the rows whose windows all occur again, and what the next round has to look at.

    ``rank`` stands for the bytes that the windows of a row share, ``rank`` and
    ``sides`` for all the bytes that they span.  Rows marked ``done`` only stand
    for others.  Counts are written before they meet the rows again, so that
    adaptive execution can split the rank of a passage with very many copies.
    """
    repeated = saved(rows.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank"), f"{label}-ranks")
    rows = saved(rows.join(repeated, "rank"), label)
    equal = saved(rows.groupBy("rank", "sides").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "at")).alias("one"), F.min("near").alias("near"),
        F.max("far").alias("far"), F.max("done").alias("done")), f"{label}-equal")
    found = rows.where("not done").join(equal.where("n > 1").select("rank", "sides"), ["rank", "sides"])
    several = saved(equal.groupBy("rank").agg(F.count("*").alias("kinds")).where("kinds > 1").select("rank"),
                    f"{label}-several")
    left = equal.join(several, "rank").select(
        "one.key", "one.at", "near", "far", (F.col("done") | (F.col("n") > 1)).alias("done"), "rank", "sides")
    return _starts(found), left


def _starts(rows: DataFrame) -> DataFrame:
    return rows.select("key", (F.col("at") - F.col("far")).alias("first"), (F.col("at") - F.col("near")).alias("last"))


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Windows of ``LENGTH`` bytes that occur again: ``key, first, last`` (range of starts).

    ``texts`` holds distinct texts: ``key`` (binary) and ``text`` (binary).
    """
    ranked = saved(texts.select("key", "text").mapInArrow(
        _first_ranks, "key binary, at long, near long, far long, rank long, sides long"), "anchors")
    found, left = _settled(ranked.withColumn("done", F.lit(False)), "anchors-repeated")

    places = left.groupBy("key").agg(F.collect_list(F.struct("at", "near", "far", "done")).alias("places"))
    parts = saved(texts.join(places, "key").select("key", "text", "places").mapInArrow(
        _second_ranks, "key binary, at long, near long, far long, done boolean, rank binary, sides binary"), "parts")
    found_parts, left = _settled(parts, "parts-repeated")

    # a window adds the end of the left side and the beginning of the right one, PART - 1 bytes in all
    shift = F.col("back") % PART
    window = F.substring("sides", F.lit(PART) - shift, F.lit(PART - 1))
    windows = saved(left.withColumn("back", F.explode(F.sequence("near", "far"))).select(
        "key", "at", "back", "done", "rank", shift.alias("shift"), window.alias("sides")), "windows")
    equal = saved(windows.groupBy("rank", "shift", "sides").agg(F.count("*").alias("n")).where("n > 1").drop("n"),
                  "windows-equal")
    found_windows = windows.where("not done").join(equal, ["rank", "shift", "sides"]).select(
        "key", (F.col("at") - F.col("back")).alias("first"), (F.col("at") - F.col("back")).alias("last"))
    return found.unionAll(found_parts).unionAll(found_windows)


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    for batch in batches:
        for row, stop, _, _ in text_chunks(batch.column(1)):
            ids, texts, windows = batch.slice(row, stop - row).columns
            rows = [_without(t.as_py(), w.as_py() or []) for t, w in zip(texts, windows, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True))], names)


def _without(text: bytes, windows: list[dict]) -> tuple[int, int, int, str, bytes]:
    parts, removed, spans, end = [], 0, 0, 0
    for first, last in sorted((w["first"], w["last"]) for w in windows):
        if first > end or not spans:
            parts.append(text[end:first])
            spans, end = spans + 1, first
        removed += max(last + LENGTH - end, 0)
        end = max(end, last + LENGTH)
    kept = b"".join([*parts, text[end:]])
    spelt = kept.decode(errors="ignore").encode() if spans else text
    return len(text), removed, spans, hashlib.sha256(kept).hexdigest(), spelt


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """Distinct texts in a bucketed table, so that later joins on ``key`` leave them where they are.

    ``doc_id`` is that of one of the ``copies``.
    """
    spark = docs.sparkSession
    name = f"texts_{uuid.uuid4().hex}"
    (docs.groupBy("key").agg(F.first("text").alias("text"), F.first("doc_id").alias("doc_id"), F.count("*").alias("copies"))
     .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "key")
     .option("path", run_dir(spark, "texts")).option("compression", "zstd").saveAsTable(name))
    texts = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # its files and their layout are known to ``texts``, and stay
    return texts


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every text without the strings of ``LENGTH`` bytes that also start anywhere else.

    Returns per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept_sha256`` of the remaining bytes, and ``text``, what
    they spell, without characters that lost a part.  Strings are judged on the input
    and never cross texts; overlapping ones count.  Null texts are empty, repeated
    rows are repeats of each other.

    Texts are moved once, to find the distinct ones.  A text without copies is
    returned from there; one with copies is either too short to lose anything or
    lost whole, so little is left to hand to each of its rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = docs.select("doc_id", text.alias("text")).withColumn("key", F.unhex(F.md5("text")))
    texts = _distinct_texts(docs)
    windows = repeated_windows(texts).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("windows"))
    fields = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, text binary"
    single = texts.where("copies = 1").join(windows, "key", "left").select("doc_id", "text", "windows").mapInArrow(
        _without_repeats, StructType([docs.schema["doc_id"], *StructType.fromDDL(fields)]))

    size, lost = F.length("text").cast("long"), F.length("text") >= LENGTH
    kept = F.when(lost, F.lit(b"")).otherwise(F.col("text"))
    copied = saved(texts.where("copies > 1").select(
        "key", size.alias("n_bytes"), F.when(lost, size).otherwise(0).alias("n_removed"), lost.cast("long").alias("n_spans"),
        F.sha2(kept, 256).alias("kept_sha256"), kept.alias("kept")), "texts-copied")
    copies = docs.select("doc_id", "key").join(copied, "key").drop("key").withColumnRenamed("kept", "text")
    return single.unionAll(copies).withColumn("text", F.col("text").cast("string"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long repeats in the ``documents`` table."""
    return remove_repeats(read_table(spark, data_dir, "documents"))

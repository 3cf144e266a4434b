"""Near-duplicate documents by SimHash fingerprints and a pigeonring filter.

A fingerprint is the bitwise majority over the XXH64 hashes of a text's word
shingles.  Two fingerprints are linked when at most ``MAX_BITS`` bits differ.

Pigeonring principle: lay the 64 bits on a ring of ``m`` segments.  If two
fingerprints differ in at most ``t`` bits, there is a segment from which every
chain of ``l`` consecutive segments differs in at most ``l * t / m`` bits.  With
five segments and two bits the first two segments of that chain are equal, so
they serve as an equi-join key of 25 or 26 bits, and the longer chains prune the
candidates before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import connected_components, read_table, text_chunks
from courtside.session import saved

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SEGMENTS = 5
#: Fingerprints that share a key are compared in pairs up to this many; larger
#: groups are linked exactly through the fingerprints one bit away.
PAIRWISE_GROUP = 64

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one UTF-8 text; zero if it has no word."""
    joined = b" ".join(text.translate(_LOWER).split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    count = max(1, len(gaps) + 2 - words)
    starts = [0, *(gaps[:count - 1] + 1).tolist()]
    ends = [*gaps[words - 1:].tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends, strict=True)], "<u8")
    votes = np.zeros(64, np.int64)
    for part in range(0, count, 1 << 16):
        votes += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8),
                               axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its fingerprint as a signed long, one row per input row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = []
            for first, end, data, offsets in text_chunks(batch.column(1)):
                data, at = data.tobytes(), offsets.tolist()
                prints += [simhash(data[at[k]:at[k + 1]], words) for k in range(end - first)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col(text).cast("string")).mapInArrow(
        run, "doc_id long, print long")


def segment_masks(segments: int = SEGMENTS) -> list[int]:
    """Bit masks of the ring's segments, as unsigned numbers."""
    edges = [64 * k // segments for k in range(segments + 1)]
    return [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def _chain(start: int, length: int, masks: list[int]) -> Column:
    return _signed(sum(masks[(start + k) % len(masks)] for k in range(length)))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints (distinct, column ``print``) within ``MAX_BITS``.

    Fingerprints that share a key in a group of at most ``PAIRWISE_GROUP`` are
    compared in pairs.  Members of larger groups are linked through hubs: two
    fingerprints differ in at most two bits exactly when some fingerprint is at
    most one bit away from both, so each member is sent to the 65 hubs around it
    and linked with the smallest member there.  Either way the work per
    fingerprint is bounded, whatever the size of its group, and no link is lost.
    """
    masks = segment_masks()
    chains = [F.struct(F.lit(s).alias("start"), F.col("print").bitwiseAND(_chain(s, 2, masks)).alias("key"))
              for s in range(SEGMENTS)]
    keyed = prints.select("print", F.explode(F.array(*chains)).alias("k")).select("k.start", "k.key", "print")
    groups = saved(keyed.groupBy("start", "key").agg(F.count("*").alias("n")).where("n > 1"), "key-groups")
    keyed = saved(keyed.join(groups, ["start", "key"]), "fingerprint-keys")

    near = keyed.where(F.col("n") <= PAIRWISE_GROUP).drop("n")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    budget = F.lit(False)
    for s in range(SEGMENTS):
        ok = F.col("start") == s
        for length in range(3, SEGMENTS):
            ok &= F.bit_count(differ.bitwiseAND(_chain(s, length, masks))) * SEGMENTS <= length * MAX_BITS
        budget |= ok
    pairs = (near.withColumnRenamed("print", "a").join(near.withColumnRenamed("print", "b"), ["start", "key"])
             .where("a < b").where(budget).where(F.bit_count(differ) <= MAX_BITS).select("a", "b"))

    around = F.array(F.lit(0).cast("long"), *[_signed(1 << k) for k in range(64)])
    dense = keyed.where(F.col("n") > PAIRWISE_GROUP).select("print").distinct()
    hubs = dense.select("print", F.explode(around).alias("flip")).select(
        F.col("print").bitwiseXOR(F.col("flip")).alias("hub"), "print")
    members = hubs.groupBy("hub").agg(F.collect_list("print").alias("m")).where(F.size("m") > 1)
    stars = members.select(F.array_min("m").alias("a"), F.explode("m").alias("b")).where("a < b")
    return pairs.unionAll(stars)


def near_duplicates(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest ``doc_id`` reachable over links.  Null and
    empty texts have fingerprint zero and are linked like any other; a row
    without ``doc_id`` joins its group without naming it, so a group of such rows
    only has a null component.  Other columns are ignored.
    """
    prints = saved(with_fingerprint(docs, text, words), "fingerprints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(first.select("print")))
    merged = saved(groups.join(first, groups["id"] == first["print"]).select("id", "component", "first"), "groups")
    roots = merged.groupBy("component").agg(F.min("first").alias("root"))
    linked = merged.join(roots, "component").select(F.col("id").alias("print"), "root")
    # written, so that the join can split the fingerprint of a text with very many copies
    ids = saved(first.join(linked, "print", "left").select("print", F.coalesce("root", "first").alias("component_id")),
                "components")
    return prints.join(ids, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))

"""Benchmark passages in documents: q-gram counts in diagonal bands, then banded alignment.

Benchmark items are cut into passages of about ``PASSAGE`` letters and digits.
Shorter passages of ``WINDOW`` begin every ``STRIDE`` letters, so that any excerpt
of at least ``WINDOW + STRIDE - 1`` letters holds a whole one.  A document leaks a
passage if some region of it aligns with the passage within an edit budget of
``EDIT_RATE`` times its length.  The q-gram lemma says that such a region shares at
least ``m + 1 - q * (1 + k)`` q-grams with a passage of length ``m`` at ``k`` edits,
all on diagonals at most ``k`` apart.  So shared q-grams are counted in overlapping
bands of diagonals, and only bands that reach the bound are aligned.

Text that several items share, such as "Which of the following statements is
true?", is no sign of any of them.  A passage needs letters of its item's own, and
its budget shrinks with their number.  An item made of shared text alone is only
leaked as a whole.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import read_table, text_chunks

Q = 8
PASSAGE = 128
WINDOW = 64
STRIDE = 16
EDIT_RATE = 0.08
#: Runs of so many letters in at least so many different items are shared text.
SHARED_RUN = 32
SHARED_ITEMS = 3
#: Benchmark text handled in one pass over the documents; larger benchmarks take several.
BLOCK_CHARS = 4_000_000
_TABLE_BITS = 21
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_DROPPED = bytes(b for b in range(128) if not chr(b).isalnum())
LEAK = "array<struct<item_id:bigint,start:bigint,end:bigint,edits:int>>"


def normalised(text: bytes) -> bytes:
    """Letters and digits of a UTF-8 text, without regard to case in any language.

    Upper case comes first, since it joins letters that lower case keeps apart (``ß``
    and ``SS``, ``ı`` and ``I``).  Each character is folded by itself.
    """
    if not text.isascii():
        text = (text.decode(errors="surrogateescape").replace("İ", "I").upper().casefold()
                .encode(errors="surrogateescape"))
    return text.translate(_LOWER, _DROPPED)


def _grams(data: bytes) -> np.ndarray:
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(data) - Q + 1, "<u8", data, strides=(1,)).copy()


class Passages(NamedTuple):
    """Index of a block of benchmark passages."""
    items: np.ndarray
    texts: list[bytes]
    begins: list[int]  # where each passage begins in its item
    within: list[list[int]]  # the longer passages that an overlapping one lies in; empty for the longer ones
    equal: list[int]  # the first passage with the same text and budget
    together: dict[int, int]  # items that are only leaked if so many passages are: all they have
    edits: np.ndarray  # budget of each passage
    shared: np.ndarray  # q-grams that a region within the budget shares at least
    grams: np.ndarray  # sorted distinct q-grams
    first: np.ndarray  # their ranges in ``passage`` and ``offset``
    passage: np.ndarray
    offset: np.ndarray
    known: np.ndarray  # hash table of booleans in front of ``grams``


def own_letters(texts: list[bytes]) -> list[np.ndarray]:
    """Which letters of each text lie in no run that ``SHARED_ITEMS`` different texts share."""
    distinct = list(dict.fromkeys(texts))
    data = b"".join(distinct) + bytes(8)
    value, step = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * _MIX, 8
    while step < SHARED_RUN:  # hashes of runs of twice the length
        value = (value[:-step] ^ (value[:-step] >> np.uint64(31))) * np.uint64(3) + value[step:] * _MIX
        step *= 2
    ends = np.cumsum([len(t) for t in distinct])
    text = np.repeat(np.arange(len(distinct)), np.diff(ends, prepend=0))[:len(value)]
    starts = np.flatnonzero(np.arange(len(text)) + SHARED_RUN <= ends[text])
    pairs = np.unique(np.stack([value[starts], text[starts].astype(np.uint64)]), axis=1)[0]
    runs, held = np.unique(pairs, return_counts=True)
    common = starts[np.isin(value[starts], runs[held >= SHARED_ITEMS])]
    cover = np.zeros(len(data) + 1, np.int64)
    np.add.at(cover, common, 1)
    np.add.at(cover, common + SHARED_RUN, -1)
    own = dict(zip(distinct, np.split(np.cumsum(cover) == 0, ends)[:-1], strict=True))
    return [own[t] for t in texts]


def index_passages(items: list[tuple[int, str]]) -> Passages:
    """Cut items into passages, overlapping ones after the others, and index their q-grams.

    Items with fewer than ``Q`` letters and digits cannot be told from chance and
    are left out.  The budget of short passages shrinks until the bound is positive.
    """
    items = [(item, text) for item, text in ((i, normalised((t or "").encode())) for i, t in items) if len(text) >= Q]
    ids, texts, begins, within, edits, together = [], [], [], [], [], {}
    for (item, text), own in zip(items, own_letters([t for _, t in items]) if items else [], strict=True):
        parts = -(-len(text) // PASSAGE)
        cuts = [len(text) * k // parts for k in range(parts + 1)]
        spans = list(zip(cuts, cuts[1:], strict=False))
        spans += [(a, a + WINDOW) for a in range(0, len(text) - WINDOW + 1, STRIDE) if len(text) > WINDOW]
        letters = [int(own[a:b].sum()) for a, b in spans]
        kept = [k for k, n in enumerate(letters) if n >= Q]
        if not kept:
            kept = list(range(parts))
            together[item] = together.get(item, 0) + parts
        place = {k: len(texts) + n for n, k in enumerate(kept)}
        for k in kept:
            a, b = spans[k]
            around = range(bisect_right(cuts, a) - 1, bisect_left(cuts, b)) if k >= parts else ()
            within.append([place[j] for j in around] if all(j in place for j in around) else [])
            edits.append(min(int((b - a) * EDIT_RATE), max((b - a - Q) // Q, 0), letters[k] // Q))
            texts.append(text[a:b])
            begins.append(a)
            ids.append(item)
    length, edits = np.array([len(t) for t in texts], np.int64), np.array(edits, np.int64)
    first_equal: dict = {}
    equal = [first_equal.setdefault(same, k) for k, same in enumerate(zip(texts, edits.tolist(), strict=True))]
    grams = [_grams(t) for t in texts]
    every = np.concatenate([np.zeros(0, np.uint64), *grams])
    order = np.argsort(every, kind="stable")
    passage = np.repeat(np.arange(len(texts), dtype=np.int32), np.array([len(g) for g in grams], np.int64))[order]
    offset = np.concatenate([np.zeros(0, np.int16), *(np.arange(len(g), dtype=np.int16) for g in grams)])[order]
    distinct, first = np.unique(every[order], return_index=True)
    known = np.zeros(1 << _TABLE_BITS, bool)
    known[_slots(distinct)] = True
    return Passages(np.array(ids, np.int64), texts, begins, within, equal, together, edits, length + 1 - Q * (1 + edits), distinct,
                    np.append(first, len(every)), passage, offset, known)


def _slots(grams: np.ndarray) -> np.ndarray:
    return ((grams * _MIX) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def align(passage: bytes, region: bytes, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn ``passage`` into a part of ``region``, with that part's bounds.

    None if more than ``budget``.  ``region`` is the band around the candidate's
    diagonals, so the table has the band's width.
    """
    at = region.find(passage)
    if at >= 0:
        return 0, at, at + len(passage)
    text, steps = np.frombuffer(region, np.uint8), np.arange(len(region) + 1)
    cost, begin = np.zeros(len(text) + 1, np.int64), steps.copy()
    for row, char in enumerate(passage, 1):
        cross, down = np.append(row, cost[:-1] + (text != char)), cost + 1
        best, origin = np.minimum(cross, down), np.where(cross <= down, np.append(0, begin[:-1]), begin)
        # a gap in the passage comes from the cheapest cell to the left
        level = (best - steps) * (len(steps) + 1) + steps
        source = np.minimum.accumulate(level) % (len(steps) + 1)
        cost, begin = best[source] + steps - source, origin[source]
    end = int(cost.argmin())
    return (int(cost[end]), int(begin[end]), end) if cost[end] <= budget else None


def find_leaks(texts: list[bytes], index: Passages) -> dict[int, list[tuple[int, int, int, int]]]:
    """Leaked passages by text: (passage, start, end, edits), in positions of the normalised text.

    Overlapping passages are left out where the longer ones around them are leaked.
    """
    texts = [normalised(t) for t in texts]
    starts = np.cumsum([0, *(len(t) + Q for t in texts)])
    data = bytes(Q).join([*texts, b""])
    grams = _grams(data)
    at = np.flatnonzero(index.known[_slots(grams)])
    if not len(at) or not index.texts:
        return {}
    # enough hits of any kind within one passage's reach, before or after
    need = int(index.shared.min())
    reach = int(max(map(len, index.texts)) + index.edits.max())
    if need > 1 and len(at) >= need:
        dense = np.flatnonzero(at[need - 1:] - at[:len(at) - need + 1] <= reach)
        cover = np.zeros(len(at) + 1, np.int64)
        np.add.at(cover, dense, 1)
        np.add.at(cover, dense + need, -1)
        at = at[np.cumsum(cover[:-1]) > 0]
    elif need > 1:
        return {}
    gram = np.searchsorted(index.grams, grams[at])
    same = index.grams[np.minimum(gram, len(index.grams) - 1)] == grams[at]
    at, gram = at[same], gram[same]
    count = index.first[gram + 1] - index.first[gram]
    posting = np.repeat(index.first[gram] - np.cumsum(count) + count, count) + np.arange(count.sum())
    passage = index.passage[posting]
    diagonal = np.repeat(at, count) - index.offset[posting] + PASSAGE
    text = np.repeat(np.searchsorted(starts, at, side="right") - 1, count)
    half = int(index.edits.max()) + 1
    bands = len(data) // half + PASSAGE // half + 3
    band = diagonal // half + 1
    key = (text * len(index.texts) + passage) * bands + band
    keys, shared = np.unique(np.concatenate([key, key - 1]), return_counts=True)  # each diagonal is in two bands
    keys = keys[shared >= index.shared[keys // bands % len(index.texts)]]
    found: dict[int, list[tuple[int, int, int, int]]] = {}
    leaked: set[tuple[int, int]] = set()
    aligned: dict[tuple[int, int, int], tuple[int, int, int] | None] = {}
    for key in keys.tolist():
        row, band = divmod(key, bands)
        row, k = divmod(row, len(index.texts))
        if index.within[k] and all((row, longer) in leaked for longer in index.within[k]):
            continue
        budget = int(index.edits[k])
        low = (band - 1) * half - PASSAGE - int(starts[row])
        low, high = max(0, low - budget), low + 2 * half + len(index.texts[k]) + budget
        same = (row, band, index.equal[k])
        if same not in aligned:
            aligned[same] = align(index.texts[k], texts[row][low:max(high, 0)], budget)
        hit = aligned[same]
        if hit:
            leaked.add((row, k))
            found.setdefault(row, []).append((k, low + hit[1], low + hit[2], hit[0]))
    return found


def _original_span(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Code points of a part of the normalised text."""
    chars = text.decode(errors="surrogateescape")
    size = {c: len(normalised(c.encode(errors="surrogateescape"))) for c in set(chars)}
    ends = np.cumsum(np.fromiter(map(size.__getitem__, chars), np.int64, len(chars)))
    return int(np.searchsorted(ends, start, side="right")), int(np.searchsorted(ends, end)) + 1


def leaks(text: Column, items: list[tuple[int, str]]) -> Column:
    """Array of the items that a text leaks: item, start and end of the leaked part (code points), edits.

    An item counts as leaked if any of its passages is (all of them, if it is made of
    text that several items share); its edits are those in leaked passages that do not
    overlap.  Null texts leak nothing.
    """
    index = index_passages(items)

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("edits", pa.int32())]))
        for column in columns:
            rows: list[list[dict]] = []
            for first, end, data, offsets in text_chunks(column):
                data, at = data.tobytes(), offsets.tolist()
                texts = [data[at[k]:at[k + 1]] for k in range(end - first)]
                found = find_leaks(texts, index)
                rows += [_by_item(t, found.get(k, ()), index) for k, t in enumerate(texts)]
            yield pa.array(rows, kind)

    return F.arrow_udf(run, LEAK)(text)


def _by_item(text: bytes, found: list, index: Passages) -> list[dict]:
    items: dict[int, dict[int, tuple[int, int, int]]] = {}
    for passage, start, end, edits in sorted(found, key=lambda f: -f[3]):
        items.setdefault(int(index.items[passage]), {})[passage] = (start, end, edits)
    out = []
    for item, parts in sorted(items.items()):
        if len(parts) < index.together.get(item, 0):
            continue
        start, end = _original_span(text, min(p[0] for p in parts.values()), max(p[1] for p in parts.values()))
        out.append({"item_id": item, "start": start, "end": end, "edits": _edits(parts, index)})
    return out


def _edits(parts: dict[int, tuple[int, int, int]], index: Passages) -> int:
    """Edits of an item's leaked passages, each part of the item counted once, in its longest passage."""
    counted = np.zeros(max(index.begins[k] + len(index.texts[k]) for k in parts), bool)
    total = 0
    for k, (_, _, edits) in sorted(parts.items()):
        part = counted[index.begins[k]:index.begins[k] + len(index.texts[k])]
        if not part.any():
            part[:] = True
            total += edits
    return total


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Benchmark items in blocks of at most about ``BLOCK_CHARS`` characters, one block at a time on the driver."""
    block, size = [], 0
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        if block and size + len(row["text"]) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
    if block:
        yield block


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it leaks: ``doc_id, item_id, start, end, edits``.

    Every whole text is compared with every item; clean documents have no row.
    Nulls in either text leak nothing, repeated rows are reported each, an empty
    benchmark gives an empty table.
    """
    out = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, start long, end long, edits int")
    for items in benchmark_blocks(benchmark):
        found = docs.select(F.col("doc_id").cast("long"), leaks(F.col("text"), items).alias("found"))
        out = out.unionAll(found.select("doc_id", F.inline("found")))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that leak no benchmark item, with all their columns."""
    for items in benchmark_blocks(benchmark):
        docs = docs.where(F.size(leaks(F.col("text"), items)) == 0)
    return docs


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items leaked by the ``documents`` table."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

"""SentencePiece encoding and decoding as array operations over whole batches of texts.

A batch is cut wherever no piece of the vocabulary can reach across.  The
distinct words that remain are grouped by length, and all words of one length
advance together through a Viterbi lattice: at each end position, hashes of the
substrings that end there are looked up among the sorted hashes of the pieces,
and the best predecessor is kept as a back-pointer.

In a unigram model the best path has the largest sum of piece scores.  The
scores of a BPE model are merge ranks, whose sum means nothing; there a path may
only join two pieces that merging would leave side by side.  Exactly one piece
can then end each prefix, so the lattice yields the merge result itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from courtside.llm.common import read_table, text_chunks

SPACE = 0x2581
#: Words longer than this (text without any boundary) are encoded one by one by the library.
LONG_WORD = 64
#: Text whose distinct words are encoded together.
SHARED_BYTES = 8 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93  # odd, so powers can be inverted modulo 2**64
_BITS = 21
_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6


def _powers(base: int, count: int) -> np.ndarray:
    out, power = [], 1
    for _ in range(count):
        out.append(power)
        power = power * base % (1 << 64)
    return np.array(out, np.uint64)


_UP = _powers(_BASE, LONG_WORD + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), LONG_WORD + 1)


def _mixed(codes: np.ndarray) -> np.ndarray:
    x = (codes.astype(np.uint64) + np.uint64(1)) * _MIX
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _slots(keys: np.ndarray) -> np.ndarray:
    return ((keys * _MIX) >> np.uint64(64 - _BITS)).astype(np.int64)


def _gathered(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Runs of ``values`` one after the other."""
    total = np.cumsum(counts)
    return values[np.repeat(starts - total + counts, counts) + np.arange(total[-1] if len(total) else 0)]


def distinct_words(codes: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words among back-to-back runs of ``codes``: a run of each, and the word of every run."""
    place = np.arange(len(codes)) - np.repeat(begin, size)
    keys = np.add.reduceat(_mixed(codes) * _UP[place % (LONG_WORD + 1)], begin) ^ (size.astype(np.uint64) * _MIX)
    _, first, word = np.unique(keys, return_index=True, return_inverse=True)
    # runs whose characters differ from those of their hash's first run stand for themselves
    twin = np.minimum(np.repeat(begin[first[word]], size) + place, len(codes) - 1)
    clash = np.logical_or.reduceat(codes != codes[twin], begin) | (size != size[first[word]])
    word[clash] = len(first) + np.arange(clash.sum())
    return np.append(first, np.flatnonzero(clash)), word


class Vocabulary(NamedTuple):
    """Tables of one model; their size is that of the vocabulary."""
    merges: bool  # BPE, else unigram
    prefix: bool  # texts begin with a space that is not theirs
    keys: np.ndarray  # sorted substring hashes of the ordinary pieces
    ids: np.ndarray  # their piece ids
    known: np.ndarray  # hash table of booleans in front of ``keys``
    joined: np.ndarray  # hash table of booleans: neighbouring characters inside some piece
    single: np.ndarray  # code point -> piece id, or -1
    bytes: np.ndarray  # byte -> piece id
    score: np.ndarray
    rank: np.ndarray  # order of the merge that makes a piece, -1 for single characters
    left: np.ndarray  # the two pieces of that merge
    right: np.ndarray
    size: np.ndarray  # characters of each piece
    pairs: np.ndarray  # sorted keys of the pairs that merge
    made: np.ndarray  # rank of what they make
    text: np.ndarray  # UTF-8 of all pieces, joined
    text_at: np.ndarray  # its offsets
    proto: bytes  # the model without prefix, for long words


def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``.model`` file: unigram or BPE, with byte fallback and no normalisation of its own."""
    with open(path, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    return build_vocabulary(model)


def build_vocabulary(model: sentencepiece_model_pb2.ModelProto) -> Vocabulary:
    rules = model.normalizer_spec
    kinds = np.array([p.type for p in model.pieces])
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or (kinds == _BYTE).sum() != 256:
        raise ValueError("only models with byte fallback that leave the text as it is are supported")
    merges = model.trainer_spec.model_type == 2
    names = [p.piece for p in model.pieces]
    normal = np.flatnonzero(kinds == _NORMAL)
    codes = {int(k): np.array([ord(c) for c in names[k]]) for k in normal}
    size = np.zeros(len(names), np.int64)
    single = np.full(0x110000, -1, np.int32)
    key_of, joined = {}, np.zeros(1 << _BITS, bool)
    for k, code in codes.items():
        size[k] = len(code)
        if len(code) > LONG_WORD:
            raise ValueError("a piece is longer than the lattice")
        if len(code) == 1:
            single[code[0]] = k
        joined[_slots(_mixed(code[:-1]) * _MIX + _mixed(code[1:]))] = True
        key_of[k] = (_mixed(code) * _UP[:len(code)]).sum(dtype=np.uint64)
    keys = np.array([key_of[k] for k in codes], np.uint64)
    order = np.argsort(keys)
    known = np.zeros(1 << _BITS, bool)
    known[_slots(keys)] = True

    score = np.array([p.score for p in model.pieces], np.float64)
    rank = np.full(len(names), -1, np.int64)
    many = normal[size[normal] > 1]
    rank[many[np.argsort(-score[many], kind="stable")]] = np.arange(len(many))
    by_name = {names[k]: int(k) for k in normal}
    splits = np.array([(by_name[names[k][:c]], by_name[names[k][c:]], k) for k in many.tolist()
                       for c in range(1, int(size[k])) if names[k][:c] in by_name and names[k][c:] in by_name],
                      np.int64).reshape(-1, 3)
    pair = splits[:, 0] * len(names) + splits[:, 1]
    at = np.argsort(pair)
    text = [bytes([int(n[1:-1], 16)]) if kind == _BYTE else " ⁇ ".encode() if kind == _UNKNOWN
            else n.replace(chr(SPACE), " ").encode() if kind == _NORMAL else b"" for n, kind in zip(names, kinds, strict=True)]
    byte_ids = np.array([names.index(f"<0x{b:02X}>") for b in range(256)], np.int32)
    bare = sentencepiece_model_pb2.ModelProto()
    bare.CopyFrom(model)
    bare.normalizer_spec.add_dummy_prefix = False
    vocabulary = Vocabulary(
        merges, rules.add_dummy_prefix, keys[order], np.array(list(codes))[order], known, joined, single, byte_ids,
        score, rank, np.full(len(names), -1), np.full(len(names), -1), size, pair[at], rank[splits[at, 2]],
        np.frombuffer(b"".join(text), np.uint8), np.cumsum([0, *map(len, text)]), bare.SerializeToString())
    if merges:  # the last merge of each piece, shorter pieces first
        for length in range(2, int(size.max(initial=1)) + 1):
            a, b, k = splits[size[splits[:, 2]] == length].T
            good = (_reachable(a, vocabulary) & _reachable(b, vocabulary)
                    & stays_apart(a, b, vocabulary, 2 * rank[k]))
            vocabulary.left[k[good]], vocabulary.right[k[good]] = a[good], b[good]
    return vocabulary


def _reachable(piece: np.ndarray, v: Vocabulary) -> np.ndarray:
    """Pieces that merging can produce at all."""
    return (v.size[piece] == 1) | (v.left[piece] >= 0)


def stays_apart(a: np.ndarray, b: np.ndarray, v: Vocabulary, before: np.ndarray | None = None) -> np.ndarray:
    """Whether merging ``a`` followed by ``b`` leaves them as two pieces.

    Undoes the merges next to the border, latest first.  At each step the two
    pieces at the border must not have merged before the step that was undone
    last; of equal merges the one further left comes first.  ``before`` limits
    the merges to those of a lower (doubled) rank.
    """
    a, b = a.copy(), b.copy()
    limit = np.full(len(a), np.iinfo(np.int64).max) if before is None else before.copy()
    apart, rows = np.ones(len(a), bool), np.arange(len(a))
    while len(rows):
        x, y = a[rows], b[rows]
        pair = x * len(v.rank) + y
        at = np.minimum(np.searchsorted(v.pairs, pair), len(v.pairs) - 1)
        merged = (v.pairs[at] == pair) & (2 * v.made[at] < limit[rows]) if len(v.pairs) else np.zeros(len(rows), bool)
        apart[rows[merged]] = False
        rank_x, rank_y = v.rank[x], v.rank[y]
        undo_left = rank_x > rank_y
        limit[rows] = np.where(undo_left, 2 * rank_x, 2 * rank_y + 1)
        a[rows] = np.where(undo_left, v.right[x], x)
        b[rows] = np.where(undo_left, y, v.left[y])
        rows = rows[~merged & (np.maximum(rank_x, rank_y) >= 0)]
    return apart


class Encoder:
    """Encodes batches of texts; remembers which pairs of pieces stay apart."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.pair = np.full(1 << _BITS, -1, np.int64)
        self.apart = np.zeros(1 << _BITS, bool)
        self.library = None

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pair = a * len(self.v.rank) + b
        slot = _slots(pair.astype(np.uint64))
        new = np.flatnonzero(self.pair[slot] != pair)
        out = self.apart[slot]
        if len(new):
            distinct, where = np.unique(pair[new], return_inverse=True)
            value = stays_apart(*np.divmod(distinct, len(self.v.rank)), self.v)
            out[new] = value[where]
            slot = _slots(distinct.astype(np.uint64))
            slot, first = np.unique(slot, return_index=True)
            self.pair[slot], self.apart[slot] = distinct[first], value[first]
        return out

    def words(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words of one length (rows of known characters): all ids in a row, and counts."""
        v, (count, length) = self.v, codes.shape
        sums = np.zeros((length + 1, count), np.uint64)
        np.cumsum(_mixed(codes.T) * _UP[:length, None], axis=0, out=sums[1:])
        last = np.full((length + 1, count), -1, np.int64)
        best = np.full((length + 1, count), -np.inf)
        best[0] = 0
        longest = int(v.size.max())
        for end in range(1, length + 1):
            rows = np.arange(count)
            for begin in range(max(0, end - longest), end):
                key = (sums[end, rows] - sums[begin, rows]) * _DOWN[begin]
                hit = np.flatnonzero(v.known[_slots(key)])
                at = np.minimum(np.searchsorted(v.keys, key[hit]), len(v.keys) - 1)
                same = v.keys[at] == key[hit]
                hit, piece = hit[same], v.ids[at[same]]
                row = rows[hit]
                if v.merges:
                    good = self._apart(last[begin, row], piece) if begin else _reachable(piece, v)
                    last[end, row[good]] = piece[good]
                    rows = np.delete(rows, hit[good])  # no other piece can end here
                else:
                    total = best[begin, row] + v.score[piece]
                    good = total > best[end, row]
                    best[end, row[good]], last[end, row[good]] = total[good], piece[good]
        pieces, at = np.full((count, length), -1, np.int32), np.full(count, length)
        for column in range(length - 1, -1, -1):
            rows = np.flatnonzero(at > 0)
            if not len(rows):
                break
            pieces[rows, column] = last[at[rows], rows]
            at[rows] -= v.size[pieces[rows, column]]
        used = pieces >= 0
        return pieces[used], used.sum(axis=1)

    def _long_word(self, codes: np.ndarray) -> np.ndarray:
        if self.library is None:
            self.library = sentencepiece.SentencePieceProcessor(model_proto=self.v.proto)
        return np.array(self.library.encode("".join(map(chr, codes.tolist()))), np.int32)

    def _cut(self, text: str, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Characters of joined texts, their words' starts, and how many words each text has."""
        v = self.v
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int32)
        starts, full = np.cumsum(lengths) - lengths, lengths > 0
        if v.prefix:
            codes = np.insert(codes, starts[full], SPACE)
            starts = np.cumsum(lengths + full) - lengths - full
        codes[codes == 32] = SPACE
        mixed = _mixed(codes)
        strange = v.single[codes] < 0
        cut = strange.copy()
        cut[1:] |= strange[:-1] | ~v.joined[_slots(mixed[:-1] * _MIX + mixed[1:])]
        cut[starts[full]] = True
        begin = np.flatnonzero(cut)
        words = np.zeros(len(lengths), np.int64)
        words[full] = np.diff(np.append(np.searchsorted(begin, starts[full]), len(begin)))
        return codes, begin, words

    def encode(self, parts: Iterable[tuple[str, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of texts: all ids in a row, and their number per text.

        Each part holds joined texts and their lengths in characters.  Parts only
        bound the memory; words are encoded once for all of them.
        """
        rows, codes, sizes, counts = [], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for text, lengths in parts:
            code, begin, words = self._cut(text, lengths)
            first, word = np.zeros(0, np.int64), begin
            if len(begin):
                size = np.diff(np.append(begin, len(code)))
                first, word = distinct_words(code, begin, size)
                codes.append(_gathered(code, begin[first], size[first]))
                sizes.append(size[first])
            rows.append((len(first), word.astype(np.int32), words))
        codes, size = np.concatenate(codes), np.concatenate(sizes)
        begin = np.cumsum(size) - size
        first, word = distinct_words(codes, begin, size) if len(size) else (begin, begin)
        pieces, at, count = self._pieces(codes, begin[first], size[first])
        out, seen = [pieces[:0]], 0
        for distinct, local, words in rows:
            every = word[seen:seen + distinct][local]
            seen += distinct
            out.append(_gathered(pieces, at[every], count[every]))
            total = np.cumsum(np.append(0, count[every]))
            counts.append(np.diff(total[np.cumsum(np.append(0, words))]))
        return np.concatenate(out), np.concatenate(counts)

    def _pieces(self, codes: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pieces of words given as runs of ``codes``: all ids, and each word's place and number in them."""
        v, ids, count = self.v, [np.zeros(0, np.int32)], np.zeros(len(begin), np.int64)
        order = np.argsort(size, kind="stable")
        lengths, group = np.unique(size[order], return_index=True)
        for length, members in zip(lengths.tolist(), np.split(order, group[1:]) if len(order) else [], strict=True):
            if length == 1:
                char = codes[begin[members]]
                found = [np.array([piece], np.int32) if piece >= 0 else v.bytes[list(chr(c).encode())]
                         for c, piece in zip(char.tolist(), v.single[char].tolist(), strict=True)]
            elif length > LONG_WORD:
                found = [self._long_word(codes[b:b + length]) for b in begin[members].tolist()]
            else:
                flat, count[members] = self.words(codes[begin[members][:, None] + np.arange(length)])
                ids.append(flat)
                continue
            ids += found
            count[members] = [len(f) for f in found]
        at = np.zeros(len(begin), np.int64)
        at[order] = np.cumsum(count[order]) - count[order]
        return np.concatenate(ids), at, count


def _encoded_groups(column: pa.Array, encoder: Encoder) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Groups of texts of about ``SHARED_BYTES`` with their piece ids and counts."""
    for first, end, _, _ in text_chunks(column, SHARED_BYTES):
        group = column.slice(first, end - first)
        ids, counts = encoder.encode(
            (data.tobytes().decode(), np.diff(np.cumsum(np.append(0, (data & 0xC0) != 0x80))[offsets]))
            for _, _, data, offsets in text_chunks(group))
        yield group, ids, counts


def _lists(ids: list[np.ndarray], counts: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate([np.zeros(1, np.int64), *counts])), pa.int32()),
                                    pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def encoded(text: Column, vocabulary: Vocabulary) -> Column:
    """Piece ids of a text as ``array<int>``; null and empty texts have none."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for column in columns:
            groups = list(_encoded_groups(column, encoder))
            yield _lists([g[1] for g in groups], [g[2] for g in groups])

    return F.arrow_udf(run, "array<int>")(text)


def encoded_and_restored(text: Column, vocabulary: Vocabulary) -> Column:
    """Struct of the ``ids`` of a text and whether decoding them gives the text back (``restored``).

    Pieces write a space as U+2581, so that character comes back as a space.
    """

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for column in columns:
            ids, counts, same = [], [], []
            for group, found, count in _encoded_groups(column, encoder):
                ids.append(found)
                counts.append(count)
                same += [(t or "").replace(chr(SPACE), " ") == back
                         for t, back in zip(group.to_pylist(), decode(found, count, vocabulary), strict=True)]
            yield pa.StructArray.from_arrays([_lists(ids, counts), pa.array(same, pa.bool_())], ["ids", "restored"])

    return F.arrow_udf(run, "ids array<int>, restored boolean")(text)


def decode(ids: np.ndarray, counts: np.ndarray, v: Vocabulary) -> list[str]:
    """Texts of rows of piece ids."""
    ids = np.where((ids >= 0) & (ids < len(v.size)), ids, np.flatnonzero(v.size == 0)[0])
    size = np.diff(v.text_at)[ids]
    data = _gathered(v.text, v.text_at[ids], size).tobytes()
    at = np.cumsum(np.append(0, size))[np.cumsum(np.append(0, counts))].tolist()
    texts = [data[a:b].decode(errors="replace") for a, b in zip(at, at[1:], strict=False)]
    return [t[1:] if v.prefix and t[:1] == " " else t for t in texts]


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """Text of an ``array<int>`` of piece ids; null for null, empty for none."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            texts: list[str] = []
            offsets = column.offsets.to_numpy()
            values = column.values.fill_null(-1).to_numpy()
            first = 0
            while first < len(column):
                end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 20), side="right")) - 1)
                texts += decode(values[offsets[first]:offsets[end]], np.diff(offsets[first:end + 1]), vocabulary)
                first = end
            yield pa.array(texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))

    return F.arrow_udf(run, "string")(ids)


def tokenized(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``n_ids`` of every row; repeated rows are encoded each."""
    return (docs.select("doc_id", encoded(F.col(text), vocabulary).alias("ids"))
            .withColumn("n_ids", F.size("ids")))


def document_tokens(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores its text.

    ``model`` is the path of a ``.model`` file, by default the BPE model in the
    folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = load_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return (read_table(spark, data_dir, "documents")
            .select("doc_id", encoded_and_restored(F.col("text"), vocabulary).alias("e"))
            .select("doc_id", F.size("e.ids").alias("n_ids"), "e.ids", "e.restored"))

import itertools
import os
import random

import numpy as np
import pytest
import sentencepiece
from courtside.llm import sentencepieces
from sentencepiece import sentencepiece_model_pb2

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "Hello  world", "  a b\n\nc\t ", "日本 é\xa0x", "a▁b", "ﬁ ½ Á", "\x00x", " " * 45, "a" * 500,
       "if (x == 1) {\n\t\treturn;;;;; }", "-" * 70 + "=" * 9, "👩‍👩‍👧 🇩🇪", "0000000123456789", "<s></s><unk><0x41>"]


@pytest.fixture(scope="module")
def vocabulary():
    return sentencepieces.load_vocabulary(MODEL)


def test_same_pieces_as_the_library(spark, sf001, vocabulary):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = ODD + [r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    ids, counts = sentencepieces.Encoder(vocabulary).encode(
        ("".join(part), np.array([len(t) for t in part], int)) for part in (texts[:3], [], texts[3:500], texts[500:]))
    rows = np.split(ids, np.cumsum(counts)[:-1])
    for text, row in zip(texts, rows, strict=True):
        assert row.tolist() == library.encode(text), text[:80]
    assert sentencepieces.decode(ids, counts, vocabulary) == [t.replace("▁", " ") for t in texts]


def test_rows_of_a_table(spark, vocabulary):
    rows = [(1, None, 0), (1, None, 0), (2, "", 0), (3, "one two", 0), (4, "long " * 300_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = sentencepieces.tokenized(docs, vocabulary)
    assert [r.n_ids for r in got.collect()][:4] == [0, 0, 0, 2]
    back = got.select(sentencepieces.decoded(got.ids, vocabulary).alias("t")).collect()
    assert [r.t for r in back] == [t or "" for _, t, _ in rows]
    checked = docs.select(sentencepieces.encoded_and_restored(docs.text, vocabulary).alias("e"))
    assert [(len(r.e.ids), r.e.restored) for r in checked.collect()] == [(r.n_ids, True) for r in got.collect()]
    ids = spark.createDataFrame([(None,), ([],), ([-5, None, 10**6],)], "ids array<int>")
    assert ids.select(sentencepieces.decoded(ids.ids, vocabulary)).collect()[:2] == [(None,), ("",)]
    assert sentencepieces.tokenized(docs.limit(0), vocabulary).count() == 0


def test_hash_clashes_change_nothing(vocabulary, monkeypatch):
    text = "the cat and the dog and the cow saw the cat"
    want, _ = sentencepieces.Encoder(vocabulary).encode([(text, np.array([len(text)]))])
    unique = np.unique

    def crowded(values, **options):  # word hashes lose all but two bits
        return unique(values >> np.uint64(62) if values.dtype == np.uint64 else values, **options)

    monkeypatch.setattr(sentencepieces.np, "unique", crowded)
    got, _ = sentencepieces.Encoder(vocabulary).encode([(text, np.array([len(text)]))])
    assert got.tolist() == want.tolist()


def test_unigram_scores_give_the_best_path():
    """The pieces and scores are made up for the test."""
    rng = random.Random(6)
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.remove_extra_whitespaces = True, False
    add = lambda piece, score, kind: model.pieces.add(piece=piece, score=score, type=kind)
    add("<unk>", 0, 2)
    for byte in range(256):
        add(f"<0x{byte:02X}>", -20, 6)
    pieces = {c: -5 - rng.random() for c in "▁abc"}
    pieces |= {"".join(rng.choices("▁abc", k=rng.randrange(2, 5))): -3 - 5 * rng.random() for _ in range(40)}
    for piece, score in pieces.items():
        add(piece, score, 1)
    vocabulary = sentencepieces.build_vocabulary(model)
    names = [p.piece for p in model.pieces]
    for _ in range(60):
        text = "".join(rng.choices(" abc", k=rng.randrange(1, 9)))
        ids, _ = sentencepieces.Encoder(vocabulary).encode([(text, np.array([len(text)]))])
        whole = "▁" + text.replace(" ", "▁")
        totals = []
        for cuts in itertools.product([0, 1], repeat=len(whole) - 1):
            at = [0, *(k + 1 for k, c in enumerate(cuts) if c), len(whole)]
            parts = [whole[a:b] for a, b in zip(at, at[1:], strict=False)]
            if all(p in pieces for p in parts):
                totals.append(sum(pieces[p] for p in parts))
        found = [names[i] for i in ids]
        assert "".join(found) == whole
        assert abs(sum(pieces[p] for p in found) - max(totals)) < 1e-4

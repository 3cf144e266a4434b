import os
import random

import numpy as np
from courtside.llm import language, quality


def test_quality_of_held_out_texts(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    rows = [r for r in quality.score_documents(spark, sf001).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert np.mean([r.predicted == labels[r.doc_id] for r in rows]) >= 0.93
    assert np.mean([r.predicted for r in rows if labels[r.doc_id] == 1]) >= 0.97


def test_quality_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 50_000), (3, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([(9, None), (None, 1)], "doc_id long, quality int")
    model = quality.learn(docs, none)
    got = docs.select(quality.quality_score(docs.text, model)).collect()
    assert [r[0] for r in got] == [0.5] * 4
    one_class = spark.createDataFrame([(3, 1), (1, 1)], "doc_id long, quality int")
    got = docs.select(quality.quality_score(docs.text, quality.learn(docs, one_class))).collect()
    assert all(0 <= r[0] <= 1 for r in got)
    assert docs.limit(0).select(quality.quality_score(docs.text, model)).count() == 0


def test_repeated_ids_send_no_more_than_the_sample(spark, monkeypatch):
    docs = spark.range(3000).selectExpr("if(id % 3 = 0, 1L, id) doc_id", "concat('text ', id) text", "'en' lang")
    labels = spark.range(3000).selectExpr("id doc_id", "int(id % 2) quality")
    monkeypatch.setattr(quality, "SAMPLE_PER_CLASS", 40)
    monkeypatch.setattr(quality, "fit", lambda texts, *_: len(texts))
    monkeypatch.setattr(language, "fit", lambda texts: {k: len(v) for k, v in texts.items()})
    assert quality.learn(docs, labels.where("doc_id = 1").unionAll(labels)) <= 80
    assert language.learn(docs)["en"] <= 700


def brute_bits(text, sample):
    """Code length of ``text`` straight from the definition, with the samples' contexts in dictionaries."""
    counts = {}
    stream = b"".join(b"   " + t for t in sample) + b" "
    for k in range(len(stream)):
        for n in range(4):
            if k >= n:
                follow = counts.setdefault(stream[k - n:k], {})
                follow[stream[k]] = follow.get(stream[k], 0) + 1
    total, stream = 0.0, b"   " + text
    for k in range(3, len(stream)):
        for n in range(3, -1, -1):
            follow = counts.get(stream[k - n:k])
            if follow:
                n_all = sum(follow.values()) + len(follow)
                if stream[k] in follow:
                    total += np.log2(n_all / follow[stream[k]])
                    break
                total += np.log2(n_all / len(follow))
        else:
            total += 8
    return total


def test_code_lengths_match_the_definition():
    rng = random.Random(2)
    texts = {lang: [bytes(rng.choices(letters, k=rng.randrange(0, 40))) for _ in range(30)]
             for lang, letters in {"x": b"abcd ", "y": b"cdef \xc3\xa9"}.items()}
    probes = [b"", b"a", b"abc dcba", b"zz\xff e", b"", b"fedc\xc3\xa9", b"de"]
    offsets = np.cumsum([0, *map(len, probes)])
    got = language.code_lengths(np.frombuffer(b"".join(probes), np.uint8), offsets, language.fit(texts))
    want = [[brute_bits(p, texts[lang]) for lang in ("x", "y")] for p in probes]
    assert np.allclose(got, want, atol=1e-3)


def test_language_of_held_out_texts(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(sf001, "documents.parquet"))
             .select("doc_id", "lang").collect()}
    rows = [r for r in language.document_languages(spark, sf001).collect() if r.held_out and truth[r.doc_id]]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) >= 0.98


def test_language_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 %!", "fr"), (4, "the cat " * 9, "en"), (5, "le chat " * 9, "fr"),
            (6, "THE CAT", None), (7, "le chat " * 40_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = docs.select("doc_id", language.predicted_language(docs.text, language.learn(docs)).alias("p")).collect()
    assert [r.p.lang for r in got] == ["und", "und", "und", "en", "fr", "en", "fr"]
    nothing = language.learn(docs.limit(0))
    assert {r[0].lang for r in docs.select(language.predicted_language(docs.text, nothing)).collect()} == {"und"}

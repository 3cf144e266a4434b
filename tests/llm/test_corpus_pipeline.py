"""The texts, numbers and addresses built here are made up for the tests."""
import os

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def stages():
    return dict(corpus_pipeline.STAGES)


def rows(df):
    return sorted((r.doc_id or 0, r.text or "") for r in df.collect())


def test_whole_pipeline_on_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, before, odd).persist()
        assert 0 < after.count() <= before.count(), name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert after.schema.names == docs.schema.names
            assert after.dtypes == docs.dtypes
        before = after
    assert before.where("n_ids > 0").count() > 0
    assert corpus_pipeline.run(spark, odd).count() == before.count()


def test_good_texts_stay_and_bad_ones_go(spark, sf001, stages):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    kept = {r.doc_id for r in stages["quality classifier"](spark, docs, sf001).select("doc_id").collect()}
    good = [i for i, q in labels.items() if q == 1]
    bad = [i for i, q in labels.items() if q == 0]
    assert sum(i in kept for i in good) >= 0.98 * len(good)
    assert sum(i in kept for i in bad) <= 0.1 * len(bad)


def test_each_decision_takes_effect(spark, sf001, stages):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    text = "A text of some words, all of them its own, that stays as it is."
    docs = spark.createDataFrame(
        [(1, text, "en", "a", 9), (1, text, "en", "a", 9), (2, text, None, "b", 9), (None, text, None, None, None),
         (3, None, None, None, None), (4, "", "en", "a", 0), (5, f"Before. {item} After.", "en", "a", 1),
         (6, "Write to me@a.example or call +1 (017) 555-7713.", "en", "a", 1)], COLUMNS)
    kept = rows(stages["SimHash near-dedup"](spark, docs, sf001))
    assert [i for i, _ in kept] == [0, 1, 3, 5, 6]
    kept = rows(stages["benchmark decontamination"](spark, docs, sf001))
    assert [i for i, _ in kept] == [0, 1, 1, 2, 3, 4, 6]
    masked = {r.doc_id: r for r in stages["personal data"](spark, docs, sf001).collect()}
    assert masked[6].text == "Write to [EMAIL] or call [PHONE]."
    assert masked[6].n_chars == len(masked[6].text)
    assert masked[3].text is None
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf001).count() == 0


def test_long_texts_and_clashing_columns(spark, sf001):
    words = [f"{a}{b}" for a in ("river", "stone", "light", "garden", "window") for b in ("", "s", "side", "ward")]
    long = " ".join(words[k * k % 20] + (", and then" if k % 9 == 0 else "") for k in range(60_000))
    extra = ["component_id", "first", "fingerprint", "found", "ids", "score", "key", "print"]
    docs = spark.createDataFrame([(1, long, "en", "a", 9), (2, None, None, None, None), (3, "Call +1 (017) 555-7713.", "en", "a", 1)], COLUMNS)
    docs = docs.selectExpr("*", *[f"concat('{name}', doc_id) {name}" for name in extra])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = {r.doc_id: r for r in stage(spark, docs, sf001).collect()}
        assert name == "quality classifier" or set(got) == {1, 2, 3}
        assert all(r[column] == f"{column}{i}" for i, r in got.items() for column in extra)
        assert 1 not in got or got[1].text == long
    tokens = {r.doc_id: r.n_ids for r in corpus_pipeline.STAGES[-1][1](spark, docs, sf001).collect()}
    assert tokens[1] > 60_000 and tokens[2] in (0, None) and tokens[3] > 5

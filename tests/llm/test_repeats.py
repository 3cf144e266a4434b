import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from courtside.llm import repeats


def brute(texts):
    """Rows straight from the definition: every window of every text is counted."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + 400] for d in data for k in range(len(d) - 399))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 2, int)
        for k in range(len(d) - 399):
            if seen[d[k:k + 400]] > 1:
                gone[k + 1:k + 401] = 1
        kept = bytes(b for b, g in zip(d, gone[1:], strict=False) if not g)
        out.append((len(d), int(gone.sum()), int((np.diff(gone) == 1).sum()), hashlib.sha256(kept).hexdigest(),
                    kept.decode(errors="ignore")))
    return out


def texts():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 9))) for _ in range(500)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared, other, whole = prose(170), prose(90), prose(300)
    out = [None, "", "x" * 399, "y" * 400, "y" * 400, "z" * 401, "ab" * 700, whole, whole, whole + "!", "?" + whole]
    for n in range(25):  # passages of all lengths around the limit, cut at both ends
        start = rng.randrange(300)
        out.append(prose(rng.randrange(40)) + shared[start:start + 380 + n * 3] + prose(rng.randrange(40)))
        out.append(prose(20) + rng.choice("uvw") + shared + rng.choice("uvw") + other[:rng.randrange(390, 430)])
    near = whole.split(" ")
    for _ in range(8):
        near[rng.randrange(len(near))] = "edit"
        out.append(" ".join(near))
    return out + [shared * 3, whole[:400], whole[7:407], "\x00" * 500, "\x00" * 450 + "end"]


@pytest.mark.parametrize("segment", [4 << 20, 700])
def test_matches_brute_force(spark, monkeypatch, segment):
    monkeypatch.setattr(repeats, "_SEGMENT", segment)
    rows = texts()
    docs = spark.createDataFrame([(k, t, b"clash") for k, t in enumerate(rows)], "doc_id long, text string, key binary")
    got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs).collect()}
    want = brute(rows)
    assert [k for k in range(len(rows)) if got[k] != want[k]] == []


def test_anchors_do_not_depend_on_what_surrounds_a_window():
    rng = np.random.default_rng(3)
    text = rng.integers(97, 102, 3000).astype(np.uint8)
    joined = np.concatenate([rng.integers(97, 102, 555).astype(np.uint8), text, text[:100]])
    alone = repeats.anchors(text, np.array([0, 3000]))
    within = repeats.anchors(joined, np.array([0, 555, 3555, 3655]))
    keep = within[1] >= 555
    assert all(np.array_equal(a, b[keep] - 555) for a, b in zip(alone, within, strict=True))
    assert sum(alone[2] - alone[1] + 1) == 3000 - 399


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert repeats.remove_repeats(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "w" + "ab c" * 200), (1, "w" + "ab c" * 200), (None, "short")]
    got = repeats.remove_repeats(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans) for r in got) == [(5, 0, 0), (801, 801, 1), (801, 801, 1)]


def test_long_texts_are_not_shuffled_to_be_returned(spark):
    rows = [(k, "".join(random.Random(k % 40).choices("abcdef ", k=900))) for k in range(50)]
    result = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    plan = result._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert moved and not [columns for columns in moved if "text#" in columns]

import random
import time

import numpy as np
from courtside.llm import decontaminate


def distance_within(passage, region):
    """Fewest edits from ``passage`` to any part of ``region``, cell by cell."""
    row = [0] * (len(region) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(region, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def edited(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        k = rng.randrange(len(text))
        text[k:k + rng.choice([0, 1, 1])] = rng.choice(["", "q", "zj"])[:1]
    return "".join(text)


def test_alignment_matches_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        passage = "".join(rng.choices("abcd", k=rng.randrange(8, 30)))
        region = "".join(rng.choices("abcd", k=9)) + edited(rng, passage, rng.randrange(5)) + "dcba"
        want = distance_within(passage, region)
        got = decontaminate.align(passage.encode(), region.encode(), 99)
        assert got[0] == want
        assert distance_within(passage, region[got[1]:got[2]]) == want


def test_no_region_within_the_budget_is_missed(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("etaoinsh", k=rng.randrange(2, 8))) for _ in range(60)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    items = [(k, prose(rng.randrange(5, 60))) for k in range(12)] + [(90, None), (91, "short"), (92, "")]
    texts = [None, "", "É", prose(30)]
    for k in range(60):
        _, item = items[k % 12]
        texts.append(prose(rng.randrange(0, 40)) + "\n" + edited(rng, item.upper() if k % 5 == 0 else item, k % 9)
                     + " " + prose(rng.randrange(0, 40)))
    texts += [texts[5]] * 2 + [" ".join(texts[4:30]) * 20]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.leaked_items(docs, bench).collect()
    got = {(r.doc_id, r.item_id) for r in rows}
    index = decontaminate.index_passages([i for i in items if i[1]])
    want = set()
    for k, text in enumerate(texts[:-1]):
        text = decontaminate.normalised((text or "").encode())
        for item, passage, budget in zip(index.items, index.texts, index.edits, strict=True):
            if distance_within(passage, text) <= budget:
                want.add((k, int(item)))
    assert {g for g in got if g[0] < len(texts) - 1} == want
    assert {i for d, i in got if d == len(texts) - 1} == set(range(12))
    kept = {r.doc_id for r in decontaminate.without_leaks(docs, bench).collect()}
    assert kept == set(range(len(texts))) - {d for d, _ in got}
    span = next(r for r in rows if r.edits == 0 and r.doc_id % 5)
    assert decontaminate.normalised(texts[span.doc_id][span.start:span.end].encode()) in \
        decontaminate.normalised(dict(items)[span.item_id].encode())


def test_case_is_ignored_in_every_language():
    chars = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    fold = lambda text: decontaminate.normalised(text.encode())
    assert [c for c in chars if fold(c) != fold(c.upper())] == []
    assert fold("".join(chars)) == b"".join(map(fold, chars))
    assert fold("İı") == b"ii"


def test_capitals_with_accents_cost_no_edits(spark):
    item = "Où était le château dont les fenêtres étaient fermées? Größere Straßen führen über die Brücke, señor Núñez."
    texts = ["«É» " + item.upper() + " ß", "İ ﬁ " + item + " É"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = {r.doc_id: (texts[r.doc_id][r.start:r.end], r.edits) for r in decontaminate.leaked_items(docs, bench).collect()}
    assert got == {0: (item.upper()[:-1], 0), 1: (item[:-1], 0)}


def test_excerpts_at_all_offsets_are_found():
    rng = random.Random(6)
    shortest = decontaminate.WINDOW + decontaminate.STRIDE - 1
    for length in (shortest, 128, 129, 256, 300):
        item = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))
        index = decontaminate.index_passages([(5, "another item of the benchmark"), (6, item)])
        texts = [f"0123456789{item[a:a + shortest]}9876543210".encode() for a in range(length - shortest + 1)]
        found = decontaminate.find_leaks(texts, index)
        assert sorted(found) == list(range(len(texts)))
        for k, text in enumerate(texts):
            (leak,) = decontaminate._by_item(text, found[k], index)
            assert leak["item_id"] == 6
            assert leak["end"] - leak["start"] + leak["edits"] >= decontaminate.WINDOW


def test_edits_of_overlapping_passages_count_once():
    rng = random.Random(7)
    item = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=256))
    index = decontaminate.index_passages([(6, item)])
    for text, edits in ((item[:100] + "0" + item[101:], 1), (item[32:70] + "0" + item[71:224], 1)):
        found = decontaminate.find_leaks([text.encode()], index)
        assert [leak["edits"] for leak in decontaminate._by_item(text.encode(), found[0], index)] == [edits]


def test_a_stem_of_many_items_is_no_leak(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(n))
    stem = "Which of the following statements is the best answer to the question"
    items = [(k, f"{stem}: {prose(rng.randrange(4, 30))}") for k in range(1000)]
    items += [(1000, stem), (1001, stem + " 42"), (1002, stem + " " + stem)]
    clean = [f"{prose(30)} {stem} {prose(30)}" for _ in range(50)]
    copies = [f"{prose(20)} {items[k][1]} {prose(20)}" for k in range(0, 1000, 50)]
    docs = spark.createDataFrame(list(enumerate(clean + copies)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    started = time.monotonic()
    got = {(r.doc_id, r.item_id) for r in decontaminate.leaked_items(docs, bench).collect()}
    assert time.monotonic() - started < 30
    assert {g for g in got if g[1] != 1000} == {(50 + n, 50 * n) for n in range(20)}
    assert {d for d, i in got if i == 1000} == set(range(70))  # the stem alone is an item too, and is there as a whole


def test_copies_of_an_item_are_all_leaked():
    item = "How many metres does the second train travel before both of them meet at the old bridge near the river?"
    index = decontaminate.index_passages([(k, item) for k in range(5)])
    text = item.replace("second", "sceond").encode()
    found = decontaminate.find_leaks([text], index)
    assert [(leak["item_id"], leak["edits"]) for leak in decontaminate._by_item(text, found[0], index)] == [
        (k, 2) for k in range(5)]


def test_blocks_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "alpha beta gamma delta"), (2, "one two three four five")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "beta gamma delta"), (8, "two three four")], "item_id long, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 5)
    assert len(list(decontaminate.benchmark_blocks(bench))) == 2
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaked_items(docs, bench).collect()} == {(1, 7), (2, 8)}
    assert decontaminate.leaked_items(docs, bench.limit(0)).count() == 0
    assert decontaminate.without_leaks(docs, bench.limit(0)).count() == 2
    assert decontaminate.leaked_items(docs.limit(0), bench).count() == 0
    assert np.array_equal(decontaminate.index_passages([(1, "ab")]).items, [])

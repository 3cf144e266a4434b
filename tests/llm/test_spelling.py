import random
import re
from collections import Counter

import pytest
from courtside.llm import spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def near(a, b):
    """Whether one insertion, deletion or replacement turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute(texts):
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    links = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, others in links.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    out = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(links[w]), words.get(form[w])))
    return sorted(out)


def texts():
    rng = random.Random(3)
    made = []
    for _ in range(40):
        word = "".join(rng.choices("abcdeéÉxñÿ", k=rng.randrange(4, 12)))
        count = 400
        while count > 2 and len(word) > 1:  # ever rarer variants of variants
            made += [word.upper() if rng.random() < 0.1 else word] * count
            k = rng.randrange(len(word))
            word = rng.choice([word[:k] + word[k + 1:], word[:k] + rng.choice("abcé") + word[k:],
                               word[:k] + rng.choice("abcé") + word[k + 1:]])
            count //= rng.choice([2, 2, 3, 5])
    made += ["aaaaa", "aaaaaa", "aaaaaaa", "baaaa", "abaaa"] * 3 + ["x" * 5000] * 9 + ["x" * 2500 + "y" + "x" * 2499] * 3
    rng.shuffle(made)
    return [rng.choice([" ", "-", "1", "\n", "ā"]).join(made[k:k + 50]) for k in range(0, len(made), 50)] + [None, "", "12 !"]


@pytest.mark.parametrize("part, held", [(1 << 20, 1 << 18), (40, 20)])
def test_matches_brute_force(spark, monkeypatch, part, held):
    monkeypatch.setattr(spelling, "_PART", part)
    monkeypatch.setattr(spelling, "_HELD", held)
    rows = texts()
    docs = spark.createDataFrame([(t, 1, "n") for t in rows], "text string, n int, word string")
    got = sorted(tuple(r) for r in spelling.spelling_variants(docs).collect())
    assert got == brute(rows)
    assert max(r[4] for r in got) > 2 and sum(r[1] is not None and r[1] != r[2] for r in got) > 20


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("rare words only",)], "text string")).count() == 0

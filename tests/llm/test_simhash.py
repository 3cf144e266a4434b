import random

import xxhash
from courtside.llm import simhash


def brute_print(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for gap in "\t\n\x0b\x0c\r":
        words = words.replace(gap, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    root = {i: i for i in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in prints}


def test_documents_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"Word{k}" for k in range(400)] + ["É x", "naïve", "a\tb", "\r\n"]
    base = [rng.choice(vocabulary) for _ in range(900)]
    texts = [None, "", " \n", "one", "one two", "ONE two", "x" * 200_000]
    texts += [" ".join(base[:k] + ["edit"] + base[k + 1:]) for k in range(0, 900, 9)]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 60))) for _ in range(60)] + texts[:12]
    docs = spark.createDataFrame([(i + 5, t, i) for i, t in enumerate(texts)], "doc_id long, text string, print int")
    got = simhash.near_duplicates(docs).collect()
    prints = {i + 5: brute_print(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == brute_groups(prints)


def test_crowded_keys_keep_every_link(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    prints = {centre}
    while len(prints) < 400:  # a cloud that shares keys far beyond the pairwise limit
        prints.add(rng.choice(sorted(prints)[:50]) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    prints |= {rng.getrandbits(64) for _ in range(100)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 2 for a, b in links)
    want = brute_groups({p: p & (1 << 64) - 1 for p in signed})
    root = {p: p for p in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    assert {p: find(p) for p in signed} == want


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, "only here it stands")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 7), (7, 7), (7, 7)]

import hashlib
import random
from collections import defaultdict

import pytest
from courtside.llm import lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows):
    """Straight from the rule: the smallest doc_id that holds a key keeps its lines, others lose them."""
    order = lambda i: (i is None, i or 0)
    holders = defaultdict(set)
    split = [(i, (t or "").split("\n")) for i, t in rows]
    key = lambda line: line.translate(LOWER).strip(SPACE)
    for i, parts in split:
        for line in parts:
            if len(key(line)) >= 10:
                holders[key(line)].add(i)
    out = []
    for i, parts in split:
        kept = [x for x in parts if len(key(x)) < 10 or min(holders[key(x)], key=order) == i]
        out.append((i, "\n".join(kept), len(parts), len(parts) - len(kept)))
    return sorted(out, key=lambda r: (order(r[0]), r[1:]))


def documents():
    rng = random.Random(5)
    pool = [" ".join(rng.choices(["Ab", "cÉ", "é", "long words", "x"], k=rng.randrange(1, 6))) for _ in range(60)]
    dress = lambda line: rng.choice(["", " ", "\t\x0b"]) + rng.choice([line, line.upper(), line.lower()]) + rng.choice(["", "\r", "  "])
    rows = [(rng.randrange(1000), "\n".join(dress(rng.choice(pool)) for _ in range(rng.randrange(1, 25)))) for _ in range(120)]
    hot = "a line that a third of all documents hold"
    rows += [(2000 + k, f"{hot}\nown line number {k}\n{hot}\n\n") for k in range(60)]
    rows += [(5, None), (6, ""), (7, "\n\n"), (None, hot), (None, "only without an id\nonly without an id"), (-3, " 123456789 "),
             (3001, " 123456789 "), (3002, "123456789"), (3003, "123456789"), rows[0], rows[1],
             (4000, "\n".join(f"many lines {k % 3000}" for k in range(9000))), (4001, "\n".join(f"many lines {k}" for k in range(0, 9000, 2)))]
    return rows


@pytest.mark.parametrize("batches", [1, 3, 18])
def test_matches_brute_force(spark, batches):
    rows = documents()
    docs = spark.createDataFrame([(i, t, 1, "b") for i, t in rows], "doc_id long, text string, at int, batch string")
    got = [tuple(r) for r in lines.drop_repeated_lines(docs, batches=batches).collect()]
    assert sorted(got, key=lambda r: (r[0] is None, r[0] or 0, r[1:])) == brute(rows)


def test_digests_and_empty_table(spark, sf0001):
    got = {r.doc_id: r for r in lines.document_lines(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    want = brute([(r.doc_id, r.text) for r in docs])
    assert {i: (n, k, hashlib.sha256(t.encode()).hexdigest()) for i, t, n, k in want} == {
        i: (r.n_lines, r.n_dropped, r.kept_sha256) for i, r in got.items()}
    assert lines.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_index_merges_runs_and_leaves_no_tables(spark):
    index = lines.LineIndex(spark, buckets=4, fanout=2)
    for k in range(5):
        docs = spark.createDataFrame([(10 * k + d, f"shared by all documents\nbatch line {k}") for d in range(3)],
                                     "doc_id long, text string")
        index.add(lines.hashed_lines(docs))
    assert [len(level) for level in index.levels] == [1, 0, 1]
    assert sorted(r.owner for r in index.owners().collect()) == [0, 0, 10, 20, 30, 40]
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]

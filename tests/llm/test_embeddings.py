import math

import numpy as np
import pytest
from courtside.llm import embeddings


def brute(rows):
    """Links and components straight from the definition."""
    usable = {}
    for k, (_, v) in enumerate(rows):
        if v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            v = np.array(v, np.float64)
            usable[k] = v / np.linalg.norm(v)
    root = list(range(len(rows)))
    links = [0] * len(rows)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in usable:
        for b in usable:
            if a < b and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] >= 0.9:
                links[a] += 1
                links[b] += 1
                root[find(b)] = find(a)
    least = {}
    for k, (i, _) in enumerate(rows):
        least[find(k)] = min(least.get(find(k), i), i)
    return sorted((i, links[k], least[find(k)]) for k, (i, _) in enumerate(rows))


@pytest.mark.parametrize("cell_rows, block, tile", [(8192, 4096, 1024), (40, 16, 8), (15, 7, 3)])
def test_matches_brute_force(spark, monkeypatch, cell_rows, block, tile):
    monkeypatch.setattr(embeddings, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block)
    monkeypatch.setattr(embeddings, "TILE", tile)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(25, 8))
    vectors = [c + rng.normal(size=8) * s for c in centres for s in rng.uniform(0, 0.6, 9)]
    vectors += [rng.normal(size=8) for _ in range(60)] + [vectors[3]] * 40 + [vectors[3] * 1e30]
    rows = [(int(i), [float(np.float32(x)) for x in v]) for i, v in zip(rng.permutation(len(vectors)) + 100, vectors, strict=True)]
    rows += [(1, None), (2, []), (3, [0.0] * 8), (4, [float("nan")] + [1.0] * 7), (5, [None] + [1.0] * 7),
             (6, [float("inf")] * 8), (7, [1.0, 0.0]), (8, [2.0, 0.1]), (9, [1.0] * 3)]
    table = spark.createDataFrame([(i, v, i, i) for i, v in rows], "vec_id long, embedding array<float>, id long, cell long")
    got = embeddings.near_duplicates(table).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == brute(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_empty_table_and_missing_ids(spark):
    schema = "vec_id long, embedding array<double>"
    assert embeddings.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    got = embeddings.near_duplicates(spark.createDataFrame([(None, [1.0, 0.0]), (4, [1.0, 0.0]), (None, [0.0, 1.0])], schema))
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in got.collect() if r.component_id) == [(0, 1, 4), (4, 1, 4)]


def test_different_vectors_with_one_id_stay_apart(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.1]), (3, [0.1, 1.0]), (4, [0.1, 1.1])]
    got = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 1, 1), (1, 2, 1), (2, 1, 1), (3, 2, 1), (4, 2, 1)]

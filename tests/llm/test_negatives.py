import math

import numpy as np
import pytest
from courtside.llm import negatives


def brute(rows, positives=5, count=10, every=100):
    """Straight from the rule, with Python's whole numbers."""
    usable = [(k, i, c, [math.floor(256 * x) for x in v]) for k, (i, v, c) in enumerate(rows)
              if None not in (i, c) and v and all(x is not None and math.isfinite(x) for x in v)]
    usable = [r for r in usable if sum(x * x for x in r[3]) < 2 ** 58]
    score = lambda a, b: sum(x * y for x, y in zip(a[3], b[3], strict=True))
    out = []
    for a in usable:
        if a[1] % every:
            continue
        others = sorted((-score(a, b), b[1], b[2]) for b in usable if b[0] != a[0] and len(b[3]) == len(a[3]))
        for p, pid, _ in [o for o in others if o[2] == a[2]][:positives]:
            band = [(n, i) for n, i, c in others if c != a[2] and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(a[1], pid, r, i, -p, -n) for r, (n, i) in enumerate(band[:count], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, tile", [(1 << 19, 4096), (700, 32)])
def test_matches_brute_force(spark, monkeypatch, block, tile):
    monkeypatch.setattr(negatives, "BLOCK_VALUES", block)
    monkeypatch.setattr(negatives, "_ROWS", tile)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 20))
    rows = [(int(k), [float(x) for x in centres[k % 6] * rng.uniform(0, 1) + rng.normal(size=20) * 0.4], int(rng.integers(4)))
            for k in range(500)]
    rows += [(1000 + k, rows[200][1], 1) for k in range(60)] + [rows[200], rows[7]]  # one vector many times, repeated rows
    rows += [(600, [0.0] * 20, 1), (601, None, 1), (700, [1.0, 2.0], 1), (701, [1.0, 1.5], 1), (702, [0.5, 1.0], 2),
             (800, [None] + [1.0] * 19, 1), (801, [float("nan")] * 20, 2), (802, [float("inf")] * 20, 2), (803, [1.0] * 20, None),
             (None, [1.0] * 20, 2), (900, [], 1), (804, [1e30] * 20, 2), (805, [2e5] * 20, 2), (1100, [3e5] * 20, 1),
             (1101, [2.5e5] * 20, 1)]
    table = spark.createDataFrame([(i, v, c, i) for i, v, c in rows], "vec_id long, embedding array<double>, label int, place long")
    got = sorted(tuple(r) for r in negatives.hard_negatives(table).collect())
    assert got == brute(rows)
    assert len({r[0] for r in got}) >= 5


def test_summaries_bound_every_score():
    rng = np.random.default_rng(9)
    for width in (1, 3, 16, 50):
        made = [rng.integers(-300, 300, (40, width)) + rng.integers(-200, 200, (40, 1)) for _ in range(2)]
        blocks = []
        for x in made:
            means, deviations = (list(m) for m in negatives.summaries(x, negatives.SEGMENTS))
            table = negatives.pa.table({"place": range(40), "vec_id": range(40), "label": range(40), "values": list(x),
                                        "means": means, "deviations": deviations})
            blocks.append(negatives.Block.of(table, width))
        exact = negatives.scores(*blocks)
        assert (exact == made[0] @ made[1].T).all()
        for (mean_a, spread_a), (mean_b, spread_b) in zip(blocks[0].levels, blocks[1].levels, strict=True):
            assert (np.abs(exact - mean_a @ mean_b.T) <= spread_a @ spread_b.T + 1e-6).all()
        best = exact.max(axis=1)
        assert set(exact.argmax(axis=1)) <= set(negatives.open_rows(*blocks, best, best))


def test_empty_table_and_own_anchors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert negatives.hard_negatives(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (3, [0.5, 0.0], 2), (4, [0.95, 0.0], 2)]
    got = negatives.hard_negatives(spark.createDataFrame(rows, schema), anchors=negatives.F.col("vec_id") == 1)
    assert [tuple(r) for r in got.collect()] == [(1, 2, 1, 3, 65536, 32768)]

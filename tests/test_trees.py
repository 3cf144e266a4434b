"""Weakest-link pruning against brute force over every subtree of a small tree."""

import itertools

import numpy as np

from courtside.operators import trees as TR


def small_tree():
    # node: (left, right, impurity (mean squared error), rows); root 0
    spec = {0: (1, 2, 40.0, 20), 1: (3, 4, 10.0, 12), 2: (5, 6, 30.0, 8), 3: (-1, -1, 2.0, 6),
            4: (-1, -1, 5.0, 6), 5: (7, 8, 6.0, 5), 6: (-1, -1, 1.0, 3), 7: (-1, -1, 0.5, 2), 8: (-1, -1, 1.5, 3)}
    n = len(spec)

    def arr(k, dt):
        return np.array([spec[i][k] for i in range(n)], dtype=dt)

    return TR.TreeTable(arr(0, int), arr(1, int), np.zeros(n, int), np.zeros(n), np.zeros(n), arr(2, float),
                        arr(3, float))


def all_prunings(t):
    internal = [i for i in range(t.size) if t.left[i] >= 0]
    for k in range(len(internal) + 1):
        for combo in itertools.combinations(internal, k):
            yield frozenset(combo)


def cost(t, collapsed, alpha):
    leaves = TR.leaves_of(t, collapsed)
    return sum(t.impurity[i] * t.count[i] / t.n for i in leaves) + alpha * len(leaves)


def test_pruning_path_gives_optimal_subtrees():
    t = small_tree()
    path = TR.pruning_path(t)
    alphas = [a for a, _ in path]
    assert alphas == sorted(alphas) and alphas[0] == 0.0
    for alpha in np.linspace(0, 20, 81):
        best = min(cost(t, c, alpha) for c in all_prunings(t))
        chosen = TR.collapsed_at(path, alpha)
        assert abs(cost(t, chosen, alpha) - best) < 1e-9, alpha


def test_step_values_track_the_cut():
    t = small_tree()
    vals = np.arange(t.size, dtype=float) + 1.0
    st = TR.pruning_steps(t, vals)
    for k in range(len(st.alphas)):
        leaves = TR.leaves_of(t, st.collapsed_upto(k))
        assert st.values[k] == sum(vals[i] for i in leaves)
        assert st.leaves[k] == len(leaves)

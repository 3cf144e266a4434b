"""Single regression trees as node arrays, with cost-complexity pruning.

These helpers work on one tree inside one task; ``courtside.operators.growth``
grows trees and combines what is too large for a task.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np


@dataclass
class TreeTable:
    """Node arrays of one fitted tree, indexed by node id (root 0)."""

    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    prediction: np.ndarray
    impurity: np.ndarray
    count: np.ndarray

    @property
    def size(self) -> int:
        return len(self.left)

    @property
    def n(self) -> float:
        return float(self.count[0])

    def depths(self) -> np.ndarray:
        d = np.zeros(self.size, dtype=int)
        for i in self.preorder():
            if self.left[i] >= 0:
                d[self.left[i]] = d[i] + 1
                d[self.right[i]] = d[i] + 1
        return d

    def preorder(self) -> list[int]:
        out, stack = [], [0]
        while stack:
            i = stack.pop()
            out.append(i)
            if self.left[i] >= 0:
                stack += [self.right[i], self.left[i]]
        return out

    def leaves(self) -> list[int]:
        return [i for i in self.preorder() if self.left[i] < 0]


# ------------------------------------------------------------------ pruning

@dataclass
class PruningSteps:
    """The weakest-link sequence of one tree.

    ``alphas[k]`` is the strength at which step k's nodes collapse (step 0 is
    the full tree at 0); ``collapsed[k]`` the nodes collapsed at step k;
    ``leaves[k]`` the leaf count after it; ``values[k]`` the sum over the
    current leaves of the per-node values given to ``pruning_steps``, and
    ``risks[k]`` that of their risks.
    """

    alphas: np.ndarray
    collapsed: list[list[int]]
    leaves: np.ndarray
    values: np.ndarray
    risks: np.ndarray

    def step_at(self, alpha: float) -> int:
        """Index of the pruned tree for ``alpha``: the last step with alpha_k <= alpha."""
        return int(np.searchsorted(self.alphas, alpha + 1e-12 * max(1.0, abs(alpha)), side="right") - 1)

    def collapsed_upto(self, k: int) -> frozenset:
        out: set[int] = set()
        for c in self.collapsed[:k + 1]:
            out.update(c)
        return frozenset(out)


def pruning_steps(t: TreeTable, node_values: np.ndarray | None = None) -> PruningSteps:
    """Weakest-link pruning (Breiman et al., 1984) with incremental subtree sums.

    Risk of a node is (rows / n) times its impurity (the node's mean squared
    error), so alpha is in units of mean squared error per leaf.  Each step
    collapses every node whose (risk - subtree risk) / (subtree leaves - 1) is
    minimal; only the collapsed nodes' ancestors are updated, so a
    step costs the tree depth per collapsed node.
    """
    pre, parent = t.preorder(), [-1] * t.size
    pos = np.argsort(pre).tolist()
    # plain lists are faster than arrays for single values
    left, right, risk = t.left.tolist(), t.right.tolist(), (t.impurity * t.count / t.n).tolist()
    val = [0.0] * t.size if node_values is None else np.asarray(node_values, dtype=float).tolist()
    sub_risk, sub_leaves, sub_val = risk.copy(), [1] * t.size, val.copy()
    for i in reversed(pre):
        if left[i] >= 0:
            a, b = left[i], right[i]
            parent[a] = parent[b] = i
            sub_risk[i], sub_leaves[i] = sub_risk[a] + sub_risk[b], sub_leaves[a] + sub_leaves[b]
            sub_val[i] = sub_val[a] + sub_val[b]
    live = [child >= 0 for child in left]
    alphas, collapsed, leaves, values = [0.0], [[]], [int(sub_leaves[0])], [float(sub_val[0])]
    risks = [float(sub_risk[0])]
    cost = lambda node: (risk[node] - sub_risk[node]) / (sub_leaves[node] - 1)
    queue = [(cost(node), node) for node in pre if live[node]]
    heapq.heapify(queue)
    while queue:
        # pruning below a node only makes it dearer, so its cost is looked up again when its turn comes
        before, first = heapq.heappop(queue)
        if not live[first]:
            continue
        a = cost(first)
        if a > before:
            heapq.heappush(queue, (a, first))
            continue
        limit, chosen = a + 1e-12 * max(1.0, abs(a)), [first]
        while queue and queue[0][0] <= limit:
            node = heapq.heappop(queue)[1]
            if live[node]:
                if cost(node) <= limit:
                    chosen.append(node)
                else:
                    heapq.heappush(queue, (cost(node), node))
        done = []
        for node in sorted(chosen, key=pos.__getitem__):
            if not live[node]:
                continue
            dr, dl, dv = risk[node] - sub_risk[node], 1 - sub_leaves[node], val[node] - sub_val[node]
            inside = [node]
            while inside:
                at = inside.pop()
                if live[at]:  # below a collapsed node all others are collapsed too
                    live[at] = False
                    inside += left[at], right[at]
            sub_risk[node], sub_leaves[node], sub_val[node] = risk[node], 1, val[node]
            up = parent[node]
            while up >= 0:
                sub_risk[up] += dr
                sub_leaves[up] += dl
                sub_val[up] += dv
                up = parent[up]
            done.append(node)
        alphas.append(max(a, 0.0))
        collapsed.append(done)
        leaves.append(sub_leaves[0])
        values.append(sub_val[0])
        risks.append(sub_risk[0])
    return PruningSteps(np.array(alphas), collapsed, np.array(leaves), np.array(values), np.array(risks))


def pruning_path(t: TreeTable) -> list[tuple[float, frozenset]]:
    """(alpha, collapsed nodes) for every step, from the full tree (alpha 0) to the root alone."""
    st = pruning_steps(t)
    out, acc = [], set()
    for a, c in zip(st.alphas, st.collapsed):
        acc.update(c)
        out.append((float(a), frozenset(acc)))
    return out


def collapsed_at(path, alpha: float) -> frozenset:
    """Collapsed nodes of the pruned tree for ``alpha``: the last step with alpha_k <= alpha."""
    best = path[0][1]
    for a, c in path:
        if a <= alpha + 1e-12 * max(1.0, abs(alpha)):
            best = c
    return best


def leaves_of(t: TreeTable, collapsed) -> list[int]:
    out, stack = [], [0]
    while stack:
        i = stack.pop()
        if t.left[i] < 0 or i in collapsed:
            out.append(i)
        else:
            stack += [t.left[i], t.right[i]]
    return out


# ------------------------------------------------------------------ routing

def _descend(x: np.ndarray, node: np.ndarray, t: TreeTable) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose node splits, and the child that each of them goes to."""
    rows = np.flatnonzero(t.left[node] >= 0)
    at = node[rows]
    return rows, np.where(x[rows, t.feature[at]] <= t.threshold[at], t.left[at], t.right[at])


def passing_errors(t: TreeTable, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Of the rows that pass each node: their number, and the sums of their labels' deviation from the node's
    prediction and of its square."""
    sums, node = np.zeros((3, t.size)), np.zeros(len(y), dtype=int)
    while len(node):
        off = y - t.prediction[node]
        sums += [np.bincount(node, w, t.size) for w in (np.ones(len(node)), off, off * off)]
        rows, node = _descend(x, node, t)
        x, y = x[rows], y[rows]
    return sums


def descend_to_leaves(t: TreeTable, x: np.ndarray) -> np.ndarray:
    """Leaf of each row."""
    x = np.ascontiguousarray(x)
    cells, node = x.ravel(), np.zeros(len(x), dtype=int)
    rows = np.arange(len(x)) if t.left[0] >= 0 else node[:0]
    while len(rows):
        at = node[rows]
        goes_left = cells[rows * x.shape[1] + t.feature[at]] <= t.threshold[at]
        node[rows] = at = np.where(goes_left, t.left[at], t.right[at])
        rows = rows[t.left[at] >= 0]
    return node

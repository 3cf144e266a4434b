"""Linear models fitted from one distributed moment aggregate.

A pass over the data computes, per group if asked, the count, the means and
the centred cross-products of the predictors and the response
(``covar_pop``, which Spark merges stably across partitions).  Only that
(p + 1) x (p + 1) summary per group reaches the driver; least squares, ridge,
lasso, cross-validation over folds and forward selection are then solved
from it, and scoring goes back out as plain column expressions.

Centred moments of two disjoint row sets merge exactly, so the training
moments of a fold are the merge of the other folds' moments and a whole
penalty grid is scored from the one scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions import stats as ST


# ------------------------------------------------------------------ moments

@dataclass
class Moments:
    """Count, means and centred cross-products of [x_1..x_p, y]."""

    names: list[str]
    n: float
    mean: np.ndarray
    cross: np.ndarray

    @property
    def p(self) -> int:
        return len(self.names)

    @property
    def S(self) -> np.ndarray:
        return self.cross[:-1, :-1]

    @property
    def sxy(self) -> np.ndarray:
        return self.cross[:-1, -1]

    @property
    def syy(self) -> float:
        return float(self.cross[-1, -1])

    @property
    def xbar(self) -> np.ndarray:
        return self.mean[:-1]

    @property
    def ybar(self) -> float:
        return float(self.mean[-1])

    def merge(self, other: "Moments") -> "Moments":
        if other.n == 0:
            return self
        if self.n == 0:
            return other
        n = self.n + other.n
        d = other.mean - self.mean
        mean = self.mean + d * (other.n / n)
        cross = self.cross + other.cross + np.outer(d, d) * (self.n * other.n / n)
        return Moments(self.names, n, mean, cross)

    def subset(self, idx: list[int]) -> "Moments":
        """Moments of the chosen predictors (and the response)."""
        full = list(idx) + [self.p]
        return Moments([self.names[i] for i in idx], self.n, self.mean[full],
                       self.cross[np.ix_(full, full)])

    def sse(self, const: float, beta: np.ndarray) -> float:
        """Sum over these rows of (y - const - x.beta)^2."""
        w = np.append(-np.asarray(beta, dtype=float), 1.0)
        centred = float(w @ self.cross @ w)
        offset = float(w @ self.mean) - const
        return max(centred, 0.0) + self.n * offset * offset


def merge_all(parts) -> Moments:
    parts = list(parts)
    out = parts[0]
    for m in parts[1:]:
        out = out.merge(m)
    return out


def moment_aggregates(x: dict[str, Column], y: Column) -> list[Column]:
    """Aggregate expressions of the moment summary: count, means, covar_pop pairs."""
    cols = list(x.values()) + [y]
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"_c{i}_{j}"))
    return aggs


def _row_to_moments(row, names: list[str]) -> Moments:
    k = len(names) + 1
    n = float(row["_n"])
    mean = np.array([row[f"_m{i}"] if row[f"_m{i}"] is not None else 0.0 for i in range(k)], dtype=float)
    cross = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"_c{i}_{j}"]
            cross[i, j] = cross[j, i] = (v if v is not None else 0.0) * n
    return Moments(list(names), n, mean, cross)


WIDE = 8
#: Partial summaries are merged by this many tasks, so what the driver collects does not grow with the partitions.
MERGE_TASKS = 16


def _partition_moments(data: DataFrame, names: list[str], group_cols: list[str]) -> DataFrame:
    """One row per (partition, group): count, means and centred cross-products from NumPy.

    Used for wide designs, where a covar_pop per column pair would make an
    aggregate too wide for code generation; the per-partition products are
    matrix multiplications, and partial moments merge exactly.
    """
    k = len(names) + 1
    gschema = ", ".join(f"`{g}` {data.schema[g].dataType.simpleString()}" for g in group_cols)
    schema = (gschema + ", " if gschema else "") + "_n double, _mean array<double>, _cross array<double>"
    vcols = [f"_v{i}" for i in range(k)]

    def run(batches):
        import pandas as pd
        acc = {}
        for pdf in batches:
            if pdf.empty:
                continue
            frames = pdf.groupby(group_cols, sort=False, dropna=False) if group_cols else [((), pdf)]
            for key, part in frames:
                key = key if isinstance(key, tuple) else (key,)
                v = part[vcols].to_numpy(dtype=float)
                n2 = float(len(v))
                mu2 = v.mean(axis=0)
                c = v - mu2
                cr2 = c.T @ c
                if key in acc:
                    # exact merge of two sets' centred moments (Chan, Golub and LeVeque)
                    n1, mu1, cr1 = acc[key]
                    n = n1 + n2
                    d = mu2 - mu1
                    acc[key] = (n, mu1 + d * (n2 / n), cr1 + cr2 + np.outer(d, d) * (n1 * n2 / n))
                else:
                    acc[key] = (n2, mu2, cr2)
        rows = [list(key) + [n, mu.tolist(), cr.ravel().tolist()] for key, (n, mu, cr) in acc.items()]
        yield pd.DataFrame(rows, columns=list(group_cols) + ["_n", "_mean", "_cross"])

    def merge(pdf):
        names = [str(i) for i in range(k - 1)]
        whole = merge_all([Moments(names, n, np.array(mean), np.array(cross).reshape(k, k))
                           for n, mean, cross in zip(pdf["_n"], pdf["_mean"], pdf["_cross"])])
        out = pdf.iloc[:1].copy()
        out["_n"], out["_mean"], out["_cross"] = whole.n, [whole.mean.tolist()], [whole.cross.ravel().tolist()]
        return out[pdf.columns.drop("_task")]

    parts = data.mapInPandas(run, schema).withColumn("_task", F.pmod(F.spark_partition_id(), F.lit(MERGE_TASKS)))
    return parts.groupBy(*group_cols, "_task").applyInPandas(merge, schema)


def moments(df: DataFrame, x: dict[str, Column], y: Column, group_cols=None) -> dict:
    """Moment summary of complete rows, per group when ``group_cols`` is given.

    Rows with a null in any of the columns are left out.  Returns a Moments
    object, or a dict from the group value (a tuple for several columns) to
    Moments.  Narrow designs use Spark's covar_pop aggregate (partial on the
    map side); wide ones compute per-partition moments with NumPy and merge
    them.  Either way one buffer per group and partition crosses the network,
    whatever the skew of the groups.
    """
    names = list(x.keys())
    complete = F.lit(True)
    for c in list(x.values()) + [y]:
        complete = complete & c.isNotNull()
    data = df.where(complete)
    group_cols = list(group_cols or [])
    if len(names) + 1 > WIDE:
        cols = list(x.values()) + [y]
        vals = data.select(*group_cols, *[c.cast("double").alias(f"_v{i}") for i, c in enumerate(cols)])
        parts = _partition_moments(vals, names, group_cols).collect()
        k = len(names) + 1
        merged: dict = {}
        for r in parts:
            key = tuple(r[g] for g in group_cols)
            m = Moments(names, float(r["_n"]), np.array(r["_mean"]), np.array(r["_cross"]).reshape(k, k))
            merged[key] = merged[key].merge(m) if key in merged else m
        if not group_cols:
            return merged.get((), Moments(names, 0.0, np.zeros(k), np.zeros((k, k))))
        return {(key[0] if len(group_cols) == 1 else key): m for key, m in merged.items()}
    aggs = moment_aggregates(x, y)
    if not group_cols:
        return _row_to_moments(data.agg(*aggs).first(), names)
    out = {}
    for row in data.groupBy(*group_cols).agg(*aggs).collect():
        key = row[group_cols[0]] if len(group_cols) == 1 else tuple(row[g] for g in group_cols)
        out[key] = _row_to_moments(row, names)
    return out


# ------------------------------------------------------------ least squares

@dataclass
class LinearFit:
    """Coefficients (constant first) and the quantities inference needs."""

    names: list[str]
    n: float
    rank: int
    coef: np.ndarray
    rss: float
    tss: float
    xbar: np.ndarray
    scale: np.ndarray
    pinv_corr: np.ndarray
    gram_pinv: np.ndarray = field(repr=False)

    @property
    def terms(self) -> list[str]:
        return ["const"] + list(self.names)

    @property
    def df_resid(self) -> float:
        return self.n - self.rank

    @property
    def s2(self) -> float:
        return self.rss / self.df_resid if self.df_resid > 0 else float("nan")

    @property
    def r2(self) -> float:
        return 1.0 - self.rss / self.tss if self.tss > 0 else float("nan")

    def std_err(self) -> np.ndarray:
        return np.sqrt(np.maximum(self.s2 * np.diag(self.gram_pinv), 0.0))

    def fitted_col(self, x: dict[str, Column]) -> Column:
        out = F.lit(float(self.coef[0]))
        for b, name in zip(self.coef[1:], self.names):
            out = out + x[name] * F.lit(float(b))
        return out

    def leverage_col(self, x: dict[str, Column]) -> Column:
        """h = 1/n + z' pinv(R) z, z the scaled centred predictors: the hat-matrix diagonal."""
        z = [(x[name] - F.lit(float(mu))) / F.lit(float(s))
             for name, mu, s in zip(self.names, self.xbar, self.scale)]
        h = F.lit(1.0 / self.n)
        p = len(z)
        for i in range(p):
            for j in range(i, p):
                v = float(self.pinv_corr[i, j]) * (1.0 if i == j else 2.0)
                if v != 0.0:
                    h = h + F.lit(v) * z[i] * z[j]
        return h


def _scaled(mom: Moments):
    d = np.sqrt(np.maximum(np.diag(mom.S), 0.0))
    flat = d <= 1e-12 * np.maximum(1.0, np.abs(mom.xbar)) * math.sqrt(max(mom.n, 1.0))
    dd = np.where(flat, 1.0, d)
    R = mom.S / np.outer(dd, dd)
    R[flat, :] = 0.0
    R[:, flat] = 0.0
    return dd, R


def fit_ols(mom: Moments) -> LinearFit:
    """Least squares with a constant; minimum-norm (in raw units) when rank-deficient.

    The rank is decided on the correlation matrix, so scale differences between
    columns do not pass for collinearity.
    """
    p, n = mom.p, mom.n
    dd, R = _scaled(mom)
    if p:
        w, V = np.linalg.eigh(R)
        tol = max(float(w.max()) if w.size else 0.0, 1.0) * max(p, 1) * 1e-11
        keep = w > tol
    else:
        w, V, keep = np.zeros(0), np.zeros((0, 0)), np.zeros(0, dtype=bool)
    pinv_R = (V[:, keep] / w[keep]) @ V[:, keep].T if p else np.zeros((0, 0))
    gamma = pinv_R @ (mom.sxy / dd) if p else np.zeros(0)
    beta = gamma / dd
    b = np.concatenate([[mom.ybar - float(mom.xbar @ beta)], beta])
    null_scaled = V[:, ~keep] if p else np.zeros((0, 0))
    k_null = null_scaled.shape[1] if p else 0
    if k_null:
        raw = null_scaled / dd[:, None]
        N = np.vstack([-(mom.xbar @ raw)[None, :], raw])
        b = b - N @ np.linalg.solve(N.T @ N, N.T @ b)
    rank = int(keep.sum()) + 1
    rss = max(mom.sse(float(b[0]), b[1:]), 0.0)
    if k_null == 0:
        s_inv = pinv_R / np.outer(dd, dd)
        top = 1.0 / n + float(mom.xbar @ s_inv @ mom.xbar)
        side = -(s_inv @ mom.xbar)
        G = np.zeros((p + 1, p + 1))
        G[0, 0] = top
        G[0, 1:] = side
        G[1:, 0] = side
        G[1:, 1:] = s_inv
    else:
        M = np.zeros((p + 1, p + 1))
        M[0, 0] = n
        M[0, 1:] = M[1:, 0] = n * mom.xbar
        M[1:, 1:] = mom.S + n * np.outer(mom.xbar, mom.xbar)
        q, _ = np.linalg.qr(N, mode="complete")
        Q = q[:, k_null:]
        G = Q @ np.linalg.solve(Q.T @ M @ Q, Q.T)
    return LinearFit(list(mom.names), n, rank, b, rss, mom.syy, mom.xbar, dd, pinv_R, G)


def raw_gram(mom: Moments) -> np.ndarray:
    """X'X of the raw design with the constant column first."""
    p, n = mom.p, mom.n
    M = np.zeros((p + 1, p + 1))
    M[0, 0] = n
    M[0, 1:] = M[1:, 0] = n * mom.xbar
    M[1:, 1:] = mom.S + n * np.outer(mom.xbar, mom.xbar)
    return M


def coefficient_rows(fit: LinearFit, round_to: int | None = 4) -> list[tuple]:
    """(term, coef, std_err, t, p_value); all but coef rounded to ``round_to`` places."""
    se = fit.std_err()
    rows = []
    for term, b, s in zip(fit.terms, fit.coef, se):
        t = b / s if s > 0 else float("nan")
        pv = ST.t_two_sided_p(t, fit.df_resid) if not math.isnan(t) else float("nan")
        vals = [s, t, pv]
        if round_to is not None:
            vals = [round(v, round_to) if not math.isnan(v) else v for v in vals]
        rows.append((term, float(b), *[None if math.isnan(v) else float(v) for v in vals]))
    return rows


def fit_stats(mom: Moments, fit: LinearFit) -> dict:
    n, m, rss, tss = fit.n, fit.rank, fit.rss, fit.tss
    s2 = fit.s2
    r2 = fit.r2
    adj = 1.0 - (1.0 - r2) * (n - 1) / (n - m) if n > m else float("nan")
    f = ((tss - rss) / (m - 1)) / s2 if m > 1 and s2 and s2 > 0 else float("nan")
    fp = ST.f_upper_tail(f, m - 1, n - m) if not math.isnan(f) else float("nan")
    ll = -(n / 2.0) * (math.log(2 * math.pi) + math.log(rss / n) + 1.0) if rss > 0 else float("inf")
    ev = np.linalg.eigvalsh(raw_gram(mom))
    cond = math.sqrt(ev.max() / ev.min()) if ev.min() > 0 else None
    return {"n": int(n), "rank": int(m), "df_model": int(m - 1), "df_resid": int(n - m), "r2": r2,
            "adj_r2": adj, "f_stat": f, "f_pvalue": fp, "log_lik": ll, "aic": 2 * m - 2 * ll,
            "bic": m * math.log(n) - 2 * ll, "cond_no": cond, "rse": math.sqrt(s2) if s2 == s2 else None}


def vif_values(mom: Moments, fit: LinearFit) -> list[tuple[str, float]]:
    """Diagonal of (X'X)^-1 times the centred sum of squares (n for the constant)."""
    g = np.diag(fit.gram_pinv)
    out = [("const", float(g[0] * fit.n))]
    out += [(name, float(g[i + 1] * mom.S[i, i])) for i, name in enumerate(fit.names)]
    return out


# ------------------------------------------------------ penalised models

def fit_ridge(mom: Moments, alpha: float) -> np.ndarray:
    """Minimiser of RSS + alpha |beta|^2 with an unpenalised constant; returns [const, beta]."""
    p = mom.p
    beta = np.linalg.solve(mom.S + alpha * np.eye(p), mom.sxy)
    return np.concatenate([[mom.ybar - float(mom.xbar @ beta)], beta])


def fit_lasso(mom: Moments, alpha: float, start: np.ndarray | None = None,
              tol: float = 1e-13, max_sweeps: int = 100000) -> np.ndarray:
    """Minimiser of RSS / (2n) + alpha |beta|_1 with an unpenalised constant.

    Cyclic coordinate descent on the centred Gram matrix (covariance updates),
    run to a tight tolerance; excluded terms are exactly 0.0.  The p x p
    problem is small, so the loop runs on plain floats.
    """
    p, n = mom.p, mom.n
    S = mom.S.tolist()
    beta = [0.0] * p if start is None else [float(b) for b in start]
    lam = alpha * n
    diag = [S[j][j] for j in range(p)]
    grad = (mom.sxy - mom.S @ np.array(beta)).tolist()
    scale = max(float(np.max(np.abs(mom.sxy))) if p else 0.0, 1e-300)
    limit = tol * scale
    rng = range(p)
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in rng:
            dj = diag[j]
            if dj <= 0:
                continue
            old = beta[j]
            rho = grad[j] + dj * old
            if rho > lam:
                new = (rho - lam) / dj
            elif rho < -lam:
                new = (rho + lam) / dj
            else:
                new = 0.0
            if new != old:
                delta = new - old
                row = S[j]
                for k in rng:
                    grad[k] -= row[k] * delta
                beta[j] = new
                step = abs(delta) * dj
                if step > biggest:
                    biggest = step
        if biggest <= limit:
            break
    b = np.array(beta)
    return np.concatenate([[mom.ybar - float(mom.xbar @ b)], b])



def r2_on(mom: Moments, coef: np.ndarray) -> float:
    tss = mom.syy
    return 1.0 - mom.sse(float(coef[0]), coef[1:]) / tss if tss > 0 else float("nan")

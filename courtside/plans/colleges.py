"""Regression jobs on the college table: least squares with inference and
diagnostics, per-column screens, penalised models, cross-validation and
forward selection.

Every fit is one grouped moment aggregate over the data (see
``courtside.operators.linear``); per-row outputs (fitted values, leverage,
studentized residuals, Cook's distance) are column expressions over the
distributed rows with the model's few numbers as literals.
"""

from __future__ import annotations

import logging
import math
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions import stats as ST
from courtside.operators import features as FE
from courtside.operators import linear as LM
from courtside.operators.ordering import with_row_number
from courtside.session import cut_lineage, run_dir
from courtside.sources.extracts import read_extract

log = logging.getLogger(__name__)

ID, RESPONSE = "COLLEGE_ID", "Apps"
DEFAULT_PREDICTORS = ["Accept", "Enroll", "Top10perc", "F_Undergrad", "Outstate", "Expend", "Grad_Rate"]


def distinct_colleges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct college rows (copies share their id, so the id alone is deduplicated)."""
    return read_extract(spark, data_dir, "colleges").dropDuplicates([ID])


def numeric_predictors(df: DataFrame) -> list[str]:
    return FE.numeric_columns(df, exclude=(ID, RESPONSE))


# -------------------------------------------------------- least squares

class OLSModel:
    """Least squares of the response on chosen predictors over complete distinct rows."""

    def __init__(self, spark: SparkSession, data_dir: str, predictors=None, response: str = RESPONSE,
                 rescan: bool = False):
        self.predictors = list(predictors or DEFAULT_PREDICTORS)
        self.response = response
        used = [response] + self.predictors
        rows = distinct_colleges(spark, data_dir).na.drop("any", subset=list(dict.fromkeys(used)))
        rows = rows.select(*dict.fromkeys([ID, RESPONSE, *used]))
        # rows read again after the fit (scoring) are checkpointed once; a fit alone reads them once
        self.rows = cut_lineage(rows) if rescan else rows
        # duplicate predictors get distinct internal names so each keeps its own term
        self.keys = [f"x{i}" for i in range(len(self.predictors))]
        self.x = {k: F.col(c).cast("double") for k, c in zip(self.keys, self.predictors)}
        self.mom = LM.moments(self.rows, self.x, F.col(response).cast("double"))
        self.fit = LM.fit_ols(self.mom)

    @property
    def terms(self) -> list[str]:
        return ["const"] + self.predictors

    @property
    def p(self) -> int:
        return len(self.predictors) + 1

    def scored(self) -> DataFrame:
        """Rows with fitted, residual, h, r (studentized) and cooks_d."""
        fit = self.fit
        s = math.sqrt(fit.s2) if fit.s2 == fit.s2 else float("nan")
        fitted = fit.fitted_col(self.x)
        h = fit.leverage_col(self.x)
        out = self.rows.select(ID, F.col(self.response).alias("_y"), fitted.alias("fitted"), h.alias("_h"))
        out = (out.withColumn("h", F.least(F.greatest(F.col("_h"), F.lit(0.0)), F.lit(1.0)))
                  .withColumn("residual", F.col("_y") - F.col("fitted")))
        one_minus = F.lit(1.0) - F.col("h")
        valid = one_minus > F.lit(1e-12)
        r = F.when(valid, F.col("residual") / (F.lit(s) * F.sqrt(one_minus)))
        cooks = F.when(valid, F.col("residual") * F.col("residual") / (F.lit(self.p * fit.s2))
                       * F.col("h") / (one_minus * one_minus))
        return out.withColumn("r", r).withColumn("cooks_d", cooks).drop("_h")


def _model(spark, data_dir, predictors=None, rescan: bool = True) -> OLSModel:
    return OLSModel(spark, data_dir, predictors, rescan=rescan)


def ols_coefficients(spark: SparkSession, data_dir: str, predictors=None) -> DataFrame:
    """Per term: coefficient, standard error, t and two-sided p (all but coef to 4 places)."""
    m = _model(spark, data_dir, predictors, rescan=False)
    rows = [(term, *vals[1:]) for term, vals in zip(m.terms, LM.coefficient_rows(m.fit, 4))]
    return spark.createDataFrame(rows, "term string, coef double, std_err double, t double, p_value double")


def ols_conf_int(spark: SparkSession, data_dir: str, predictors=None, alpha: float = 0.05) -> DataFrame:
    """coef -/+ t quantile(1 - alpha/2, n - m) times the unrounded standard error."""
    m = _model(spark, data_dir, predictors, rescan=False)
    q = ST.t_quantile(1.0 - alpha / 2.0, m.fit.df_resid)
    se = m.fit.std_err()
    rows = [(t, float(b), float(b - q * s), float(b + q * s)) for t, b, s in zip(m.terms, m.fit.coef, se)]
    return spark.createDataFrame(rows, "term string, coef double, lower double, upper double")


def ols_fit_stats(spark: SparkSession, data_dir: str, predictors=None) -> DataFrame:
    """n, rank, degrees of freedom, R2, adjusted R2, F and its p, likelihood, AIC, BIC, condition number, rse."""
    m = _model(spark, data_dir, predictors, rescan=False)
    st = LM.fit_stats(m.mom, m.fit)
    schema = ("n bigint, rank int, df_model int, df_resid bigint, r2 double, adj_r2 double, f_stat double, "
              "f_pvalue double, log_lik double, aic double, bic double, cond_no double, rse double")
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(st[c] for c in cols)], schema)


def predict_residuals(spark: SparkSession, data_dir: str, predictors=None) -> DataFrame:
    m = _model(spark, data_dir, predictors)
    fitted = m.fit.fitted_col(m.x)
    return m.rows.select(ID, RESPONSE, fitted.alias("fitted"),
                         (F.col(RESPONSE) - fitted).alias("residual"))


def _durbin_watson(scored: DataFrame) -> float:
    """Sum of squared successive differences of residuals in id order over their sum of squares.

    Positions come from the distributed rank; each residual meets its
    predecessor through an equi-join on position, so no single task sees all rows.
    """
    pos = with_row_number(scored.select(ID, "residual"), [ID], name="_pos")
    prev = pos.select((F.col("_pos") + 1).alias("_pos"), F.col("residual").alias("_prev"))
    row = (pos.join(prev, "_pos", "left")
              .agg(F.sum(F.pow(F.col("residual") - F.col("_prev"), 2)).alias("num"),
                   F.sum(F.col("residual") * F.col("residual")).alias("den"))).first()
    return float(row["num"] or 0.0) / float(row["den"]) if row["den"] else float("nan")


def residual_tests(spark: SparkSession, data_dir: str, predictors=None) -> DataFrame:
    """Skew, kurtosis, Jarque-Bera, omnibus K^2 (with p-values) and Durbin-Watson of the residuals."""
    m = _model(spark, data_dir, predictors)
    scored = m.scored().select(ID, "residual").persist()
    # one pass: Spark's skewness and kurtosis are population central-moment ratios (kurtosis in excess)
    mo = scored.agg(F.count(F.lit(1)).alias("n"), F.skewness("residual").alias("skew"),
                    F.kurtosis("residual").alias("kurt")).first()
    n = int(mo["n"])
    skew = float(mo["skew"]) if mo["skew"] is not None else float("nan")
    kurt = float(mo["kurt"]) + 3.0 if mo["kurt"] is not None else float("nan")
    jb = (n / 6.0) * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
    omni = ST.skewtest_z(skew, n) ** 2 + ST.kurtosistest_z(kurt, n) ** 2
    dw = _durbin_watson(scored)
    scored.unpersist()
    return spark.createDataFrame(
        [(skew, kurt, jb, math.exp(-jb / 2.0), omni, math.exp(-omni / 2.0), dw)],
        "skew double, kurtosis double, jarque_bera double, jb_pvalue double, omnibus double, "
        "omnibus_pvalue double, durbin_watson double")


def leverage(spark: SparkSession, data_dir: str, predictors=None) -> DataFrame:
    return _model(spark, data_dir, predictors).scored().select(ID, "h")


def high_leverage_points(spark: SparkSession, data_dir: str, predictors=None) -> DataFrame:
    m = _model(spark, data_dir, predictors)
    thr = 2.0 * m.p / m.fit.n
    return m.scored().where(F.col("h") > F.lit(thr)).select(ID, "h", F.lit(thr).alias("threshold"))


def studentized_residuals(spark: SparkSession, data_dir: str, predictors=None) -> DataFrame:
    return _model(spark, data_dir, predictors).scored().select(ID, "r")


def cooks_distance(spark: SparkSession, data_dir: str, predictors=None) -> DataFrame:
    return _model(spark, data_dir, predictors).scored().select(ID, "cooks_d")


def cooks_cutoffs(rule: str | None, n: float, p: int) -> list[float]:
    """Cook's distance cut-offs of a named rule."""
    if rule is None or rule == "baseR":
        return [0.5, 1.0]
    if rule == "convention":
        return [4.0 / n]
    if rule == "dof":
        return [4.0 / (n - p)]
    raise ValueError(f"unknown Cook's distance rule {rule!r}: use 'baseR', 'convention' or 'dof'")


def influential_points(spark: SparkSession, data_dir: str, predictors=None, rule: str = "baseR") -> DataFrame:
    """Rows whose Cook's distance is above the rule's smallest cut-off, with the largest cut-off exceeded."""
    m = _model(spark, data_dir, predictors)
    cuts = sorted(cooks_cutoffs(rule, m.fit.n, m.p))
    thr = F.lit(None).cast("double")
    for c in cuts:
        thr = F.when(F.col("cooks_d") > F.lit(c), F.lit(c)).otherwise(thr)
    return (m.scored().where(F.col("cooks_d") > F.lit(cuts[0]))
            .select(ID, "cooks_d", thr.alias("threshold")))


def vif(spark: SparkSession, data_dir: str, predictors=None) -> DataFrame:
    """VIF of every design column including the constant, 2 places, ascending."""
    m = _model(spark, data_dir, predictors, rescan=False)
    vals = LM.vif_values(m.mom, m.fit)
    rows = [(t, round(v, 2)) for t, (_, v) in zip(m.terms, vals)]
    rows.sort(key=lambda r: (r[1], r[0]))
    return spark.createDataFrame(rows, "term string, vif double").orderBy("vif", "term")


def qq_points(spark: SparkSession, data_dir: str, predictors=None) -> DataFrame:
    """Sorted studentized residuals against normal quantiles at i / (k + 1)."""
    m = _model(spark, data_dir, predictors)
    r = m.scored().select(ID, "r").where(F.col("r").isNotNull())
    k = r.count()
    ranked = with_row_number(r, ["r", ID], name="i")
    out = ranked.select(F.col("i").cast("bigint").alias("i"), ID, F.col("r").alias("sample"),
                        ST.normal_quantile_col(F.col("i") / F.lit(float(k + 1))).alias("theoretical"))
    return out


def scale_location(spark: SparkSession, data_dir: str, predictors=None) -> DataFrame:
    return _model(spark, data_dir, predictors).scored().select(
        ID, "fitted", F.sqrt(F.abs(F.col("r"))).alias("sqrt_abs_r"))


def diagnostic_report(spark: SparkSession, data_dir: str, predictors=None, vif_path: str | None = None) -> DataFrame:
    """Fitted value, residual, r, h, Cook's distance and flags per row.

    The VIF table is written alongside, to ``vif_path`` or to a new folder
    under the shared folder.
    """
    m = _model(spark, data_dir, predictors)
    thr = 2.0 * m.p / m.fit.n
    out = m.scored().select(ID, "fitted", "residual", "r", "h", "cooks_d",
                            (F.col("h") > F.lit(thr)).alias("high_leverage"),
                            F.coalesce(F.col("cooks_d") > F.lit(0.5), F.lit(False)).alias("influential"))
    path = vif_path or os.path.join(run_dir(spark, "diagnostics"), "vif")
    vals = LM.vif_values(m.mom, m.fit)
    rows = sorted(((t, round(v, 2)) for t, (_, v) in zip(m.terms, vals)), key=lambda r: (r[1], r[0]))
    spark.createDataFrame(rows, "term string, vif double").write.mode("overwrite").parquet(path)
    log.info("vif table written to %s", path)
    return out


def lowess_trend(spark: SparkSession, data_dir: str, predictors=None, frac: float = 2.0 / 3.0,
                 iterations: int = 3, grid: int = 50) -> DataFrame:
    """Robust local linear trends of residual vs fitted, sqrt|r| vs fitted and r vs leverage."""
    from courtside.operators.smoothing import lowess_grid
    sc = _model(spark, data_dir, predictors).scored()
    curves = F.array(
        F.struct(F.lit("residual_vs_fitted").alias("curve"), F.col("fitted").alias("x"), F.col("residual").alias("y")),
        F.struct(F.lit("scale_location").alias("curve"), F.col("fitted").alias("x"),
                 F.sqrt(F.abs(F.col("r"))).alias("y")),
        F.struct(F.lit("residual_vs_leverage").alias("curve"), F.col("h").alias("x"), F.col("r").alias("y")))
    long = sc.select(F.explode(curves).alias("c")).select("c.curve", "c.x", "c.y")
    return lowess_grid(long, frac, iterations, grid)


def top_outliers(spark: SparkSession, data_dir: str, predictors=None, k: int = 3) -> DataFrame:
    """The k rows with the largest value of each residual and influence measure."""
    m = _model(spark, data_dir, predictors)
    sc = m.scored()
    metrics = {"abs_residual": F.abs(F.col("residual")), "abs_studentized": F.abs(F.col("r")),
               "sqrt_abs_studentized": F.sqrt(F.abs(F.col("r"))), "cooks_d": F.col("cooks_d")}
    # one long table (id, metric, value), then a per-metric top-k that Spark
    # limits inside each map task before the shuffle
    long = sc.select(ID, F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), expr.alias("value")) for name, expr in metrics.items()
    ])).alias("m")).select(ID, "m.metric", "m.value").where(F.col("value").isNotNull())
    w = Window.partitionBy("metric").orderBy(F.col("value").desc(), F.col(ID).asc())
    return (long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                .select("metric", F.col("rank").cast("int"), ID, "value"))


# -------------------------------------------------------------- screens

def _long_by_predictor(rows: DataFrame, preds: list[str]) -> DataFrame:
    """(id, y, predictor, x) for every predictor: one unpivot, so one grouped pass fits them all."""
    return rows.select(ID, F.col(RESPONSE).cast("double").alias("y"), *[F.col(c).cast("double") for c in preds]) \
        .unpivot([ID, "y"], preds, "predictor", "x")


def _simple_fits(rows: DataFrame, preds: list[str]) -> dict:
    long = _long_by_predictor(rows, preds)
    moms = LM.moments(long, {"x": F.col("x")}, F.col("y"), group_cols=["predictor"])
    out = {}
    for pred in preds:
        mom = moms.get(pred)
        if mom is None or mom.n == 0:
            out[pred] = (None, None, None, 0)
            continue
        sxx = mom.S[0, 0]
        flat = sxx <= 1e-12 * max(1.0, abs(mom.xbar[0])) ** 2 * mom.n
        if flat:
            out[pred] = (mom.ybar, None, 0.0, int(mom.n))
        else:
            slope = mom.sxy[0] / sxx
            icpt = mom.ybar - slope * mom.xbar[0]
            r2 = (mom.sxy[0] ** 2 / (sxx * mom.syy)) if mom.syy > 0 else 0.0
            out[pred] = (float(icpt), float(slope), float(r2), int(mom.n))
    return out


def univariate_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """One simple regression per numeric column, ranked by R2 (ties by name)."""
    rows = distinct_colleges(spark, data_dir)
    preds = numeric_predictors(rows)
    fits = _simple_fits(rows, preds)
    out = [(p, *fits[p]) for p in preds]
    out.sort(key=lambda r: (-(r[3] if r[3] is not None else -1.0), r[0]))
    return spark.createDataFrame(out, "predictor string, intercept double, slope double, r2 double, n bigint") \
        .orderBy(F.col("r2").desc(), F.col("predictor"))


def polynomial_screen(spark: SparkSession, data_dir: str, degree: int = 3) -> DataFrame:
    """A cubic in each numeric column (raw powers) with its coefficient table, ranked by R2."""
    rows = distinct_colleges(spark, data_dir)
    preds = numeric_predictors(rows)
    long = _long_by_predictor(rows, preds)
    names = ["x"] + [f"x^{d}" for d in range(2, degree + 1)]
    x = {nm: F.pow(F.col("x"), F.lit(float(d))) if d > 1 else F.col("x")
         for nm, d in zip(names, range(1, degree + 1))}
    moms = LM.moments(long, x, F.col("y"), group_cols=["predictor"])
    table = []
    for pred in preds:
        mom = moms.get(pred)
        if mom is None or mom.n == 0:
            continue
        fit = LM.fit_ols(mom)
        r2 = fit.r2
        for term, b, se, t, pv in LM.coefficient_rows(fit, 4):
            table.append((pred, term, b, se, t, pv, float(r2)))
    order = sorted({(r[0], r[6]) for r in table}, key=lambda z: (-z[1], z[0]))
    rank = {p: i for i, (p, _) in enumerate(order)}
    table.sort(key=lambda r: (rank[r[0]], ["const", *names].index(r[1])))
    df = spark.createDataFrame(table, "predictor string, term string, coef double, std_err double, t double, "
                                      "p_value double, r2 double")
    # term names sort as const < x < x^2 < x^3
    return df.orderBy(F.col("r2").desc(), "predictor", "term")


def fitted_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, fitted and residual values of each single-predictor model, ordered along the predictor."""
    rows = distinct_colleges(spark, data_dir)
    preds = numeric_predictors(rows)
    fits = _simple_fits(rows, preds)
    coefs = spark.createDataFrame(
        [(p, float(f[0]) if f[0] is not None else None, float(f[1]) if f[1] is not None else 0.0)
         for p, f in fits.items()], "predictor string, _b0 double, _b1 double")
    long = _long_by_predictor(rows, preds).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    # the coefficient table has one row per predictor column of the schema, so
    # its size is fixed by the schema, not the data
    out = long.join(F.broadcast(coefs), "predictor")
    fitted = F.col("_b0") + F.col("_b1") * F.col("x")
    return out.select("predictor", ID, "x", F.col("y").alias("actual"), fitted.alias("fitted"),
                      (F.col("y") - fitted).alias("residual")).orderBy("predictor", "x", ID)


def append_and_refit(spark: SparkSession, data_dir: str, predictors=("Accept", "Enroll"),
                     extra=({"Accept": 100.0, "Enroll": 6000.0, "Apps": 50000.0},)) -> DataFrame:
    """Coefficients of the full and single-predictor models before and after adding rows."""
    predictors = list(predictors)
    rows = distinct_colleges(spark, data_dir).na.drop("any", subset=[RESPONSE] + predictors)
    base = rows.select(*[F.col(c).cast("double") for c in [RESPONSE] + predictors])
    add = spark.createDataFrame([tuple(float(e[c]) for c in [RESPONSE] + predictors) for e in extra],
                                ", ".join(f"`{c}` double" for c in [RESPONSE] + predictors))
    both = base.withColumn("_set", F.lit("before")).unionByName(add.withColumn("_set", F.lit("extra")))
    x = {c: F.col(c) for c in predictors}
    moms = LM.moments(both, x, F.col(RESPONSE), group_cols=["_set"])
    before = moms["before"]
    after = before.merge(moms["extra"]) if "extra" in moms else before
    out = []
    models = [("full", list(range(len(predictors))))] + [(p, [i]) for i, p in enumerate(predictors)]
    for name, idx in models:
        b0 = LM.fit_ols(before.subset(idx)).coef
        b1 = LM.fit_ols(after.subset(idx)).coef
        terms = ["const"] + [predictors[i] for i in idx]
        out += [(name, t, float(u), float(v)) for t, u, v in zip(terms, b0, b1)]
    return spark.createDataFrame(out, "model string, term string, coef_before double, coef_after double")


# ------------------------------------------------------ design and split

class CollegeDesign:
    """Distinct complete rows, split (test: the ceil(0.3 n) highest ids), scaled on train.

    Features: the numeric columns except the response and id (z-scores with
    train means and population deviations), then Private_Yes.
    """

    def __init__(self, spark: SparkSession, data_dir: str, test_fraction: float = 0.3):
        raw = distinct_colleges(spark, data_dir)
        self.numeric = numeric_predictors(raw)
        used = [RESPONSE, "Private", *self.numeric]
        rows = raw.na.drop("any", subset=used)
        self.split_rows = cut_lineage(FE.top_fraction_split(rows, ID, test_fraction))
        self.stats = FE.scaling_stats(self.split_rows, self.numeric, where=F.col("split") == "train")
        z = FE.z_columns(self.stats)
        lv = FE.levels(self.split_rows.where(F.col("split") == "train"), "Private")
        self.indicator = FE.one_hot_columns("Private", lv, drop_first=True)
        self.features = {**{c: z[c] for c in self.numeric}, **self.indicator}
        self.names = list(self.features)

    def frame(self) -> DataFrame:
        """COLLEGE_ID, split, Apps, features (array with the constant first)."""
        arr = F.array(F.lit(1.0), *self.features.values())
        return self.split_rows.select(ID, "split", RESPONSE, arr.alias("features"))

    def fold_moments(self, k: int = 5) -> tuple[dict, "LM.Moments"]:
        """Moments per training fold (contiguous in id order) and of the test rows, in one pass."""
        train = self.split_rows.where(F.col("split") == "train")
        n_train = train.count()
        starts = [f * (n_train // k) + min(f, n_train % k) for f in range(1, k)]
        firsts = FE.values_at(train, ID, starts)  # the first id of every fold but the first
        fold = F.lit(0)
        for start in starts:
            fold = fold + F.when(F.col(ID) >= F.lit(firsts.get(start)), 1).otherwise(0)
        rows = self.split_rows.withColumn("_fold", F.when(F.col("split") == "train", fold).otherwise(F.lit(-1)))
        moms = LM.moments(rows, self.features, F.col(RESPONSE).cast("double"), group_cols=["_fold"])
        folds = {f: moms[f] for f in range(k) if f in moms}
        if sum(m.n for m in folds.values()) != n_train:
            raise RuntimeError("the folds do not add up to the training rows")
        return folds, moms.get(-1)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return CollegeDesign(spark, data_dir).frame()


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of every numeric predictor of every distinct row, with train statistics."""
    rows = distinct_colleges(spark, data_dir)
    cols = numeric_predictors(rows)
    split = FE.top_fraction_split(rows, ID, 0.3)
    st = FE.scaling_stats(split, cols, where=F.col("split") == "train")
    z = FE.z_columns(st)
    wide = split.select(ID, *[z[c].alias(c) for c in cols])
    return wide.unpivot([ID], cols, "column_name", "z")


def one_hot(spark: SparkSession, data_dir: str, column: str = "Private", drop_first: bool = False) -> DataFrame:
    raw = read_extract(spark, data_dir, "colleges")
    cols = FE.one_hot_columns(column, FE.levels(raw, column), drop_first)
    return raw.select(ID, *[c.alias(n) for n, c in cols.items()])


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 5, shuffle: bool = False, seed: int = 0) -> DataFrame:
    return FE.kfold_assign(distinct_colleges(spark, data_dir), ID, k, shuffle, seed)


# ---------------------------------------------------- penalised models

def _coef_frame(spark, names, coef) -> DataFrame:
    return spark.createDataFrame([(t, float(b)) for t, b in zip(["const", *names], coef)], "term string, coef double")


def ridge_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    d = CollegeDesign(spark, data_dir)
    folds, _ = d.fold_moments()
    return _coef_frame(spark, d.names, LM.fit_ridge(LM.merge_all(folds.values()), alpha))


def lasso_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    d = CollegeDesign(spark, data_dir)
    folds, _ = d.fold_moments()
    return _coef_frame(spark, d.names, LM.fit_lasso(LM.merge_all(folds.values()), alpha))


def ridge_grid() -> list[float]:
    """0.005 to 9.955 by 0.05, then 10 to 1990 by 10."""
    return [round(0.005 + 0.05 * i, 10) for i in range(200)] + [float(10 * i) for i in range(1, 200)]


def lasso_grid() -> list[float]:
    """0.01 to 0.099 by 0.001, then 1 to 1991 by 10."""
    return [round(0.01 + 0.001 * i, 10) for i in range(90)] + [float(1 + 10 * i) for i in range(200)]


def _cv_curve(folds: dict, grid, fitter) -> list[float]:
    keys = sorted(folds)
    out = []
    starts = {f: None for f in keys}
    for a in grid:
        errs = []
        for f in keys:
            train = LM.merge_all([folds[g] for g in keys if g != f])
            if fitter is LM.fit_lasso:
                coef = LM.fit_lasso(train, a, start=starts[f])
                starts[f] = coef[1:]
            else:
                coef = fitter(train, a)
            errs.append(folds[f].sse(float(coef[0]), coef[1:]) / folds[f].n)
        out.append(float(np.mean(errs)))
    return out


def _choose(curve):
    best = min(curve)
    return curve.index(best)


def _cv_choice(design: CollegeDesign):
    folds, test = design.fold_moments()
    train = LM.merge_all(folds.values())
    result = {}
    for model, grid, fitter in (("ridge", ridge_grid(), LM.fit_ridge), ("lasso", lasso_grid(), LM.fit_lasso)):
        curve = _cv_curve(folds, grid, fitter)
        i = _choose(curve)
        coef = fitter(train, grid[i])
        test_mse = test.sse(float(coef[0]), coef[1:]) / test.n
        result[model] = (grid, curve, i, coef, test_mse)
    return folds, test, train, result


def ridge_lasso_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold CV mean squared error over the fixed ridge and lasso grids, the chosen alphas and their test MSE."""
    _, _, _, result = _cv_choice(CollegeDesign(spark, data_dir))
    rows = []
    for model, (grid, curve, i, _, test_mse) in result.items():
        rows += [(model, float(a), float(e), j == i, float(test_mse) if j == i else None)
                 for j, (a, e) in enumerate(zip(grid, curve))]
    return spark.createDataFrame(rows, "model string, alpha double, mean_mse double, chosen boolean, test_mse double")


def _forward_path(folds: dict, train, test, names):
    keys = sorted(folds)
    selected: list[int] = []
    path = []
    p = len(names)
    for size in range(1, p):
        best = None
        for j in range(p):
            if j in selected:
                continue
            idx = selected + [j]
            scores = []
            for f in keys:
                tr = LM.merge_all([folds[g].subset(idx) for g in keys if g != f])
                coef = LM.fit_ols(tr).coef
                scores.append(LM.r2_on(folds[f].subset(idx), coef))
            cv = float(np.mean(scores))
            if best is None or cv > best[1] + 1e-15:
                best = (j, cv)
        selected.append(best[0])
        coef = LM.fit_ols(train.subset(selected)).coef
        path.append((size, names[best[0]], best[1], LM.r2_on(test.subset(selected), coef), list(selected)))
    return path


def forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy forward selection by five-fold CV R2, with test R2 per size and the best size chosen."""
    d = CollegeDesign(spark, data_dir)
    folds, test = d.fold_moments()
    train = LM.merge_all(folds.values())
    path = _forward_path(folds, train, test, d.names)
    best = max(path, key=lambda r: (r[3], -r[0]))[0]
    rows = [(s, t, float(cv), float(tr2), s == best) for s, t, cv, tr2, _ in path]
    return spark.createDataFrame(rows, "size int, added_term string, cv_r2 double, test_r2 double, chosen boolean")


def compare_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients (0.0 where unused) and test MSE and R2 of ols, ridge, lasso and the selected subset."""
    d = CollegeDesign(spark, data_dir)
    folds, test, train, result = _cv_choice(d)
    names = d.names
    models = {"ols": LM.fit_ols(train).coef, "ridge": result["ridge"][3], "lasso": result["lasso"][3]}
    path = _forward_path(folds, train, test, names)
    best = max(path, key=lambda r: (r[3], -r[0]))
    sel = best[4]
    sub = LM.fit_ols(train.subset(sel)).coef
    full = np.zeros(len(names) + 1)
    full[0] = sub[0]
    for b, j in zip(sub[1:], sel):
        full[j + 1] = b
    models["subset"] = full
    rows = []
    for model, coef in models.items():
        mse = test.sse(float(coef[0]), coef[1:]) / test.n
        r2 = 1.0 - test.sse(float(coef[0]), coef[1:]) / test.syy
        rows += [(model, t, float(b), float(mse), float(r2)) for t, b in zip(["const", *names], coef)]
    return spark.createDataFrame(rows, "model string, term string, coef double, test_mse double, test_r2 double")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE and R2 (about each split's own mean) of least squares fitted on train, per split."""
    d = CollegeDesign(spark, data_dir)
    folds, test = d.fold_moments()
    train = LM.merge_all(folds.values())
    coef = LM.fit_ols(train).coef
    rows = []
    for split, mom in (("train", train), ("test", test), ("all", train.merge(test))):
        sse = mom.sse(float(coef[0]), coef[1:])
        rows.append((split, int(mom.n), sse / mom.n, 1.0 - sse / mom.syy))
    return spark.createDataFrame(rows, "split string, n bigint, mse double, r2 double")

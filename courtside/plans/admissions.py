"""Classification jobs on the admissions table: discriminant analysis, nearest
neighbours, decision regions and their evaluation.

Rows are the distinct applicants with GPA and GMAT present; per admission
class the four latest applicants (highest APP_ID, the file order) are held
out as test rows.  Models are fitted on train rows and every row is scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import classify as CL
from courtside.operators import features as FE
from courtside.operators import metrics as ME
from courtside.session import cut_lineage, saved
from courtside.sources.extracts import read_extract

ID, LABEL = "APP_ID", "Group"
FEATURES = ["GPA", "GMAT"]
TAIL = 4


def applicant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct applicants (copies share APP_ID) with both features, split per class.

    The split rows feed the fit, the scoring and the metrics, so they are
    checkpointed once instead of being recomputed by each job.
    """
    rows = (read_extract(spark, data_dir, "applicants").dropDuplicates([ID])
            .na.drop("any", subset=FEATURES + [LABEL]))
    return cut_lineage(FE.group_tail_split(rows, LABEL, ID, TAIL))


def class_list(rows: DataFrame) -> list[int]:
    return sorted(int(r[0]) for r in rows.select(LABEL).distinct().collect())


class Scored:
    """Scored rows of one model with the class list (the model's metadata)."""

    def __init__(self, frame: DataFrame, classes: list[int]):
        self.frame = frame
        self.classes = classes


def _discriminant(spark, data_dir, kind, rows: DataFrame | None = None) -> tuple[DataFrame, CL.Discriminant]:
    rows = rows if rows is not None else applicant_rows(spark, data_dir)
    model = CL.fit_discriminant(rows.where(F.col("split") == "train"), LABEL, FEATURES, kind)
    return rows, model


def score_discriminant(spark, data_dir, kind, rows: DataFrame | None = None) -> Scored:
    rows, model = _discriminant(spark, data_dir, kind, rows)
    out = model.transform(rows, FEATURES).select(ID, "split", LABEL, "prediction", "probability")
    return Scored(out, model.classes)


def score_knn(spark, data_dir, k: int = 2, rows: DataFrame | None = None) -> Scored:
    rows = rows if rows is not None else applicant_rows(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    classes = class_list(train)
    feats = CL.standardized(train, FEATURES)
    neigh = CL.knn_neighbours(rows, ID, train, ID, LABEL, feats, k)
    votes = CL.knn_votes(neigh, classes, k)
    out = rows.join(votes.withColumnRenamed("qid", ID), ID).select(ID, "split", LABEL, "prediction", "probability")
    return Scored(out, classes)


def scored_model(spark, data_dir, model: str = "lda", k: int = 2, rows: DataFrame | None = None) -> Scored:
    """Scored rows of one model; ``rows`` lets several models share one prepared copy."""
    if model in ("lda", "qda"):
        return score_discriminant(spark, data_dir, model, rows)
    if model == "knn":
        return score_knn(spark, data_dir, k, rows)
    raise ValueError(f"unknown model {model!r}: use 'lda', 'qda' or 'knn'")


def _select(s: Scored) -> DataFrame:
    return s.frame.select(ID, "split", LABEL, "prediction", "probability")


def lda_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _select(score_discriminant(spark, data_dir, "lda"))


def qda_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _select(score_discriminant(spark, data_dir, "qda"))


def knn_classifier(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    return _select(score_knn(spark, data_dir, k))


def lda_pairwise_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed margin (Score_a - Score_b) of every row to the boundary of each class pair a < b."""
    rows, model = _discriminant(spark, data_dir, "lda")
    x = [F.col(f).cast("double") for f in FEATURES]
    K = len(model.classes)
    pairs = [F.struct(F.lit(int(model.classes[a])).cast("bigint").alias("class_a"),
                      F.lit(int(model.classes[b])).cast("bigint").alias("class_b"),
                      model.pairwise_margin(a, b, x).alias("margin"))
             for a in range(K) for b in range(a + 1, K)]
    return rows.select(ID, F.explode(F.array(*pairs)).alias("m")).select(ID, "m.class_a", "m.class_b", "m.margin")


def knn_select_k(spark: SparkSession, data_dir: str, rows: DataFrame | None = None,
                 train_rows: int = CL.CURVE_TRAIN_ROWS) -> DataFrame:
    """Train and test error for every k from 1 to n_train - 2; the smallest k with the lowest test error.

    Every row is scored.  The classifier is fitted on at most ``train_rows``
    training rows, and n_train is their number.
    """
    rows = rows if rows is not None else applicant_rows(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    classes = class_list(train)
    feats = CL.standardized(train, FEATURES)
    train = CL.bounded_sample(train, ID, train_rows)
    k_max = max(min(train.count(), train_rows) - 2, 1)
    curve = CL.knn_error_curve(rows, ID, LABEL, "split", train, ID, LABEL, feats, classes, k_max)
    wide = curve.groupBy("k").pivot("split", ["train", "test"]).agg(F.first(F.col("wrong") / F.col("rows")))
    wide = saved(wide.select(F.col("k").cast("int").alias("k"), F.col("train").alias("train_error"),
                             F.col("test").alias("test_error")), "error-curve")
    best = wide.orderBy(F.col("test_error").asc_nulls_last(), "k").select("k").first()["k"]
    return wide.withColumn("chosen", F.col("k") == F.lit(best)).orderBy("k")


def chosen_k(spark, data_dir, rows: DataFrame | None = None) -> int:
    return int(knn_select_k(spark, data_dir, rows).where("chosen").first()["k"])


def decision_regions(spark: SparkSession, data_dir: str, model: str = "lda", resolution: int | None = None,
                     pad: float | None = None, k: int = 2) -> DataFrame:
    """Predicted class over a resolution x resolution grid spanning the train range padded by ``pad``."""
    resolution = resolution or (200 if model == "knn" else 100)
    pad = pad if pad is not None else (0.1 if model == "knn" else 1.0)
    rows = applicant_rows(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    b = train.agg(F.min("GPA").alias("a0"), F.max("GPA").alias("a1"),
                  F.min("GMAT").alias("b0"), F.max("GMAT").alias("b1")).first()
    lo_g, hi_g = float(b["a0"]) - pad, float(b["a1"]) + pad
    lo_m, hi_m = float(b["b0"]) - pad, float(b["b1"]) + pad
    step_g = (hi_g - lo_g) / (resolution - 1)
    step_m = (hi_m - lo_m) / (resolution - 1)
    grid = spark.range(resolution * resolution).select(
        F.col("id").alias("_gid"),
        (F.lit(lo_g) + (F.col("id") % resolution).cast("double") * F.lit(step_g)).alias("GPA"),
        (F.lit(lo_m) + F.floor(F.col("id") / resolution).cast("double") * F.lit(step_m)).alias("GMAT"))
    if model in ("lda", "qda"):
        fitted = CL.fit_discriminant(train, LABEL, FEATURES, model)
        pred = fitted.transform(grid, FEATURES)
    elif model == "knn":
        classes = class_list(train)
        feats = CL.standardized(train, FEATURES)
        neigh = CL.knn_neighbours(grid, "_gid", train, ID, LABEL, feats, k)
        pred = grid.join(CL.knn_votes(neigh, classes, k).withColumnRenamed("qid", "_gid"), "_gid")
    else:
        raise ValueError(f"unknown model {model!r}")
    return pred.select(F.col("GPA").alias("gpa"), F.col("GMAT").alias("gmat"), "prediction")


# ------------------------------------------------------------- metrics

def _all_classes(s: Scored) -> list[int]:
    """The model's classes and any class seen only among the scored rows (a class held out whole)."""
    return sorted(set(s.classes) | set(class_list(s.frame)))


def confusion_matrix(spark: SparkSession, data_dir: str, model: str = "lda") -> DataFrame:
    s = scored_model(spark, data_dir, model)
    return ME.confusion_counts(s.frame, LABEL, _all_classes(s))


def error_rates(spark: SparkSession, data_dir: str, model: str = "lda") -> DataFrame:
    return ME.error_rates(scored_model(spark, data_dir, model).frame, LABEL)


def sensitivity_specificity(spark: SparkSession, data_dir: str, model: str = "lda") -> DataFrame:
    s = scored_model(spark, data_dir, model)
    return ME.sensitivity_specificity(ME.confusion_counts(s.frame, LABEL, _all_classes(s)))


def classification_report(spark: SparkSession, data_dir: str, model: str = "lda") -> DataFrame:
    s = scored_model(spark, data_dir, model)
    return ME.classification_report(ME.confusion_counts(s.frame, LABEL, _all_classes(s)))


def roc_curve(spark: SparkSession, data_dir: str, model: str = "lda") -> DataFrame:
    s = scored_model(spark, data_dir, model)
    return ME.roc_curve(s.frame, LABEL, s.classes)


def roc_auc(spark: SparkSession, data_dir: str, model: str = "lda") -> DataFrame:
    s = scored_model(spark, data_dir, model)
    return ME.roc_auc(s.frame, LABEL, s.classes)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error rate and macro AUC per model and split; KNN uses the k chosen on the error curve."""
    rows = applicant_rows(spark, data_dir)
    k = chosen_k(spark, data_dir, rows)
    parts = []
    for name in ("lda", "qda", "knn"):
        s = scored_model(spark, data_dir, name, k, rows)
        err = ME.error_rates(s.frame, LABEL).select("split", "error_rate")
        auc = ME.roc_auc(s.frame, LABEL, s.classes).where(F.col("class").isNull()).select("split", "auc")
        parts.append(err.join(auc, "split").select(F.lit(name).alias("model"), "split", "error_rate", "auc"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per non-null class, largest first, ties by class."""
    return (read_extract(spark, data_dir, "applicants").where(F.col(LABEL).isNotNull())
            .groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), F.col(LABEL)))


def group_tail_split(spark: SparkSession, data_dir: str, k: int = TAIL) -> DataFrame:
    rows = read_extract(spark, data_dir, "applicants").dropDuplicates([ID])
    return FE.group_tail_split(rows, LABEL, ID, k).select(ID, LABEL, "split")


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 0, test_fraction: float = 0.3) -> DataFrame:
    rows = read_extract(spark, data_dir, "applicants").select(ID).distinct()
    return FE.seeded_split(rows, ID, seed, test_fraction)

"""Discriminant analysis, nearest neighbours and evaluation against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F


def labelled(spark, n=120, seed=7):
    rng = np.random.default_rng(seed)
    lab = rng.integers(1, 4, n)
    x = rng.normal(size=(n, 2)) + np.column_stack([lab * 1.0, -lab * 0.5])
    # repeated points make distance ties
    x[5] = x[6]
    rows = [(i, float(a), float(b), int(c)) for i, ((a, b), c) in enumerate(zip(x, lab))]
    return spark.createDataFrame(rows, "id long, a double, b double, label long"), x, lab


def test_class_held_out_whole_still_appears_in_the_confusion_grid(spark, tmp_path):
    from courtside.plans import admissions as AD
    rng = np.random.default_rng(15)
    rows = []
    for i in range(60):
        g = 1 + i % 2
        rows.append((i, float(2.5 + g * 0.4 + rng.normal(0, 0.1)), int(400 + g * 80 + rng.integers(0, 30)), "x", g))
    # made-up class 9 with only three applicants: all of them are held out as test rows
    rows += [(100 + j, 3.9, 700, "x", 9) for j in range(3)]
    spark.createDataFrame(rows, "APP_ID long, GPA double, GMAT long, De string, `Group` long") \
        .write.parquet(str(tmp_path / "applicants.parquet"))
    conf = AD.confusion_matrix(spark, str(tmp_path)).toPandas()
    assert set(conf.truth) == {1, 2, 9} and len(conf) == 3 * 9
    assert conf[(conf.split == "test") & (conf.truth == 9)].rows.sum() == 3
    rep = AD.classification_report(spark, str(tmp_path)).toPandas()
    assert "9" in set(rep.label)

"""Metrics, scaling and correlation against hand-worked and brute-force values."""

from __future__ import annotations

import itertools
import random

import pytest

from tarmac.learning import preprocessing as pre
from tarmac.operators import analysis, metrics


def _labelled(spark, cells):
    rows = [(lab, pred) for (lab, pred), n in cells.items() for _ in range(n)]
    return spark.createDataFrame(rows, "label int, prediction int")


@pytest.mark.parametrize("cells, expected", [
    ({(1, 1): 2, (1, 0): 2, (0, 1): 1, (0, 0): 5}, (0.7, 0.690110, 0.695238, 0.7)),
    ({(1, 0): 1, (0, 0): 3}, (0.75, 0.642857, 0.5625, 0.75)),
])
def test_weighted_metrics(spark, cells, expected):
    row = metrics.classification_metrics(_labelled(spark, cells)).first()
    got = (row.accuracy, row.f1, row.weighted_precision, row.weighted_recall)
    assert got == pytest.approx(expected, abs=1e-6)


def test_weighted_metrics_agree_with_mllib(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    rng = random.Random(7)
    rows = [(float(rng.random() < 0.3), float(rng.random() < 0.4)) for _ in range(500)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    ours = metrics.classification_metrics(df).first()
    for name, value in (("accuracy", ours.accuracy), ("f1", ours.f1),
                        ("weightedPrecision", ours.weighted_precision),
                        ("weightedRecall", ours.weighted_recall)):
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=name)
        assert value == pytest.approx(ev.evaluate(df), abs=1e-9)


def test_exact_auc_matches_pair_count(spark):
    rng = random.Random(3)
    rows = [(float(rng.randint(0, 20)), int(rng.random() < 0.35)) for _ in range(300)]
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    df = spark.createDataFrame(rows, "score double, label int")
    row = metrics.roc_auc(df, "score", "label").first()
    assert row.auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    assert (row.n_pos, row.n_neg) == (len(pos), len(neg))


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "score double, label int")
    assert metrics.roc_auc(df, "score", "label").first().auc is None
    assert metrics.roc_auc_binned(df, "score", "label").first().auc_binned is None


def test_scaler_divides_by_sample_std_without_centring(spark):
    from pyspark.ml.feature import VectorAssembler
    df = spark.createDataFrame([(1.0, 7.0, 2.0), (2.0, 7.0, 4.0), (3.0, 7.0, 9.0)], "a double, b double, c double")
    vec = VectorAssembler(inputCols=["a", "b", "c"], outputCol=pre.RAW_FEATURES).transform(df)
    model = pre.scaler().fit(vec)
    assert list(model.std.toArray()) == pytest.approx([1.0, 0.0, 3.605551], abs=1e-6)
    first = model.transform(vec).select(pre.as_array(pre.FEATURES)).first()[0]
    assert first == pytest.approx([1.0, 0.0, 0.5547], abs=1e-4)


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 7.0, 2.0), (2.0, 7.0, 4.0), (3.0, 7.0, 9.0)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.pearson for r in analysis.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "c")] == pytest.approx(0.970725, abs=1e-6) == got[("c", "a")]
    assert got[("a", "b")] is None and got[("b", "c")] is None
    assert got[("b", "b")] == 1.0


def test_indexer_orders_by_frequency_then_code(spark):
    df = spark.createDataFrame([(c,) for c in ["b", "b", "a", "a", "c", "c", "c", None]],
                               "Operating_Airline string")
    df = df.selectExpr("Operating_Airline", "'x' AS Origin", "'y' AS Dest")
    model = pre.category_indexer().fit(df.where("Operating_Airline IS NOT NULL"))
    probe = spark.createDataFrame([("c",), ("a",), ("b",), ("zz",), ("",), (None,)], "Operating_Airline string")
    probe = probe.selectExpr("Operating_Airline", "'x' AS Origin", "'y' AS Dest")
    got = [r[0] for r in model.transform(probe).select("Operating_Airline_idx").collect()]
    assert got == [0.0, 1.0, 2.0, 3.0, 3.0, 3.0]

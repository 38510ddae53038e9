"""Delay model: hold-out quality, saved and reloaded models, margins from the trees themselves."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tarmac.learning import classifier as clf
from tarmac.learning import preprocessing as pre
from tarmac.plans import analysis, cleaning, training


@pytest.fixture(scope="module")
def trained(spark, small):
    return training.train(spark, small)


def test_hold_out_metrics_obey_their_laws(spark, small, trained):
    r = trained.record
    assert r["weighted_recall"] == pytest.approx(r["accuracy"], abs=1e-12)
    for name in ("auc", "accuracy", "f1", "weighted_precision", "weighted_recall"):
        assert 0.0 <= r[name] <= 1.0
    assert r["n_test"] >= 1000 and r["auc"] >= 0.85 and r["accuracy"] >= 0.8
    split = analysis.keyed_split(spark, small)
    assert r["n_train"] == split.where("is_train").count()
    assert r["n_test"] == split.where("NOT is_train").count()


def test_reloaded_models_score_identically(spark, small, trained):
    before = {r.flight_id: (r.probability, r.prediction) for r in trained.test_scores(spark).collect()}
    after = {r.flight_id: (r.probability, r.prediction) for r in training.save_and_reload(spark, small).collect()}
    assert before == after


def test_saving_over_an_existing_path_fails_unless_asked(spark, trained, tmp_path):
    prep_path, model_path = str(tmp_path / "p"), str(tmp_path / "m")
    clf.save(trained.prep, trained.model, prep_path, model_path)
    with pytest.raises(Exception):
        clf.save(trained.prep, trained.model, prep_path, model_path)
    clf.save(trained.prep, trained.model, prep_path, model_path, overwrite=True)


def test_evaluating_saved_models_repeats_the_training_metrics(spark, small, trained):
    row = training.evaluate_saved_model(spark, small).first().asDict()
    for name, value in row.items():
        assert value == pytest.approx(trained.record[name], abs=1e-12), name


def test_margin_is_the_weighted_sum_of_tree_outputs(spark, trained):
    test_rows = trained.inputs(spark).where("NOT is_train").orderBy("flight_id").limit(15)
    scored = clf.score(test_rows, trained.prep, trained.model).select(
        pre.FEATURES, "margin", "probability", "prediction").collect()
    for row in scored:
        walk = sum(w * t.predict(row[pre.FEATURES])
                   for t, w in zip(trained.model.trees, trained.model.treeWeights))
        assert row.margin == pytest.approx(walk, abs=1e-9)
        assert row.probability == pytest.approx(1 / (1 + math.exp(-2 * walk)), abs=1e-12)
        assert row.prediction == (1.0 if walk > 0 else 0.0)


def test_tree_summary(spark, small, trained):
    trees = training.fitted_trees(spark, small).orderBy("tree_index").collect()
    assert [t.tree_index for t in trees] == list(range(100))
    assert trees[0].weight == 1.0 and all(t.weight == 0.1 for t in trees[1:])
    assert all(t.depth <= 6 and t.num_nodes % 2 == 1 and t.num_nodes <= 127 for t in trees)


def test_hour_divisor_travels_with_the_model(trained):
    statement = trained.prep.stages[0].getStatement()
    assert "/ 100" in statement


def test_clean_table_scores_equal_hold_out_scores(spark, small, trained):
    scored = training.score_clean_table(spark, small)
    held = trained.test_scores(spark).select("flight_id", "probability", "prediction")
    joined = scored.join(held, "flight_id")
    assert joined.count() == held.count()
    assert joined.where((scored.probability != held.probability) | (scored.prediction != held.prediction)).count() == 0
    assert scored.where((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0


def test_preprocessing_is_fitted_on_training_rows_only(spark, small, trained):
    vocab = trained.prep.stages[1].labelsArray
    train_codes = trained.inputs(spark).where("is_train").select("Origin").distinct().count()
    assert len(vocab[1]) == train_codes


def test_hold_out_scores_obey_their_laws(spark, small, trained):
    scores = training.hold_out_scores(spark, small)
    assert scores.where((F.col("probability") <= 0) | (F.col("probability") >= 1)).count() == 0
    assert scores.where((F.col("prediction") == 1.0) != (F.col("probability") > 0.5)).count() == 0


def test_literal_training_keeps_its_laws(spark, small):
    row = training.train_delay_model_literal(spark, small).first()
    n = analysis.keyed_split(spark, small).count()
    assert row.n_train + row.n_test == n
    assert abs(row.n_train / n - 0.8) <= 4 * math.sqrt(0.16 / n)
    assert row.auc >= 0.85 and row.weighted_recall == pytest.approx(row.accuracy, abs=1e-12)


def test_true_hour_training_saves_its_divisor(spark, small, trained):
    row = training.train_delay_model_true_hour(spark, small).first()
    assert (row.n_train, row.n_test) == (trained.record["n_train"], trained.record["n_test"])
    assert row.auc >= 0.85
    true_hour = training.trained_models(spark, small, hour_divisor=60)
    assert "/ 60" in true_hour.prep.stages[0].getStatement()


def test_scores_follow_a_replaced_table(spark, tiny, small, tmp_path):
    few = clf.BoostingSettings(max_iter=2)
    table = tmp_path / "flight_records.parquet"
    for source in (tiny, small):
        table.write_bytes(Path(source, "flight_records.parquet").read_bytes())
        spark.catalog.clearCache()
        scored = training.score_clean_table(spark, str(tmp_path), few)
        assert scored.count() == cleaning.clean_records(spark, source, columns=["ArrDelay"]).count()

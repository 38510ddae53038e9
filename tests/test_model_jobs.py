"""Jobs around the delay models: importance, delay in minutes, tuning and the whole workflow from CSV."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.learning import classifier as clf
from tarmac.learning import preprocessing as pre
from tarmac.plans import arrival_delay, cleaning, training, tuning, workflow

FEW = clf.BoostingSettings(max_iter=3, max_depth=3)


def test_split_gains_agree_with_a_single_tree(spark, tiny):
    one = training.trained_models(spark, tiny, settings=clf.BoostingSettings(max_iter=1, max_depth=4))
    gains = {r.slot: r.importance for r in clf.split_gains(spark, one.model_path).collect()}
    # With one tree, the library's own normalised importance is the same share.
    expected = one.model.featureImportances.toArray()
    assert [gains.get(slot, 0.0) for slot in range(len(pre.feature_slots()))] == pytest.approx(list(expected))


def test_forest_beats_the_mean(spark, small):
    predictions = arrival_delay.train_delay_minutes_model(spark, small, n_trees=5)
    mean = predictions.agg(F.avg("ArrDelay")).first()[0]
    row = predictions.agg(F.sum(F.pow(F.col("predicted") - F.col("ArrDelay"), 2)).alias("left"),
                          F.sum(F.pow(F.col("ArrDelay") - mean, 2)).alias("base"),
                          F.count_if(F.col("predicted").isNull()).alias("missing")).first()
    assert row.missing == 0 and row.left <= row.base / 2


def test_tuning_picks_the_highest_mean(spark, tiny):
    rows = tuning.tune_delay_model(spark, tiny, candidates=((2, 1), (3, 2))).collect()
    best = [r for r in rows if r.is_best]
    assert len(rows) == 2 and len(best) == 1
    assert best[0].mean_auc == max(r.mean_auc for r in rows) and 0 <= best[0].test_auc <= 1
    assert all(r.test_auc is None for r in rows if not r.is_best)


def test_tuning_fits_each_depth_once_a_fold(spark, tiny, monkeypatch):
    fitted, trees = [], tuning._trees
    monkeypatch.setattr(tuning, "_trees", lambda *candidate: fitted.append(candidate) or trees(*candidate))
    rows = tuning.tune_delay_model(spark, tiny, candidates=((2, 1), (2, 3), (2, 4))).collect()
    best = next((r.max_depth, r.rounds) for r in rows if r.is_best)
    assert fitted == [(2, 4)] * tuning.FOLDS + [best]


def test_first_trees_equal_a_shorter_fit(spark, tiny):
    data = training.model_rows(spark, tiny).cache()
    rows = pre.preprocessing().fit(data).transform(data).select("flight_id", pre.FEATURES, "delayed").cache()
    long, short = (clf.classifier(clf.BoostingSettings(max_iter=n, max_depth=3)).fit(rows) for n in (5, 2))
    margins = [m.transform(rows).select("flight_id", clf.margin()).orderBy("flight_id").collect()
               for m in (clf.first_trees(long, 2), short, long)]
    # Later tests look at the plan of the same rows, which must not come from this cache.
    rows.unpersist()
    data.unpersist()
    assert margins[0] == margins[1] != margins[2]


def test_workflow_scores_every_clean_row_once(spark, tiny, tmp_path):
    out = str(tmp_path / "run")
    columns = training.MODEL_INPUTS
    scored = workflow.flights_csv_to_predictions(spark, tiny, out, FEW)
    rows = sorted(map(str, scored.select(*columns).collect()))
    clean = cleaning.prepare_flights_from_csv(spark, tiny)
    types = scored.select(*columns).schema
    expected = clean.select(*(F.col(f.name).cast(f.dataType) for f in types))
    assert rows == sorted(map(str, expected.collect()))
    assert scored.where("prediction IS NULL").count() == 0
    # Called again, the finished run has nothing left to score.
    assert workflow.flights_csv_to_predictions(spark, tiny, out, FEW).count() == len(rows)

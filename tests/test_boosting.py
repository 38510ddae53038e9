"""Boosted trees against MLlib's own fit, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors

from tarmac.learning import boosting
from tarmac.learning import classifier as clf


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: a wide, a coarse and a constant feature, and labels that follow them with noise."""
    rng = np.random.default_rng(7)
    wide, coarse = rng.normal(size=3000), rng.integers(0, 5, 3000)
    late = wide + 0.3 * coarse + rng.normal(size=3000) > 1
    data = [(i, Vectors.dense(float(a), float(b), 1.0), int(y)) for i, (a, b, y) in enumerate(zip(wide, coarse, late))]
    return spark.createDataFrame(data, ["id", "features", "delayed"]).repartition(3).cache()


@pytest.mark.parametrize("block_rows", [500, 100_000])
def test_margins_equal_those_of_the_library_fit(rows, monkeypatch, block_rows):
    monkeypatch.setattr(boosting, "LINEAGE_ROUNDS", 3)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", block_rows)
    settings = clf.BoostingSettings(max_iter=8, max_depth=4)
    ours = clf.classifier(settings).fit(rows)
    plain = GBTClassifier(labelCol="delayed", maxIter=8, maxDepth=4, stepSize=0.1, maxBins=32, seed=42).fit(rows)
    found, expected = ([r[0] for r in m.transform(rows).orderBy("id").select(clf.margin()).collect()] for m in (ours, plain))
    assert found == pytest.approx(expected, abs=1e-9)
    assert [t.numNodes for t in ours.trees] == [t.numNodes for t in plain.trees]
    assert ours.featureImportances.toArray() == pytest.approx(plain.featureImportances.toArray(), abs=1e-6)


def test_training_rows_are_kept_as_one_byte_a_value(rows):
    blocks, cuts = boosting.binned(rows, "features", "delayed", 32, 42)
    kept = blocks.collect()
    assert sum(len(block.sign) for block in kept) == 3000
    assert sum(block.bins.nbytes for block in kept) == 3 * 3000
    assert [len(cut) for cut in cuts] == [31, 4, 0]


def test_other_labels_are_refused(rows):
    with pytest.raises(Exception, match="labels must be 0 or 1"):
        clf.classifier(clf.BoostingSettings(max_iter=1)).fit(rows.selectExpr("features", "delayed + 1 AS delayed"))


def test_features_are_added_up_together():
    n_bins = [12, 7, 32, 32, 32, 15, 29, 32, 32]
    groups = boosting.joint_groups(n_bins)
    assert len(groups) == 4 and sorted(f for group in groups for f in group) == list(range(9))
    rng = np.random.default_rng(3)
    bins = np.stack([rng.integers(0, n, 4000) for n in n_bins]).astype(np.uint8)
    block = boosting.Block(bins, rng.choice([-1, 1], 4000).astype(np.int8))
    count, total, squares = next(boosting.histograms([block, block], boosting.Tree.of_depth(2), 0, n_bins))
    for feature, column in enumerate(bins):
        assert (count[feature, 0] == 2 * np.bincount(column, minlength=32)).all()
        assert (total[feature, 0] == 2 * np.bincount(column, block.sign, 32)).all()
    assert (squares == count).all()


def test_below_the_root_only_the_smaller_side_of_a_split_is_added_up():
    n_bins, rng = [12, 32, 32], np.random.default_rng(5)
    bins = np.stack([rng.integers(0, n, 4000) for n in n_bins]).astype(np.uint8)
    block = boosting.Block(bins, rng.choice([-1, 1], 4000).astype(np.int8), rng.normal(size=4000))
    passes = []

    def add_up(tree, level):
        full = next(boosting.histograms([block], tree, level, n_bins))
        if level:
            part = next(boosting.histograms([block], tree, level, n_bins, smaller=True))
            both = boosting.both_sides(passes[-1][0], part, tree.smaller_is_right(level - 1))
            assert both == pytest.approx(full, abs=1e-8)
            passes.append((full, part[0, 0].sum()))
        else:
            passes.append((full, 4000))
        return full

    tree = boosting.grow(add_up, 4)
    assert tree.is_split[1:8].all()
    assert [counted <= 2000 for _, counted in passes] == [False, True, True, True]


def test_a_small_table_takes_no_pass_for_each_level(rows):
    seen = rows.sparkSession.sparkContext
    seen.setJobGroup("small-fit", "fit of a small table")
    try:
        clf.classifier(clf.BoostingSettings(max_iter=20)).fit(rows)
        assert len(seen.statusTracker().getJobIdsForGroup("small-fit")) < 20
    finally:
        seen.setLocalProperty("spark.jobGroup.id", None)

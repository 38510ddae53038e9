"""Choose the late-arrival classifier's tree depth and number of rounds by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.learning import classifier as clf
from tarmac.learning import preprocessing as pre
from tarmac.operators.metrics import area_under_roc, class_counts
from tarmac.operators.splits import key_hash
from tarmac.plans.analysis import SPLIT_SEED
from tarmac.plans.training import model_input
from tarmac.schema import FLIGHT_KEY, LABEL
from tarmac.workspace import run_folder

#: (tree depth, boosting rounds), fewest rounds first and then lowest depth: the first of equals wins.
CANDIDATES = ((4, 20), (6, 20), (4, 50), (6, 50), (4, 100), (6, 100))
FOLDS = 3


def tune_delay_model(spark: SparkSession, tables_dir: str, candidates: Sequence[tuple[int, int]] = CANDIDATES,
                     parallelism: int = 6) -> DataFrame:
    """Mean ROC area of every candidate over the folds, and the best one's area on the test rows.

    Each fold is scored by models, preprocessing included, that were fitted to
    the other folds. A fold with one class is skipped. Candidates of one depth
    are the beginnings of one ensemble, so only the longest is fitted. The best
    candidate is fitted again to all training rows and saved. ``parallelism`` is
    the number of classifiers fitted at a time.
    """
    out = run_folder(spark, "tune_delay_model")
    data = model_input(spark, tables_dir, out)
    train_rows = data.where("is_train").withColumn("fold", key_hash(FLIGHT_KEY, SPLIT_SEED) % FOLDS)

    rounds_of = {depth: sorted({rounds for d, rounds in candidates if d == depth}) for depth, _ in candidates}
    tasks = []
    for fold in range(FOLDS):
        held = train_rows.where(F.col("fold") == fold)
        counts = class_counts(held, LABEL)
        rest = train_rows.where(F.col("fold") != fold)
        if min(counts) > 0 and not rest.isEmpty():
            prep = pre.preprocessing().fit(rest)
            tasks += [(depth, prep.transform(rest), prep.transform(held), counts) for depth in rounds_of]

    @inheritable_thread_target(spark)
    def areas(task: tuple) -> list[tuple[tuple[int, int], float]]:
        depth, rest, held, counts = task
        longest = _trees(depth, rounds_of[depth][-1]).fit(rest.select(pre.FEATURES, LABEL))
        found = []
        for rounds in rounds_of[depth]:
            scored = clf.first_trees(longest, rounds).transform(held).withColumn("margin", clf.margin())
            found.append(((depth, rounds), area_under_roc(scored, "margin", LABEL, counts=counts)))
        return found

    # The longest fits go first, so that none is left to run alone at the end.
    tasks.sort(key=lambda task: -task[0] * rounds_of[task[0]][-1])
    with ThreadPool(parallelism) as pool:
        scores = [score for found in pool.map(areas, tasks, chunksize=1) for score in found]
    means = {}
    for candidate in candidates:
        found = sorted(value for name, value in scores if name == candidate)
        means[candidate] = sum(found) / len(found) if found else None
    best = max(candidates, key=lambda c: -1.0 if means[c] is None else means[c])

    test_area = None
    if not train_rows.isEmpty():
        prep = pre.preprocessing().fit(train_rows)
        model = _trees(*best).fit(prep.transform(train_rows).select(pre.FEATURES, LABEL))
        clf.save(prep, model, f"{out}/preprocessing", f"{out}/classifier")
        test_area = area_under_roc(clf.score(data.where("NOT is_train"), prep, model), "margin", LABEL)
    rows = [(*c, means[c], c == best, test_area if c == best else None) for c in candidates]
    return spark.createDataFrame(
        rows, "max_depth int, rounds int, mean_auc double, is_best boolean, test_auc double")


def _trees(depth: int, rounds: int):
    return clf.classifier(clf.BoostingSettings(max_iter=rounds, max_depth=depth))

"""Delay-model jobs: preprocessing, training, evaluation, saving and batch scoring.

Training follows the cleaning job: the clean rows get the 0/1 label (more
than 25 minutes late) and a keyed 80/20 split, the model input is written
once, preprocessing is fitted on training rows only and gradient-boosted
trees are fitted with a fixed seed. Models, scored hold-out rows and metrics
go to the model store, from which the scoring jobs load them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.features import delay_label
from tarmac.learning import classifier as clf
from tarmac.learning import preprocessing as pre
from tarmac.learning import store
from tarmac.operators import metrics
from tarmac.operators.splits import keyed_split_flag
from tarmac.plans.analysis import SPLIT_SEED, TRAIN_FRACTION
from tarmac.plans.cleaning import clean_records
from tarmac.schema import CATEGORY_FEATURES, FLIGHT_KEY, LABEL
from tarmac.workspace import run_folder, table_path

MODEL_INPUTS = ("Month", "DayOfWeek", "CRSDepTime", "Distance", "DepDelay",
                "Operating_Airline", "Origin", "Dest")
METRICS_DDL = ("auc double, accuracy double, f1 double, weighted_precision double, "
               "weighted_recall double, n_train bigint, n_test bigint")


def model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean model inputs with label and keyed split flag, for jobs that read them once.

    The flag depends on the flight's key alone, so a filter on it runs before
    the rows are shuffled for deduplication.
    """
    clean = clean_records(spark, tables_dir, columns=[*MODEL_INPUTS, "ArrDelay"])
    return clean.select(
        FLIGHT_KEY, *MODEL_INPUTS, delay_label("ArrDelay").alias(LABEL),
        keyed_split_flag(FLIGHT_KEY, SPLIT_SEED, TRAIN_FRACTION).alias("is_train"))


def model_input(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write :func:`model_rows` once and return the written table.

    Fitting makes several passes over its input; reading a written table keeps
    those passes from repeating the deduplicating shuffle and gives stable
    partitions for seeded sampling.
    """
    return _written(model_rows(spark, tables_dir), f"{out}/model_input")


def _written(data: DataFrame, path: str) -> DataFrame:
    data.write.mode("errorifexists").parquet(path)
    return data.sparkSession.read.parquet(path)


@dataclass
class TrainedModels:
    """A trained model pair with the run folder it lives in and its hold-out metrics."""

    run: str
    prep: PipelineModel
    model: GBTClassificationModel
    record: dict

    @property
    def prep_path(self) -> str:
        return f"{self.run}/preprocessing"

    @property
    def model_path(self) -> str:
        return f"{self.run}/classifier"

    def inputs(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.run}/model_input")

    def test_scores(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.run}/test_scores")


def evaluate(scores: DataFrame) -> dict:
    """Hold-out metrics from scored rows: exact ROC area of the margin and weighted metrics."""
    auc = metrics.area_under_roc(scores, "margin", LABEL, num_bins=0)
    row = metrics.classification_metrics(scores, LABEL, "prediction").first().asDict()
    return dict(row, auc=auc)


#: Raise when the features or the label are computed differently: older models are then not reused.
FEATURE_VERSION = 2


def _key(spark: SparkSession, tables_dir: str, hour_divisor: int, settings: clf.BoostingSettings) -> str:
    """Names the models fitted to the table's present files with these settings."""
    location = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = (spark.read.parquet(table_path(tables_dir, "flight_records")).select(file.alias("file")).distinct()
             .agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first())
    return store.store_key(location.rstrip("/"), *files, hour_divisor, settings.tag(), FEATURE_VERSION)


def train(spark: SparkSession, tables_dir: str, hour_divisor: int = 100,
          settings: clf.BoostingSettings = clf.BoostingSettings(), base: str | None = None) -> TrainedModels:
    """Train, evaluate on the hold-out rows, save both models and register the run."""
    key = _key(spark, tables_dir, hour_divisor, settings)
    run = store.new_run(spark, key, base)
    trained = fit_and_evaluate(model_input(spark, tables_dir, run), run, hour_divisor, settings)
    store.register(spark, key, trained.record, base)
    return trained


def fit_and_evaluate(data: DataFrame, run: str, hour_divisor: int = 100,
                     settings: clf.BoostingSettings = clf.BoostingSettings()) -> TrainedModels:
    """Fit both models to the training rows of written model inputs, save them and score the test rows.

    ``data`` holds the model inputs, the label and ``is_train``; the models and
    the test scores go to ``run``.
    """
    train_rows = data.where(F.col("is_train"))
    test_rows = data.where(~F.col("is_train"))

    prep = pre.preprocessing(hour_divisor).fit(train_rows)
    model = clf.classifier(settings).fit(prep.transform(train_rows).select(pre.FEATURES, LABEL))
    clf.save(prep, model, f"{run}/preprocessing", f"{run}/classifier")

    key = [FLIGHT_KEY] if FLIGHT_KEY in data.columns else []
    scores = _written(clf.score(test_rows, prep, model).select(
        *key, LABEL, "margin", "probability", "prediction"), f"{run}/test_scores")
    counts = data.agg(F.count_if(F.col("is_train")).alias("n_train"),
                      F.count_if(~F.col("is_train")).alias("n_test")).first()
    record = dict(evaluate(scores), n_train=int(counts["n_train"]), n_test=int(counts["n_test"]),
                  run=run, hour_divisor=hour_divisor)
    return TrainedModels(run, prep, model, record)


# Loaded model pairs by Spark application and run folder. Run folders are
# written once and never changed, so a pair loaded by a running application
# stays valid; a new application loads its own.
_LOADED: dict[tuple[str, str], tuple[PipelineModel, GBTClassificationModel]] = {}


def trained_models(spark: SparkSession, tables_dir: str, hour_divisor: int = 100,
                   settings: clf.BoostingSettings = clf.BoostingSettings(),
                   base: str | None = None) -> TrainedModels:
    """The newest registered models for this data and settings, training them if none exist."""
    record = store.latest(spark, _key(spark, tables_dir, hour_divisor, settings), base)
    app = spark.sparkContext.applicationId
    if record is None:
        trained = train(spark, tables_dir, hour_divisor, settings, base)
        _LOADED[(app, trained.run)] = (trained.prep, trained.model)
        return trained
    run = record["run"]
    if (app, run) not in _LOADED:
        _LOADED[(app, run)] = clf.load(f"{run}/preprocessing", f"{run}/classifier")
    prep, model = _LOADED[(app, run)]
    return TrainedModels(run, prep, model, record)


def _metrics_frame(spark: SparkSession, record: dict) -> DataFrame:
    fields = [part.split()[0] for part in METRICS_DDL.split(", ")]
    return spark.createDataFrame([tuple(record[f] for f in fields)], METRICS_DDL)


def train_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the delay classifier, save both models and return the hold-out metrics."""
    return _metrics_frame(spark, train(spark, tables_dir).record)


def train_delay_model_true_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`train_delay_model` with the true departure hour (divisor 60) saved in the model."""
    return _metrics_frame(spark, train(spark, tables_dir, hour_divisor=60).record)


def train_delay_model_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train in the literal order: preprocessing on all rows, then a random split, unseeded trees.

    The prepared table is written before splitting, so the seeded random split
    runs over stable partitions and its two sides are disjoint and complete.
    """
    run = run_folder(spark, "train_delay_model_literal")
    data = model_input(spark, tables_dir, run).drop("is_train")
    prep = pre.preprocessing(100).fit(data)
    prep.transform(data).select(FLIGHT_KEY, pre.FEATURES, LABEL).write.parquet(f"{run}/prepared")
    prepared = spark.read.parquet(f"{run}/prepared")
    train_rows, test_rows = prepared.randomSplit([TRAIN_FRACTION, 1 - TRAIN_FRACTION], seed=SPLIT_SEED)
    model = clf.classifier(clf.BoostingSettings(seed=None)).fit(train_rows)
    clf.save(prep, model, f"{run}/preprocessing", f"{run}/classifier")
    scored = model.transform(test_rows).withColumns({
        "margin": clf.margin(), "probability": clf.delay_probability()})
    scored = scored.select(FLIGHT_KEY, LABEL, "margin", "probability", "prediction")
    scored.write.parquet(f"{run}/test_scores")
    scores = spark.read.parquet(f"{run}/test_scores")
    n_test = scores.count()
    n_total = prepared.count()
    record = dict(evaluate(scores), n_train=n_total - n_test, n_test=n_test)
    return _metrics_frame(spark, record)


def evaluate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the saved models and recompute the hold-out metrics on the test rows."""
    trained = trained_models(spark, tables_dir)
    prep, model = clf.load(trained.prep_path, trained.model_path)
    out = run_folder(spark, "evaluate_saved_model")
    test_rows = model_rows(spark, tables_dir).where(~F.col("is_train"))
    clf.score(test_rows, prep, model).select(LABEL, "margin", "prediction").write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    record = dict(evaluate(scores), n_train=trained.record["n_train"], n_test=trained.record["n_test"])
    return _metrics_frame(spark, record)


def fitted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the delay classifier; one row per boosted tree: index, weight, depth, nodes."""
    return clf.tree_summary(spark, train(spark, tables_dir).model)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each model input in what the saved classifier's splits gain; 0 for an unused input."""
    trained = trained_models(spark, tables_dir)
    slots = spark.createDataFrame(list(enumerate(pre.feature_slots())), "slot int, feature string")
    return (slots.join(clf.split_gains(spark, trained.model_path), "slot", "left")
            .select("slot", "feature", F.coalesce("importance", F.lit(0.0)).alias("importance")))


def hold_out_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin, probability and prediction for every held-out flight."""
    trained = trained_models(spark, tables_dir)
    test_rows = model_rows(spark, tables_dir).where(~F.col("is_train"))
    return clf.score(test_rows, trained.prep, trained.model).select(
        FLIGHT_KEY, "margin", "probability", "prediction")


def save_and_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the model pair to two new paths, load it back and score the test rows."""
    trained = trained_models(spark, tables_dir)
    out = run_folder(spark, "save_and_reload_models")
    prep_path, model_path = f"{out}/preprocessing", f"{out}/classifier"
    clf.save(trained.prep, trained.model, prep_path, model_path)
    prep, model = clf.load(prep_path, model_path)
    test_rows = model_rows(spark, tables_dir).where(~F.col("is_train"))
    return clf.score(test_rows, prep, model).select(FLIGHT_KEY, "probability", "prediction")


def score_clean_table(spark: SparkSession, tables_dir: str,
                      settings: clf.BoostingSettings = clf.BoostingSettings()) -> DataFrame:
    """Load the saved models, score every clean flight and write the scored table."""
    trained = trained_models(spark, tables_dir, settings=settings)
    prep, model = clf.load(trained.prep_path, trained.model_path)
    out = run_folder(spark, "score_clean_table")
    scored = clf.score(model_rows(spark, tables_dir), prep, model).select(FLIGHT_KEY, "probability", "prediction")
    scored.write.parquet(f"{out}/scored")
    return spark.read.parquet(f"{out}/scored")


def fitted_preprocessing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preprocessing fitted on training rows, saved, and applied to every clean flight."""
    out = run_folder(spark, "fit_preprocessing")
    data = model_input(spark, tables_dir, out)
    fitted = pre.preprocessing(100).fit(data.where("is_train"))
    fitted.save(f"{out}/preprocessing")
    return fitted.transform(data).select(
        FLIGHT_KEY, "is_train", pre.as_array(pre.FEATURES).alias("features"))


def _fit_all(spark: SparkSession, tables_dir: str, job: str, stages: list) -> tuple[DataFrame, PipelineModel]:
    data = model_input(spark, tables_dir, run_folder(spark, job))
    model = Pipeline(stages=stages).fit(data)
    return data, model


def category_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier, origin and destination indexes fitted on all clean flights."""
    data, model = _fit_all(spark, tables_dir, "index_categories", [pre.category_indexer()])
    return model.transform(data).select(FLIGHT_KEY, *pre.index_columns())


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier and airport code with its row count and index."""
    return pre.category_vocabulary(clean_records(spark, tables_dir, columns=list(CATEGORY_FEATURES)))


def assembled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine unscaled model inputs of each clean flight as one ordered array."""
    stages = [pre.hour_stage(100), pre.category_indexer(), pre.assembler()]
    data, model = _fit_all(spark, tables_dir, "assemble_features", stages)
    return model.transform(data).select(FLIGHT_KEY, pre.as_array(pre.RAW_FEATURES).alias("features_raw"))


def scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model inputs divided by their standard deviations over all clean flights."""
    data, model = _fit_all(spark, tables_dir, "scale_features", pre.preprocessing(100).getStages())
    return model.transform(data).select(FLIGHT_KEY, pre.as_array(pre.FEATURES).alias("features"))


def feature_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-slot standard deviations the scaler fits over all clean flights."""
    _, model = _fit_all(spark, tables_dir, "feature_std", pre.preprocessing(100).getStages())
    rows = [(i, name, std) for i, (name, std) in enumerate(zip(pre.feature_slots(), pre.scaler_std(model)))]
    return spark.createDataFrame(rows, "slot int, feature string, std double")

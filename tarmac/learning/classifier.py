"""Gradient-boosted tree classifier for late arrivals: fit, score, save, load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.learning.boosting import BoostedTrees
from tarmac.learning.preprocessing import FEATURES, as_array
from tarmac.schema import LABEL


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting parameters: logistic loss, variance impurity and no subsampling are MLlib's defaults."""

    max_iter: int = 100
    max_depth: int = 6
    step_size: float = 0.1
    max_bins: int = 32
    seed: int | None = 42

    def tag(self) -> str:
        return f"it{self.max_iter}-d{self.max_depth}-s{self.step_size}-b{self.max_bins}-seed{self.seed}"


def classifier(settings: BoostingSettings = BoostingSettings(), label: str = LABEL) -> BoostedTrees:
    """An unfitted classifier with the given settings (``seed=None`` leaves the default)."""
    params = dict(labelCol=label, featuresCol=FEATURES, maxIter=settings.max_iter,
                  maxDepth=settings.max_depth, stepSize=settings.step_size, maxBins=settings.max_bins,
                  lossType="logistic", impurity="variance", subsamplingRate=1.0,
                  featureSubsetStrategy="all", minInstancesPerNode=1)
    if settings.seed is not None:
        params["seed"] = settings.seed
    return BoostedTrees(**params)


def first_trees(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The classifier as it stood after its first ``rounds`` boosting rounds.

    Boosting never changes earlier trees, so this equals a classifier fitted
    with that many rounds. Column names are the defaults.
    """
    jvm, array = SparkContext.getOrCreate()._jvm, JavaWrapper._new_java_array
    trees = array([tree._java_obj for tree in model.trees[:rounds]], jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel)
    return GBTClassificationModel(jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        f"{model.uid}_{rounds}", trees, array(model.treeWeights[:rounds], jvm.double)))


def margin() -> Column:
    """The ensemble margin m (rawPrediction is [-m, m])."""
    return as_array("rawPrediction")[1]


def delay_probability() -> Column:
    """P(delayed) = 1 / (1 + exp(-2m))."""
    return as_array("probability")[1]


def score(df: DataFrame, prep: PipelineModel, model: GBTClassificationModel) -> DataFrame:
    """Apply preprocessing and classifier; adds margin, probability and prediction.

    Works on batch and streaming frames alike; both models are plain plan
    fragments, loaded once by the caller.
    """
    scored = model.transform(prep.transform(df))
    return scored.withColumns({
        "margin": margin(), "probability": delay_probability(),
        "prediction": F.col("prediction").cast("double"),
    })


def tree_summary(spark: SparkSession, model: GBTClassificationModel) -> DataFrame:
    """One row per tree: index, weight, depth and node count."""
    rows = [(i, float(w), int(t.depth), int(t.numNodes))
            for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))]
    return spark.createDataFrame(rows, "tree_index int, weight double, depth int, num_nodes int")


def split_gains(spark: SparkSession, model_path: str) -> DataFrame:
    """Share of each feature slot in the total gain of a saved model's splits (``slot``, ``importance``).

    A split's gain is its fall in impurity times the training rows that reach
    it. Slots without a split are left out.
    """
    node = F.col("nodeData")
    splits = spark.read.parquet(f"{model_path}/data").where(node["leftChild"] >= 0)
    gains = splits.groupBy(node["split"]["featureIndex"].alias("slot")).agg(
        F.sum(node["gain"] * node["rawCount"]).alias("gain"))
    total = gains.agg(F.sum("gain")).first()[0]
    return gains.select("slot", (F.col("gain") / F.lit(total)).alias("importance"))


def save(prep: PipelineModel, model: GBTClassificationModel, prep_path: str, model_path: str,
         overwrite: bool = False) -> None:
    """Save preprocessing and classifier separately; an existing path fails unless ``overwrite``."""
    for fitted, path in ((prep, prep_path), (model, model_path)):
        writer = fitted.write()
        if overwrite:
            writer = writer.overwrite()
        writer.save(path)


def load(prep_path: str, model_path: str) -> tuple[PipelineModel, GBTClassificationModel]:
    """Load a saved preprocessing model and classifier."""
    return PipelineModel.load(prep_path), GBTClassificationModel.load(model_path)

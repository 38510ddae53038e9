"""Estimate how many minutes late a flight arrives, with a regression forest."""

from __future__ import annotations

import logging

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.learning.preprocessing import FEATURES, preprocessing
from tarmac.operators.splits import keyed_split_flag
from tarmac.plans.analysis import SPLIT_SEED, TRAIN_FRACTION
from tarmac.plans.cleaning import clean_records
from tarmac.plans.training import MODEL_INPUTS
from tarmac.schema import FLIGHT_KEY
from tarmac.workspace import run_folder

log = logging.getLogger(__name__)


def train_delay_minutes_model(spark: SparkSession, tables_dir: str, n_trees: int = 20, max_depth: int = 8,
                              seed: int = 42) -> DataFrame:
    """Actual and predicted arrival delay of every test flight.

    Delays are corrected for midnight crossings. Both models, the test rows'
    predictions and their root mean squared error (``report``) are written to
    the run's folder. Carriers and airports not seen in training are scored too.
    """
    out = run_folder(spark, "train_delay_minutes_model")
    clean = clean_records(spark, tables_dir, wrap=True, columns=[*MODEL_INPUTS, "ArrDelay"])
    is_train = keyed_split_flag(FLIGHT_KEY, SPLIT_SEED, TRAIN_FRACTION)
    clean.withColumn("is_train", is_train).write.parquet(f"{out}/model_input")
    data = spark.read.parquet(f"{out}/model_input")
    train_rows = data.where("is_train")

    prep = preprocessing().fit(train_rows)
    # Every split may use every input, as one of them (the departure delay) tells most.
    forest = RandomForestRegressor(featuresCol=FEATURES, labelCol="ArrDelay", predictionCol="predicted",
                                   numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="all", seed=seed)
    model = forest.fit(prep.transform(train_rows).select(FEATURES, "ArrDelay"))
    prep.save(f"{out}/preprocessing")
    model.save(f"{out}/forest")

    scored = model.transform(prep.transform(data.where("NOT is_train")))
    scored.select(FLIGHT_KEY, "ArrDelay", "predicted").write.parquet(f"{out}/test_predictions")
    predictions = spark.read.parquet(f"{out}/test_predictions")
    error = F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("ArrDelay"), 2)))
    report = predictions.agg(error.alias("rmse"), F.count("*").alias("n_test"))
    report.write.json(f"{out}/report")
    log.info("arrival delay model: %s -> %s", spark.read.json(f"{out}/report").first(), out)
    return predictions

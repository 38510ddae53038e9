"""The whole way from raw CSV export files to streamed predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.features import delay_label
from tarmac.functions.messages import encode_json
from tarmac.learning import classifier as clf
from tarmac.operators.analysis import correlation_matrix, delays_by_weekday
from tarmac.plans.analysis import SPLIT_SEED, TRAIN_FRACTION
from tarmac.plans.cleaning import export_files, run_prepare
from tarmac.plans.training import METRICS_DDL, MODEL_INPUTS, fit_and_evaluate
from tarmac.schema import LABEL, MESSAGE_FIELDS
from tarmac.sources.csv_files import read_csv
from tarmac.sources.topic import is_published, publish, subscribe_text
from tarmac.streaming.jobs import LANDED_FILES_PER_BATCH, run_file_sink
from tarmac.streaming.scoring import raw_text, score_messages
from tarmac.workspace import run_folder


def flights_csv_to_predictions(spark: SparkSession, tables_dir: str, out: str | None = None,
                               settings: clf.BoostingSettings = clf.BoostingSettings()) -> DataFrame:
    """Clean, analyse, train, publish and score the flights of the CSV export files.

    One row per clean flight: its model inputs, whether it was late, and the
    streamed prediction. Where ``out`` holds a run that was stopped while
    scoring, scoring continues from its checkpoint. A run that was stopped
    earlier starts again in a new folder.
    """
    out = out or run_folder(spark, "flights_csv_to_predictions")
    if not is_published(spark, f"{out}/topic"):
        prepare_csv(spark, export_files(spark, tables_dir, out), out)
        analyse_run(spark, out)
        train_run(spark, out, settings)
        publish_run(spark, out)
    return score_published(spark, out)


def prepare_csv(spark: SparkSession, csv: str, out: str) -> DataFrame:
    """Clean raw CSV files into the run folder ``out``, which the steps below read and add to."""
    return run_prepare(spark, read_csv(spark, csv, infer_types=True), out, key=None, unnamed=True).clean


def clean_rows(spark: SparkSession, out: str) -> DataFrame:
    """The clean CSV folder of a run, with the types it was written from."""
    schema = spark.read.parquet(f"{out}/clean_table").schema
    return read_csv(spark, f"{out}/clean_dataset", keep_empty_strings=True, schema=schema)


def analyse_run(spark: SparkSession, out: str) -> DataFrame:
    """Write a run's correlation matrix and late arrivals per weekday; returns the latter."""
    clean = clean_rows(spark, out)
    correlation_matrix(clean).write.parquet(f"{out}/correlation_matrix")
    delays_by_weekday(clean).write.parquet(f"{out}/delays_by_weekday")
    return spark.read.parquet(f"{out}/delays_by_weekday").orderBy("day_of_week")


def train_run(spark: SparkSession, out: str, settings: clf.BoostingSettings = clf.BoostingSettings()) -> DataFrame:
    """Train and save a run's models; writes and returns their hold-out metrics.

    Clean rows from CSV files have no key, so the training rows are drawn at
    random; the draw is written with them.
    """
    clean_rows(spark, out).select(*MODEL_INPUTS, delay_label("ArrDelay").alias(LABEL),
                 (F.rand(SPLIT_SEED) < TRAIN_FRACTION).alias("is_train")).write.parquet(f"{out}/model_input")
    record = fit_and_evaluate(spark.read.parquet(f"{out}/model_input"), out, settings=settings).record
    names = [field.split()[0] for field in METRICS_DDL.split(", ")]
    metrics = spark.createDataFrame([tuple(record[name] for name in names)], METRICS_DDL)
    metrics.write.json(f"{out}/metrics")
    return metrics


def publish_run(spark: SparkSession, out: str, **broker: str) -> DataFrame:
    """Publish every clean row of a run as one message, to a broker's topic if given, else to a folder of the run."""
    clean = clean_rows(spark, out)
    messages = clean.select(encode_json(clean.columns).alias("payload"))
    publish(messages, **(broker or {"folder": f"{out}/topic"}))
    return messages


def score_published(spark: SparkSession, out: str) -> DataFrame:
    """Score the messages of a run as a stream, continuing where an earlier call was stopped.

    The sink takes each message exactly once, so equal flights stay apart.
    """
    prep, model = clf.load(f"{out}/preprocessing", f"{out}/classifier")
    # The values as sent: a rejected message has no coerced ones.
    sent = {f"sent_{name}": raw_text(name) for name, _, _ in MESSAGE_FIELDS}
    stream = subscribe_text(spark, f"{out}/topic", LANDED_FILES_PER_BATCH)
    scored = score_messages(stream, prep, model, [], extra={**sent, "sent_ArrDelay": raw_text("ArrDelay")})
    return spark.read.parquet(run_file_sink(scored.select(
        *(F.col(f"sent_{name}").try_cast(kind).alias(name) for name, kind, _ in MESSAGE_FIELDS),
        delay_label(F.col("sent_ArrDelay").try_cast("double")).alias(LABEL), "prediction", "label"), out))

"""Analysis and feature jobs over the clean flight table of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.features import (
    delay_label,
    departure_hour,
    holiday_flag,
    summer_flag,
    time_of_day,
)
from tarmac.functions.messages import producer_line
from tarmac.operators import analysis as ops
from tarmac.operators.splits import keyed_split_flag, random_split
from tarmac.plans.cleaning import clean_records, lowest_flights, raw_records, run_prepare
from tarmac.schema import ANALYSIS_CATEGORIES, CORRELATION_COLUMNS, FLIGHT_KEY, LABEL
from tarmac.sources.csv_files import read_csv
from tarmac.workspace import run_folder

SPLIT_SEED = 42
TRAIN_FRACTION = 0.8
# Clean columns the training table is built from.
TRAINING_COLUMNS = ["Month", "DayOfWeek", "CRSDepTime", "Distance", "DepDelay",
                    "Operating_Airline", "Origin", "Dest", "ArrDelay"]


def late_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean flights that arrived more than 15 minutes late."""
    return ops.filter_delayed(clean_records(spark, tables_dir))


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean flights per training label (delayed: more than 25 minutes late)."""
    return ops.class_balance(clean_records(spark, tables_dir, columns=["ArrDelay"]))


def late_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late arrivals (over 15 minutes) per weekday, with the weekday's name."""
    return ops.delays_by_weekday(clean_records(spark, tables_dir, columns=["DayOfWeek", "ArrDelay"]))


def late_by_weekday_wrapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late arrivals per weekday with midnight-corrected delays."""
    clean = clean_records(spark, tables_dir, wrap=True, columns=["DayOfWeek", "ArrDelay"])
    return ops.delays_by_weekday(clean)


def numeric_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation matrix of the twenty clean numeric columns, long form."""
    return ops.correlation_matrix(clean_records(spark, tables_dir, columns=list(CORRELATION_COLUMNS)))


def numeric_correlations_wrapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation matrix with midnight-corrected delays."""
    clean = clean_records(spark, tables_dir, wrap=True, columns=list(CORRELATION_COLUMNS))
    return ops.correlation_matrix(clean)


def late_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, late arrivals and late share per carrier, code-share brand, origin and destination."""
    clean = clean_records(spark, tables_dir, columns=[*ANALYSIS_CATEGORIES, "ArrDelay"])
    return ops.delays_by_category(clean, ANALYSIS_CATEGORIES)


def midnight_distortion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean flights whose delays change under the midnight correction."""
    clean = clean_records(spark, tables_dir, columns=["DepDelay", "ArrDelay"])
    return ops.midnight_distortion_count(clean)


def analyse_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis job: clean CSV folder in, correlation matrix and weekday counts out.

    Runs the cleaning job, reads its CSV folder back with inferred types,
    writes the correlation matrix and the weekday counts as Parquet next to it
    and returns the weekday counts. The columns that both need are written
    with their types first, so the text is parsed once for them.
    """
    out = run_folder(spark, "analyse_flights")
    prepared = run_prepare(spark, raw_records(spark, tables_dir), out)
    parsed = read_csv(spark, prepared.clean_csv, infer_types=True, keep_empty_strings=True)
    # Columns of an empty folder are inferred as text.
    numeric = [F.col(c).cast(prepared.clean.schema[c].dataType).alias(c) for c in CORRELATION_COLUMNS]
    parsed.select(*numeric).write.parquet(f"{out}/numeric_columns")
    clean = spark.read.parquet(f"{out}/numeric_columns")
    ops.correlation_matrix(clean).write.parquet(f"{out}/correlation_matrix")
    ops.delays_by_weekday(clean).write.parquet(f"{out}/delays_by_weekday")
    return spark.read.parquet(f"{out}/delays_by_weekday").orderBy("day_of_week")


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean flight's arrival delay and 0/1 delay label."""
    return clean_records(spark, tables_dir, columns=["ArrDelay"]).select(
        FLIGHT_KEY, "ArrDelay", delay_label("ArrDelay").alias(LABEL))


def model_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's hour feature: minute clock divided by 100, rounded down."""
    return clean_records(spark, tables_dir, columns=["CRSDepTime"]).select(
        FLIGHT_KEY, "CRSDepTime", departure_hour("CRSDepTime", 100).alias("hour"))


def true_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The true scheduled departure hour: minute clock divided by 60, rounded down."""
    return clean_records(spark, tables_dir, columns=["CRSDepTime"]).select(
        FLIGHT_KEY, "CRSDepTime", departure_hour("CRSDepTime", 60).alias("hour"))


def summer_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 for flights in June to August."""
    return clean_records(spark, tables_dir, columns=["Month"]).select(
        FLIGHT_KEY, "Month", summer_flag("Month").alias("is_summer"))


def holiday_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 for flights in November and December."""
    return clean_records(spark, tables_dir, columns=["Month"]).select(
        FLIGHT_KEY, "Month", holiday_flag("Month").alias("is_holiday_season"))


def day_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four day parts from the model's hour feature."""
    hour = departure_hour("CRSDepTime", 100)
    return clean_records(spark, tables_dir, columns=["CRSDepTime"]).select(
        FLIGHT_KEY, hour.alias("hour"), time_of_day(hour).alias("time_of_day"))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, summer, holiday-season and day-part features of each clean flight."""
    hour = departure_hour("CRSDepTime", 100)
    return clean_records(spark, tables_dir, columns=["CRSDepTime", "Month"]).select(
        FLIGHT_KEY, hour.alias("hour"), summer_flag("Month").alias("is_summer"),
        holiday_flag("Month").alias("is_holiday_season"), time_of_day(hour).alias("time_of_day"))


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table: six numeric inputs, three codes and the label per clean flight."""
    return clean_records(spark, tables_dir, columns=TRAINING_COLUMNS).select(
        FLIGHT_KEY, "Month", "DayOfWeek", "CRSDepTime", "Distance", "DepDelay",
        departure_hour("CRSDepTime", 100).alias("hour"),
        "Operating_Airline", "Origin", "Dest", delay_label("ArrDelay").alias(LABEL))


def keyed_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 80/20 split keyed by flight_id."""
    return clean_records(spark, tables_dir, columns=[]).select(
        FLIGHT_KEY, keyed_split_flag(FLIGHT_KEY, SPLIT_SEED, TRAIN_FRACTION).alias("is_train"))


def seeded_random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded random 80/20 split over the written clean table.

    The clean table is written first, so that partitions are stable files and
    the two sampled sides are disjoint and complete.
    """
    out = run_folder(spark, "random_split")
    clean_records(spark, tables_dir, columns=[]).select(FLIGHT_KEY).write.parquet(f"{out}/ids")
    ids = spark.read.parquet(f"{out}/ids")
    return random_split(ids, (TRAIN_FRACTION, 1 - TRAIN_FRACTION), SPLIT_SEED)


def split_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean flights per (split side, delay label)."""
    clean = clean_records(spark, tables_dir, columns=["ArrDelay"])
    return (clean.select(keyed_split_flag(FLIGHT_KEY, SPLIT_SEED, TRAIN_FRACTION).alias("is_train"),
                         delay_label("ArrDelay").alias(LABEL))
            .groupBy("is_train", LABEL).agg(F.count(F.lit(1)).alias("n")))


def publish_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The producer's log line for each of the 1,000 lowest-id clean flights."""
    sample = lowest_flights(spark, tables_dir, columns=["Origin", "Dest", "ArrDelay"])
    line = producer_line(F.col("Origin"), F.col("Dest"), F.col("ArrDelay"))
    return sample.select(FLIGHT_KEY, line.alias("line"))

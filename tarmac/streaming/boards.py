"""Figures that are kept up to date while flight messages arrive: a delay board and a watch on drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.features import is_late
from tarmac.operators.cleaning import deduplicate
from tarmac.plans.training import model_rows
from tarmac.schema import ANALYSIS_DELAY_MINUTES, CATEGORY_FEATURES
from tarmac.sources.topic import is_published
from tarmac.streaming.jobs import landed_messages, one_per_message, run_file_sink
from tarmac.streaming.scoring import coerce
from tarmac.workspace import run_folder

BOARD = "hour_start timestamp, Origin string, n_flights bigint, n_late bigint, worst_delay int"
WATCHED_NUMBERS = ("Month", "DayOfWeek", "CRSDepTime", "Distance", "DepDelay")


def _start_of(seconds: int) -> Column:
    """Unix time of the UTC hour or day that a message was sent in."""
    return F.floor(F.unix_seconds("sent_at") / seconds) * seconds


def _accepted(messages: DataFrame) -> DataFrame:
    return coerce(messages, ["msg_id", "sent_at"]).where(F.col("error").isNull())


def start_delay_board(messages: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a board of departure delays per airport and hour under ``out`` while messages arrive.

    Every batch adds its messages to those landed before and counts the hours
    that it touches anew, running ones and long past ones alike, so no message
    is too late. A batch that is repeated after a stop changes nothing: a
    message that landed twice counts once, and of an hour's counts the newest
    are shown. :func:`read_delay_board` shows the board at any time.
    """
    def update(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            batch.write.mode("append").partitionBy("day").parquet(f"{out}/landed")
            touched = batch.select("day", "hour", "Origin").distinct()
            landed = spark.read.schema(batch.schema).parquet(f"{out}/landed")
            flights = deduplicate(landed.join(touched, ["day", "hour", "Origin"], "left_semi"), "msg_id")
            counts = flights.groupBy(F.timestamp_seconds("hour").alias("hour_start"), "Origin").agg(
                F.count("*").alias("n_flights"), F.count_if(is_late("DepDelay", ANALYSIS_DELAY_MINUTES)).alias("n_late"),
                F.max("DepDelay").alias("worst_delay"))
            counts.withColumn("batch", F.lit(number).cast("bigint")).write.mode("append").parquet(f"{out}/board")
        finally:
            batch.unpersist()

    landing = _accepted(messages).select("msg_id", _start_of(86400).alias("day"), _start_of(3600).alias("hour"), "Origin", "DepDelay")
    return (landing.writeStream.foreachBatch(update).option("checkpointLocation", f"{out}/board_checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def read_delay_board(spark: SparkSession, out: str) -> DataFrame:
    """The board as it stands: flights reported, those that left late and the worst delay per hour and airport."""
    if not is_published(spark, f"{out}/board"):
        return spark.createDataFrame([], BOARD)
    rows = spark.read.schema(f"{BOARD}, batch bigint").parquet(f"{out}/board")
    values = F.struct("n_flights", "n_late", "worst_delay")
    return rows.groupBy("hour_start", "Origin").agg(F.max_by(values, "batch").alias("newest")).select("hour_start", "Origin", "newest.*")


def live_delay_board(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The delay board once all landed messages have been read; called again with ``out``, it continues."""
    out = out or run_folder(spark, "live_delay_board")
    start_delay_board(landed_messages(spark, tables_dir), out).awaitTermination()
    return read_delay_board(spark, out)


def number_drift(live: DataFrame, training: DataFrame) -> DataFrame:
    """Largest gap between the cumulative shares of two sets of numbers, per day and feature.

    ``live`` counts rows (``n``) by ``day``, ``feature`` and ``value``,
    ``training`` by feature and value. The windows run over distinct values.
    """
    by_value = Window.partitionBy("feature").orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_value = Window.partitionBy("feature").orderBy("value").rangeBetween(Window.currentRow, Window.currentRow)
    of_day, so_far = Window.partitionBy("day", "feature"), Window.partitionBy("day", "feature").orderBy("value")
    rows = live.withColumn("trained", F.lit(0)).unionByName(
        training.select(F.lit(None).cast("date").alias("day"), "feature", "value", F.lit(0).alias("n"), F.col("n").alias("trained")))
    total = F.sum("trained").over(Window.partitionBy("feature"))
    trained = rows.withColumns({"upto": F.sum("trained").over(by_value), "at": F.sum("trained").over(same_value), "total": total})
    # Between two live values only the training share grows, so the gap is largest at a live value or just before it.
    share, before = F.sum("n").over(so_far) / F.sum("n").over(of_day), (F.sum("n").over(so_far) - F.col("n")) / F.sum("n").over(of_day)
    gap = F.greatest(F.abs(share - F.try_divide("upto", "total")), F.abs(before - F.try_divide(F.col("upto") - F.col("at"), "total")))
    return (trained.where(F.col("day").isNotNull()).withColumn("gap", gap)
            .groupBy("day", "feature").agg(F.sum("n").alias("n_messages"), F.max("gap").alias("drift")))


def code_drift(live: DataFrame, training: DataFrame) -> DataFrame:
    """Half the summed differences between the shares of every code, per day and feature."""
    shares = training.withColumn("trained", F.col("n") / F.sum("n").over(Window.partitionBy("feature"))).drop("n")
    share, trained = F.col("n") / F.sum("n").over(Window.partitionBy("day", "feature")), F.coalesce("trained", F.lit(0.0))
    # Codes that the day lacks add their whole training share: what its own codes leave of 1.
    apart = live.join(shares, ["feature", "value"], "left").withColumn("apart", F.abs(share - trained) - trained)
    known = training.select("feature").distinct().withColumn("known", F.lit(1.0))
    return (apart.groupBy("day", "feature").agg(F.sum("n").alias("n_messages"), F.sum("apart").alias("apart"))
            .join(known, "feature", "left")
            .select("day", "feature", "n_messages", (F.col("known") * F.greatest((1 + F.col("apart")) / 2, F.lit(0.0))).alias("drift")))


def _value_counts(rows: DataFrame, names: tuple[str, ...], kind: str, *keys: str) -> DataFrame:
    pairs = F.explode(F.array(*(F.struct(F.lit(name).alias("feature"), F.col(name).cast(kind).alias("value")) for name in names)))
    return rows.select(*keys, pairs.alias("pair")).groupBy(*keys, "pair.feature", "pair.value").agg(F.count("*").alias("n"))


def message_drift(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """How far each day's messages are from the training flights, from 0 (alike) to 1, per model input.

    Messages are landed through a checkpoint; called again with ``out``, the job
    continues from there. A late message counts on the day it was sent. Without
    training flights the drift is null.
    """
    out = out or run_folder(spark, "watch_message_drift")
    day = F.date_from_unix_date((_start_of(86400) / 86400).cast("int"))
    accepted = _accepted(landed_messages(spark, tables_dir)).select(
        "msg_id", day.alias("day"), *WATCHED_NUMBERS, *CATEGORY_FEATURES)
    messages = one_per_message(spark, run_file_sink(accepted, out))
    training = model_rows(spark, tables_dir).where("is_train")
    drifts = [compare(_value_counts(messages, names, kind, "day"), _value_counts(training, names, kind))
              for compare, names, kind in ((number_drift, WATCHED_NUMBERS, "double"), (code_drift, CATEGORY_FEATURES, "string"))]
    return drifts[0].unionByName(drifts[1])

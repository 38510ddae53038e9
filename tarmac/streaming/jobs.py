"""Streaming jobs over landed flight messages and published sample files.

Each job is a stateless Structured Streaming query with a file sink and a
checkpoint, by default in a fresh run folder. The sink is exactly-once: a job
called again with the same ``out`` folder continues from its checkpoint and
neither re-reads nor skips input. Re-landed copies of a message are
identical, so the final table is read back with one row per message id
instead of keeping an ever-growing deduplication state in the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.features import delay_label
from tarmac.functions.messages import encode_json, known_integer
from tarmac.operators.cleaning import deduplicate
from tarmac.plans.cleaning import lowest_flights
from tarmac.plans.training import trained_models
from tarmac.learning.classifier import load
from tarmac.schema import FLIGHT_KEY, FLIGHT_TOPIC
from tarmac.sources.topic import is_published, publish, subscribe, subscribe_table, subscribe_text
from tarmac.streaming.scoring import coerce, score_messages, with_hour
from tarmac.workspace import run_folder, table_path

LANDED = ["msg_id", "topic_partition", "topic_offset", "sent_at"]


def start_file_sink(stream: DataFrame, out: str, name: str = "sink",
                    trigger: dict | None = None) -> StreamingQuery:
    """Start ``stream`` into a Parquet folder with its own checkpoint.

    ``trigger`` takes Spark's trigger keywords; the default processes what is
    available and stops, ``{"processingTime": "10 seconds"}`` keeps running.
    """
    return (stream.writeStream.format("parquet")
            .outputMode("append")
            .option("path", f"{out}/{name}")
            .option("checkpointLocation", f"{out}/{name}_checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def run_file_sink(stream: DataFrame, out: str, name: str = "sink") -> str:
    """Run ``stream`` to the end of its available input and return the sink folder."""
    query = start_file_sink(stream, out, name)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return f"{out}/{name}"


LANDED_FILES_PER_BATCH = 32


def landed_messages(spark: SparkSession, tables_dir: str,
                    files_per_batch: int = LANDED_FILES_PER_BATCH) -> DataFrame:
    """The landed message table of ``tables_dir`` as a stream, oldest files first."""
    return subscribe_table(spark, table_path(tables_dir, "flight_messages"), files_per_batch)


def one_per_message(spark: SparkSession, folder: str, key: str = "msg_id") -> DataFrame:
    """A sink folder read back with one row per message id.

    Rows of re-landed copies are identical, so a hash distinct removes them;
    copies of one id merge in the map-side partial aggregate.
    """
    return deduplicate(spark.read.parquet(folder), key)


def topic_subscribe(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Land the topic as raw messages, one row per landing, through a checkpointed stream."""
    out = out or run_folder(spark, "topic_subscribe")
    stream = landed_messages(spark, tables_dir).select(*LANDED, "payload")
    return spark.read.parquet(run_file_sink(stream, out))


def land_messages_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Decode messages into typed model inputs as they arrive; rejected ones are left out."""
    out = out or run_folder(spark, "land_messages_stream")
    coerced = coerce(landed_messages(spark, tables_dir), LANDED)
    accepted = with_hour(coerced.where(F.col("error").isNull()).drop("error"))
    return one_per_message(spark, run_file_sink(accepted, out))


def score_flight_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Score each landed message with the saved models: prediction, label and route line.

    The models are loaded once when the query starts; rejected messages stay in
    the same output with their error and null prediction.
    """
    trained = trained_models(spark, tables_dir)
    out = out or run_folder(spark, "score_flight_stream")
    stream = score_messages(landed_messages(spark, tables_dir), trained.prep, trained.model, ["msg_id"])
    return one_per_message(spark, run_file_sink(stream, out))


def live_accuracy(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Streamed predictions against the arrival delays that the messages report, per UTC day sent.

    A message without a valid arrival delay counts as scored, but not as
    known. Late messages count on the day they were sent.
    """
    trained = trained_models(spark, tables_dir)
    out = out or run_folder(spark, "monitor_live_accuracy")
    stream = score_messages(landed_messages(spark, tables_dir), trained.prep, trained.model, ["msg_id", "sent_at"],
                            extra={"arr_delay": lambda parsed, payload: known_integer(parsed, "ArrDelay")})
    results = stream.where(F.col("error").isNull()).select("msg_id", "sent_at", "prediction", "arr_delay")
    scored = one_per_message(spark, run_file_sink(results, out))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("sent_at") / 86400).cast("int"))
    known, late, predicted = F.col("arr_delay").isNotNull(), delay_label("arr_delay") == 1, F.col("prediction") == 1.0
    counts = scored.groupBy(day.alias("day")).agg(
        F.count("*").alias("n_scored"),
        F.count_if(known).alias("n_known"),
        F.count_if(known & late).alias("n_delayed"),
        F.count_if(known & predicted).alias("n_predicted"),
        F.count_if(known & (late == predicted)).alias("n_correct"))
    return counts.withColumn("accuracy", F.try_divide("n_correct", "n_known"))


def start_scoring(stream: DataFrame, models_run: str, out: str, keep: list[str],
                  trigger: dict | None = None) -> StreamingQuery:
    """Start a long-running query that scores every message of ``stream`` with saved models.

    Both models are loaded once from ``models_run`` (a model-store run
    folder). ``keep`` names the columns that identify a message. Results and
    rejects go to one Parquet sink under ``out`` with its checkpoint, so a
    restart resumes where the last committed batch ended.
    """
    prep, model = load(f"{models_run}/preprocessing", f"{models_run}/classifier")
    scored = score_messages(stream, prep, model, keep)
    return start_file_sink(scored, out, trigger=trigger or {"processingTime": "10 seconds"})


def start_topic_scoring(spark: SparkSession, bootstrap_servers: str, models_run: str, out: str,
                        topic: str = FLIGHT_TOPIC, starting_offsets: str = "latest",
                        trigger: dict | None = None) -> StreamingQuery:
    """The long-running consumer of a Kafka topic; partition and offset identify each message."""
    stream = subscribe(spark, topic, bootstrap_servers, starting_offsets)
    return start_scoring(stream, models_run, out, ["topic_partition", "topic_offset", "sent_at"], trigger)


def replay_sample_predictions(spark: SparkSession, tables_dir: str, files: int = 4,
                              out: str | None = None) -> DataFrame:
    """Publish the 1,000 lowest-id clean flights as message files and score them as a stream.

    The messages are spread over ``files`` text files read one per
    micro-batch, so the query runs several batches through one checkpoint.
    """
    trained = trained_models(spark, tables_dir)
    out = out or run_folder(spark, "replay_sample_predictions")
    if not is_published(spark, f"{out}/messages"):
        sample = lowest_flights(spark, tables_dir)
        payloads = sample.select(encode_json(sample.columns).alias("payload")).repartition(files)
        publish(payloads, folder=f"{out}/messages", mode="append")
    stream = subscribe_text(spark, f"{out}/messages").withColumn(
        FLIGHT_KEY, F.get_json_object("payload", f"$.{FLIGHT_KEY}").cast("bigint"))
    scored = score_messages(stream, trained.prep, trained.model, [FLIGHT_KEY])
    folder = run_file_sink(scored.select(FLIGHT_KEY, "prediction", "label"), out)
    return one_per_message(spark, folder, key=FLIGHT_KEY)

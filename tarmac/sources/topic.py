"""Publishing to and subscribing from the flight topic.

With a broker, messages go through Spark's Kafka source and sink (the
``spark-sql-kafka-0-10`` package must be on the classpath). Without one, the
same payloads go to a text folder, one message per line, and landed messages
are read from a table or a text folder as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schema import FLIGHT_TOPIC
from tarmac.sources.flights import MESSAGE_DDL


def publish(df: DataFrame, payload: str = "payload", topic: str = FLIGHT_TOPIC,
            bootstrap_servers: str | None = None, folder: str | None = None,
            mode: str = "errorifexists") -> None:
    """Publish every row's payload as one unkeyed message.

    Given ``bootstrap_servers`` the rows go to ``topic`` through the Kafka
    sink (at-least-once, partitions written in parallel, so row order is not
    kept). Otherwise ``folder`` receives one text line per message; ``mode``
    is Spark's save mode for it.
    """
    values = df.select(F.col(payload).cast("string").alias("value"))
    if bootstrap_servers:
        (values.write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic)
         .save())
        return
    if not folder:
        raise ValueError("publish needs bootstrap_servers or a folder")
    values.write.mode(mode).text(folder)


def subscribe(spark: SparkSession, topic: str = FLIGHT_TOPIC, bootstrap_servers: str = "",
              starting_offsets: str = "latest") -> DataFrame:
    """The topic as an unbounded stream of raw messages (Kafka source).

    Columns follow the landed-message layout: topic, topic_partition,
    topic_offset, sent_at and the payload decoded as UTF-8 text. Offsets are
    tracked in the query's checkpoint, so a restart resumes where it stopped.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("sent_at"),
        F.col("value").cast("string").alias("payload"),
    )


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def is_published(spark: SparkSession, folder: str) -> bool:
    """Whether :func:`publish` has written all its messages to ``folder``."""
    fs, mark = _file_system(spark, f"{folder}/_SUCCESS")
    return fs.exists(mark)


def subscribe_table(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A landed-message table as a file stream, whether stored as one file or a folder of parts."""
    path = path.rstrip("/")
    if _is_folder(spark, path):
        return subscribe_landed(spark, path, max_files_per_trigger=max_files_per_trigger)
    folder, _, name = path.rpartition("/")
    return subscribe_landed(spark, folder or ".", file_glob=name, max_files_per_trigger=max_files_per_trigger)


def subscribe_landed(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int = 1) -> DataFrame:
    """Landed messages (Parquet files) in ``folder`` as a file stream, oldest file first."""
    reader = (spark.readStream.schema(MESSAGE_DDL)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .option("latestFirst", "false"))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def subscribe_text(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Messages written one per line into text files, as a file stream of ``payload``."""
    return (spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
            .text(folder)
            .select(F.col("value").alias("payload")))

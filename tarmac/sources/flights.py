"""Readers for the raw flight records and the landed flight messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.schema import RAW_FLIGHT_DDL

MESSAGE_DDL = (
    "msg_id BIGINT, topic STRING, topic_partition INT, topic_offset BIGINT, "
    "sent_at TIMESTAMP, payload STRING"
)
EXPORT_LINE_DDL = "line_id BIGINT, file_name STRING, line_no INT, line STRING"


def read_flight_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw on-time records from Parquet, read with the declared raw schema.

    Declaring the schema pins every column's type, so a file with drifted
    types fails at read time instead of surfacing as wrong values later. Column
    pruning and filter pushdown still reach the Parquet scan.
    """
    return spark.read.schema(RAW_FLIGHT_DDL).parquet(path)


def read_flight_messages(spark: SparkSession, path: str) -> DataFrame:
    """Landed topic messages (one row per landing) from Parquet."""
    return spark.read.schema(MESSAGE_DDL).parquet(path)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of raw CSV export files, one row per line, from Parquet."""
    return spark.read.schema(EXPORT_LINE_DDL).parquet(path)

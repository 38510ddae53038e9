"""Cleaning jobs over a folder of tables (``<tables_dir>/<name>.parquet``).

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
Jobs that write output put it in a fresh run folder under the session's
shared checkpoint folder.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clocks import clock_delay, clock_to_minutes
from tarmac.functions.features import weekday_name
from tarmac.functions.messages import encode_json
from tarmac.operators import cleaning as ops
from tarmac.schema import CLOCK_COLUMNS, DELAY_PAIRS, FLIGHT_KEY
from tarmac.sources.csv_files import lines_to_files, read_csv, write_csv
from tarmac.sources.flights import read_export_lines, read_flight_records
from tarmac.workspace import run_folder, table_path

log = logging.getLogger(__name__)

SAMPLE_SIZE = 1000


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw flight records of ``tables_dir`` with the declared schema."""
    return read_flight_records(spark, table_path(tables_dir, "flight_records"))


def clean_records(spark: SparkSession, tables_dir: str, wrap: bool = False,
                  literal_deny_list: bool = False, columns: list[str] | None = None) -> DataFrame:
    """The clean table as a lazy plan over the raw records.

    ``columns`` limits the result to flight_id and those columns, which keeps
    the deduplicating shuffle as narrow as the query needs.
    """
    return ops.clean_flights(raw_records(spark, tables_dir), key=FLIGHT_KEY, wrap=wrap,
                             literal_deny_list=literal_deny_list, columns=columns)


def lowest_flights(spark: SparkSession, tables_dir: str, n: int = SAMPLE_SIZE,
                   columns: list[str] | None = None) -> DataFrame:
    """The ``n`` clean flights with the lowest ids.

    A first pass over the clean ids finds the highest one to keep. The scan
    is then filtered by it, so only the kept flights are shuffled as whole rows.
    """
    ids = ops.take_sample(clean_records(spark, tables_dir, columns=[]), n, key=FLIGHT_KEY)
    last = ids.agg(F.max(FLIGHT_KEY)).first()[0]
    raw = raw_records(spark, tables_dir).where(F.col(FLIGHT_KEY) <= F.lit(last).cast("bigint"))
    return ops.clean_flights(raw, columns=columns)


@dataclass
class PreparedFlights:
    """Outputs of one cleaning run: the written clean table and its counts."""

    clean: DataFrame
    table: str
    clean_csv: str
    sample_csv: str
    raw_rows: int
    distinct_rows: int
    clean_rows: int


def run_prepare(spark: SparkSession, raw: DataFrame, out: str, key: str | None = FLIGHT_KEY,
                wrap: bool = False, unnamed: bool = False, sample_size: int = SAMPLE_SIZE,
                sample_key: str | None = None) -> PreparedFlights:
    """The cleaning job: clean ``raw`` once, write it, then the CSV folder and the sample.

    The clean table is written as Parquet under ``out`` first, which cuts the
    lineage: the CSV copy and the sample read that table instead of redoing
    the deduplicating shuffle, and a lost executor only re-reads files. The
    distinct and clean counts are observed after the shuffle, in the stage
    that writes, where each partition's count is applied once even when tasks
    are retried. All three counts are reported in ``out/row_counts`` (one JSON
    row) and the job log.
    """
    seen_distinct, seen_clean = Observation("distinct"), Observation("clean")
    keep = ops.kept_columns(raw, unnamed=unnamed) if key is not None else None
    # Counted on its own: for Parquet this reads only file metadata.
    raw_rows = raw.count()
    deduped = ops.deduplicate(raw, key, keep=keep)
    narrowed = ops.narrow(deduped, unnamed=unnamed).observe(seen_distinct, F.count(F.lit(1)).alias("n"))
    converted = ops.recompute_delays(ops.convert_clocks(narrowed), wrap=wrap)
    clean = ops.drop_incomplete(converted).observe(seen_clean, F.count(F.lit(1)).alias("n"))

    table = f"{out}/clean_table"
    clean.write.mode("errorifexists").parquet(table)
    written = spark.read.parquet(table)

    # Both folders belong to this run; replacing them keeps a retried job idempotent.
    clean_csv = write_csv(written, f"{out}/clean_dataset", mode="overwrite")
    sample = ops.take_sample(written, sample_size, sample_key)
    sample_csv = write_csv(sample, f"{out}/streaming_dataset", mode="overwrite")
    result = PreparedFlights(
        clean=written, table=table, clean_csv=clean_csv, sample_csv=sample_csv,
        raw_rows=raw_rows, distinct_rows=int(seen_distinct.get["n"]),
        clean_rows=int(seen_clean.get["n"]),
    )
    spark.createDataFrame(
        [(result.raw_rows, result.distinct_rows, result.clean_rows)],
        "raw_rows bigint, distinct_rows bigint, clean_rows bigint",
    ).coalesce(1).write.json(f"{out}/row_counts")
    log.info("flights cleaned: raw=%d distinct=%d clean=%d -> %s",
             result.raw_rows, result.distinct_rows, result.clean_rows, table)
    return result


def prepare_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning job on the raw records and return the written clean table."""
    out = run_folder(spark, "prepare_flights")
    return run_prepare(spark, raw_records(spark, tables_dir), out).clean


def prepare_flights_wrapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning job with delays corrected for midnight crossings."""
    out = run_folder(spark, "prepare_flights_wrapped")
    return run_prepare(spark, raw_records(spark, tables_dir), out, wrap=True).clean


def export_files(spark: SparkSession, tables_dir: str, out: str) -> str:
    """Lay the export line table out as CSV files under ``out`` and return the folder."""
    lines = read_export_lines(spark, table_path(tables_dir, "export_lines"))
    return lines_to_files(lines, f"{out}/export_files")


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV export files read with a header and inferred column types."""
    folder = export_files(spark, tables_dir, run_folder(spark, "csv_scan_inferred"))
    return read_csv(spark, folder, infer_types=True)


def csv_scan_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV export files read with a header, every field kept as text."""
    folder = export_files(spark, tables_dir, run_folder(spark, "csv_scan_strings"))
    return read_csv(spark, folder, infer_types=False)


def prepare_flights_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning job run on raw CSV export files, the on-time download format.

    CSV rows carry no key, so exact duplicates are found over every read
    column; the column left unnamed by each header's trailing comma is dropped.
    """
    out = run_folder(spark, "prepare_flights_from_csv")
    raw = read_csv(spark, export_files(spark, tables_dir, out), infer_types=True)
    return run_prepare(spark, raw, out, key=None, unnamed=True).clean


def distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw records with exact repeats removed, every raw column kept."""
    return ops.deduplicate(raw_records(spark, tables_dir), FLIGHT_KEY)


def row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, distinct and clean row counts of the flight records in one pass."""
    return ops.row_count_audit(raw_records(spark, tables_dir), key=FLIGHT_KEY)


def row_count_audit_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit under the deny list in its literal form (misspelled entry kept)."""
    return ops.row_count_audit(raw_records(spark, tables_dir), key=FLIGHT_KEY, literal_deny_list=True)


def narrowed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records minus the deny list: every row kept, raw types and values."""
    return ops.narrow(raw_records(spark, tables_dir))


def complete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrowed raw records with no null or NaN in any column (not deduplicated)."""
    return ops.drop_incomplete(narrowed_records(spark, tables_dir))


def _distinct_flights(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return ops.deduplicate(raw_records(spark, tables_dir), FLIGHT_KEY, keep=columns)


def clock_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flight with its four clocks in minutes after midnight."""
    flights = _distinct_flights(spark, tables_dir, list(CLOCK_COLUMNS))
    return flights.select(FLIGHT_KEY, *[clock_to_minutes(c).alias(c) for c in CLOCK_COLUMNS])


def _clock_delays(spark: SparkSession, tables_dir: str, wrap: bool) -> DataFrame:
    flights = _distinct_flights(spark, tables_dir, list(CLOCK_COLUMNS))
    return flights.select(FLIGHT_KEY, *[
        clock_delay(clock_to_minutes(actual), clock_to_minutes(scheduled), wrap=wrap).alias(delay)
        for delay, actual, scheduled in DELAY_PAIRS
    ])


def clock_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flight with delays recomputed from its clocks, midnight ignored."""
    return _clock_delays(spark, tables_dir, wrap=False)


def clock_delays_wrapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flight with delays recomputed from its clocks, midnight corrected."""
    return _clock_delays(spark, tables_dir, wrap=True)


def weekday_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct weekday number of the raw records (null included) with its name."""
    days = raw_records(spark, tables_dir).select(F.col("DayOfWeek").alias("day_of_week")).distinct()
    return days.select("day_of_week", weekday_name("day_of_week").alias("day_name"))


def flight_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any 1,000 clean rows, written as a headed CSV folder (the streaming sample)."""
    out = run_folder(spark, "take_sample")
    clean = clean_records(spark, tables_dir)
    table = f"{out}/sample_table"
    ops.take_sample(clean, SAMPLE_SIZE).write.parquet(table)
    sample = spark.read.parquet(table)
    write_csv(sample, f"{out}/streaming_dataset")
    return sample


def _for_one_task(clean: DataFrame, table: str) -> DataFrame:
    """The clean rows in one partition that reads as few bytes as possible.

    The rows are written to ``table`` in parallel first: compressed by column,
    with like routes together and without the delays, which follow from the clocks.
    """
    (clean.drop(*(delay for delay, _, _ in DELAY_PAIRS)).sortWithinPartitions("Origin", "Dest", "Operating_Airline")
     .write.option("compression", "zstd").parquet(table))
    return ops.recompute_delays(clean.sparkSession.read.parquet(table)).select(*clean.columns).coalesce(1)


def _csv_roundtrip(spark: SparkSession, tables_dir: str, single_file: bool, job: str) -> DataFrame:
    out = run_folder(spark, job)
    target = f"{out}/clean_dataset"
    clean = clean_records(spark, tables_dir)
    write_csv(_for_one_task(clean, f"{out}/clean_table") if single_file else clean, target, mode="overwrite")
    return read_csv(spark, target, infer_types=True, keep_empty_strings=True)


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean table as headed CSV files in parallel and read the folder back."""
    return _csv_roundtrip(spark, tables_dir, single_file=False, job="csv_sink")


def csv_sink_single(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean table as one headed CSV file and read the folder back."""
    return _csv_roundtrip(spark, tables_dir, single_file=True, job="csv_sink_single")


def raw_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw flight as one JSON object of text values."""
    raw = distinct_records(spark, tables_dir)
    return raw.select(FLIGHT_KEY, encode_json(raw.columns).alias("payload"))

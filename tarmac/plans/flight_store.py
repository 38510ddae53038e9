"""A store of all flight legs, month by month, that later reports correct.

A merge writes the months that its reports touch anew and leaves all other
files alone. A month's new files count only once the merge has listed them, so
readers see a month as it was or as it is, and a merge that was stopped leaves
nothing to clean up. Nothing is ever removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.legs import current_legs, is_later_report
from tarmac.plans.cleaning import raw_records
from tarmac.schema import LEG_KEY, RAW_FLIGHT_DDL
from tarmac.sources.topic import is_published
from tarmac.workspace import run_folder

REFRESHED = ["flight_id", "FlightDate", "DOT_ID_Operating_Airline", "Flight_Number_Operating_Airline", "OriginAirportID",
             "DestAirportID", "CRSDepTime", "Tail_Number", "DepTime", "DepDelay", "ArrTime", "ArrDelay", "Cancelled", "Diverted",
             "Duplicate"]

#: Reports that one file of a month is made from.
FILE_ROWS = 250_000


class FlightStore:
    """The legs under ``path``; one merge at a time may run on it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def folders(self) -> dict[str, str]:
        """The folder that holds each month's current legs."""
        if not is_published(self.spark, f"{self.path}/months"):
            return {}
        listed = self.spark.read.schema("month string, merge int, folder string").json(f"{self.path}/months")
        return dict(listed.groupBy("month").agg(F.max_by("folder", "merge")).collect())

    def read(self, months: list[str] | None = None) -> DataFrame:
        """The current legs, of the given months (``yyyy-MM``) only if any are given."""
        folders = [folder for month, folder in sorted(self.folders().items()) if months is None or month in months]
        if not folders:
            return self.spark.createDataFrame([], RAW_FLIGHT_DDL)
        return self.spark.read.schema(RAW_FLIGHT_DDL).parquet(*folders)

    def merge(self, reports: DataFrame) -> list[str]:
        """Add reports to the store, later ones in place of what it holds of their leg; returns the months written.

        Merging the same reports again changes nothing.
        """
        month = F.date_format("FlightDate", "yyyy-MM").alias("month")
        months = [row.month for row in reports.select(month).distinct().collect()]
        if not months:
            return []
        written = run_folder(self.spark, "legs", self.path)
        merged_legs(self.read(months).unionByName(reports)).write.partitionBy("flown_in").parquet(written)
        number = self.spark.read.json(f"{self.path}/months").agg(F.max("merge")).first()[0] + 1 if self.folders() else 1
        self.spark.createDataFrame([(m, number, f"{written}/flown_in={m}") for m in months],
                                   "month string, merge int, folder string").coalesce(1).write.mode("append").json(f"{self.path}/months")
        return months


def merged_legs(reports: DataFrame, file_rows: int = FILE_ROWS) -> DataFrame:
    """The current legs with the month they were ``flown_in``, each month in parts of about ``file_rows`` reports.

    The parts keep legs together, so one shuffle serves both to compare the
    reports of a leg and to write files of a like size.
    """
    dated = reports.withColumn("flown_in", F.date_format("FlightDate", "yyyy-MM"))
    sizes = dated.where("flown_in IS NOT NULL").groupBy("flown_in").agg(F.ceil(F.count("*") / file_rows).alias("n_parts")).collect()
    n_parts = F.create_map(*(F.lit(value) for row in sizes for value in row))[F.col("flown_in")]
    parted = dated.withColumn("part", F.pmod(F.xxhash64(*LEG_KEY), F.coalesce(n_parts, F.lit(1))))
    return current_legs(parted.repartition("flown_in", "part"), "flown_in", "part").drop("part")


def refresh_flight_store(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store the first reports of all flights, merge the later ones into it and return the legs."""
    store = FlightStore(spark, out or run_folder(spark, "flight_store"))
    reports = raw_records(spark, tables_dir)
    store.merge(reports.where(~is_later_report()))
    store.merge(reports.where(is_later_report()))
    return store.read().select(*REFRESHED)

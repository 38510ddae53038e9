"""Reported flight legs: one report per leg, and how delay moves from leg to leg."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.clocks import MINUTES_PER_DAY, clock_to_minutes
from tarmac.functions.features import is_late
from tarmac.schema import ANALYSIS_DELAY_MINUTES, DELAY_CAUSES, FLIGHT_KEY, LEG_KEY


def known(minutes: str) -> Column:
    """A reported number, with NaN as null."""
    return F.nanvl(minutes, F.lit(None).cast("double"))


def is_later_report(duplicate: str = "Duplicate") -> Column:
    """True for a leg's second report, which replaces the first."""
    return F.coalesce(F.col(duplicate) == "Y", F.lit(False))


def current_legs(reports: DataFrame, *parts: str) -> DataFrame:
    """One row per leg: its later report if there is one, else the first; of several the highest id.

    Reports belong to one leg if they agree in :data:`~tarmac.schema.LEG_KEY`,
    null equalling null. Copies of a report count once. ``parts`` names columns
    that follow from the leg, by which the reports may be dealt out already.
    """
    newest_first = Window.partitionBy(*parts, *LEG_KEY).orderBy(is_later_report().desc(), F.col(FLIGHT_KEY).desc())
    return reports.withColumn("_place", F.row_number().over(newest_first)).where("_place = 1").drop("_place")


def punctuality(legs: DataFrame, threshold: int = ANALYSIS_DELAY_MINUTES) -> DataFrame:
    """Flights, cancellations, late arrivals and delay minutes per carrier and month, with totals.

    ``level`` tells the four kinds of rows apart: ``carrier_month``, ``month``,
    ``carrier`` and ``all``. Legs are summed up once per carrier and month; the
    totals come from those sums.
    """
    one = lambda flag: F.count_if(F.col(flag) == 1)
    counts = {"n_flights": F.count("*"), "n_cancelled": one("Cancelled"), "n_diverted": one("Diverted"),
              "n_late": F.count_if(is_late("ArrDelay", threshold)), "n_arrived": F.count(known("ArrDelay")),
              "arr_minutes": F.sum(known("ArrDelay"))}
    causes = {name: F.coalesce(F.sum(known(column)), F.lit(0.0)) for name, column in DELAY_CAUSES.items()}
    year, month, carrier = F.year("FlightDate").alias("year"), F.month("FlightDate").alias("month"), F.col("DOT_ID_Operating_Airline").alias("carrier_id")
    monthly = legs.groupBy(year, month, carrier).agg(*(value.alias(name) for name, value in {**counts, **causes}.items()))
    keys = [F.col("year"), F.col("month"), F.col("carrier_id")]
    totals = monthly.groupingSets([keys, keys[:2], keys[2:], []], *keys).agg(
        F.grouping_id().alias("left_out"), *(F.sum(name).alias(name) for name in (*counts, *causes)))
    level = F.element_at(F.create_map(*map(F.lit, (0, "carrier_month", 1, "month", 6, "carrier", 7, "all"))), F.col("left_out").cast("int"))
    return totals.select(level.alias("level"), "year", "month", "carrier_id", "n_flights", "n_cancelled", "n_diverted", "n_late",
                         F.try_divide("arr_minutes", "n_arrived").alias("mean_arr_delay"), *causes)


def delay_chain(legs: DataFrame) -> DataFrame:
    """How much delay each leg takes over from its aircraft's leg before, and on which leg of the day it began.

    Legs follow each other by scheduled departure within an aircraft's day.
    Those without a departure delay or an aircraft are left out.
    """
    flown = legs.where(known("DepDelay").isNotNull() & (F.trim("Tail_Number") != ""))
    day = Window.partitionBy("Tail_Number", "FlightDate").orderBy("CRSDepTime", FLIGHT_KEY)
    before = F.lag(known("ArrDelay")).over(day)
    inherited = F.when(before.isNull(), 0.0).otherwise(F.greatest(F.least(before, "DepDelay"), F.lit(0.0)))
    began_here = F.when(F.col("inherited_delay") == 0, F.col(FLIGHT_KEY))
    return (flown.select(FLIGHT_KEY, "Tail_Number", "FlightDate", "CRSDepTime", F.row_number().over(day).alias("leg_no"),
                         F.lag(FLIGHT_KEY).over(day).alias("prev_flight_id"), inherited.alias("inherited_delay"))
            .withColumn("root_flight_id", F.last(began_here, ignorenulls=True).over(day)).drop("CRSDepTime"))


def missed_connections(legs: DataFrame, least_wait: int = 45, longest_wait: int = 180, walk: int = 30) -> DataFrame:
    """Onward flights of every arriving leg, and how many its passengers missed.

    A leg connects to those of the same brand that are due to leave its
    destination ``least_wait`` to ``longest_wait`` minutes after it is due. One
    is missed if it leaves under ``walk`` minutes after the actual arrival, or
    never.

    Legs with equal times are counted together before they meet, so the join
    is bounded by the minutes of a day however busy an airport is. It runs in
    buckets of time, which also spreads the busiest airports over many tasks.
    """
    day = F.datediff("FlightDate", F.lit("1970-01-01")) * MINUTES_PER_DAY
    leaves = day + clock_to_minutes("CRSDepTime")
    arrives = day + clock_to_minutes("CRSArrTime") + F.when(F.col("CRSArrTime") < F.col("CRSDepTime"), MINUTES_PER_DAY).otherwise(0)
    width = longest_wait - least_wait + 1
    bucket = lambda minute: F.floor(minute / width)
    place = ["airport", "brand"]
    onward = (legs.select(F.col("OriginAirportID").alias("airport"), F.col("Marketing_Airline_Network").alias("brand"),
                          leaves.alias("leaves"), (leaves + known("DepDelay")).alias("left"))
              .groupBy(*place, "leaves", "left").agg(F.count("*").alias("n")).withColumn("bucket", bucket(F.col("leaves"))))
    arriving = legs.where(known("ArrDelay").isNotNull()).select(
        FLIGHT_KEY, F.col("DestAirportID").alias("airport"), F.col("Marketing_Airline_Network").alias("brand"),
        arrives.alias("arrives"), (arrives + F.col("ArrDelay")).alias("arrived"))
    first = F.col("arrives") + least_wait
    times = arriving.select(*place, "arrives", "arrived").distinct().withColumn(
        "bucket", F.explode(F.array_distinct(F.array(bucket(first), bucket(F.col("arrives") + longest_wait)))))
    missed = F.col("left").isNull() | (F.col("left") < F.col("arrived") + walk)
    counts = (times.join(onward, [*place, "bucket"])
              .where(F.col("leaves").between(first, F.col("arrives") + longest_wait))
              .groupBy(*place, "arrives", "arrived")
              .agg(F.sum("n").alias("n_connections"), F.sum(F.when(missed, F.col("n")).otherwise(0)).alias("n_missed")))
    return arriving.join(counts, [*place, "arrives", "arrived"]).select(FLIGHT_KEY, "n_connections", "n_missed")

"""Jobs on how punctual airlines and airports are, and how delay spreads between flights."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.features import delay_label, departure_hour, is_late, time_of_day
from tarmac.operators import legs as ops
from tarmac.operators.cleaning import clean_flights
from tarmac.plans.cleaning import raw_records
from tarmac.schema import ANALYSIS_DELAY_MINUTES, FLIGHT_KEY
from tarmac.workspace import run_folder

DAY_PARTS = ("night", "morning", "afternoon", "evening")


def _clean_with(spark: SparkSession, tables_dir: str, columns: list[str], raw_columns: list[str]) -> DataFrame:
    """Clean flights with some columns that cleaning drops, as reported."""
    # In a struct, so that a null in one of them doesn't make a flight incomplete.
    raw = raw_records(spark, tables_dir).withColumn("reported", F.struct(*raw_columns))
    return clean_flights(raw, columns=[*columns, "reported"]).select(FLIGHT_KEY, *columns, "reported.*")


def monthly_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, cancellations, late arrivals and delay causes per carrier and month, with totals."""
    return ops.punctuality(ops.current_legs(raw_records(spark, tables_dir)))


def aircraft_delay_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delay that each leg takes over from its aircraft's leg before, and where that delay began."""
    return ops.delay_chain(ops.current_legs(raw_records(spark, tables_dir)))


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Onward flights of every arriving leg, and how many its passengers missed."""
    return ops.missed_connections(ops.current_legs(raw_records(spark, tables_dir)))


def delay_history(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Flights of each clean flight's carrier, origin and route on the days before, and the share that was late.

    Nothing of the flight's own day counts, so the columns are safe to train
    on. Flights are summed up per day first; the sliding windows then run over
    those sums, at most one row a day for every code.
    """
    flights = _clean_with(spark, tables_dir, ["Operating_Airline", "Origin", "Dest", "ArrDelay"], ["FlightDate"]).select(
        FLIGHT_KEY, "Operating_Airline", "Origin", "Dest", delay_label("ArrDelay").alias("late"), F.unix_date("FlightDate").alias("day"))
    features = flights
    for name, codes in {"carrier": ["Operating_Airline"], "origin": ["Origin"], "route": ["Origin", "Dest"]}.items():
        before = Window.partitionBy(*codes).orderBy("day").rangeBetween(-days, -1)
        daily = flights.groupBy(*codes, "day").agg(F.count("*").alias("n"), F.sum("late").alias("n_late"))
        seen = daily.select(*codes, "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{name}_n"),
                            (F.sum("n_late").over(before) / F.sum("n").over(before)).alias(f"{name}_delayed"))
        features = features.join(seen, [*codes, "day"])
    return features.select(FLIGHT_KEY, *(f"{name}_{value}" for name in ("carrier", "origin", "route") for value in ("n", "delayed")))


def airport_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean flights from each airport and the share that arrived late, by part of the day."""
    flights = _clean_with(spark, tables_dir, ["CRSDepTime", "ArrDelay"], ["OriginAirportID"])
    part, late = time_of_day(departure_hour("CRSDepTime", 60)), delay_label("ArrDelay")
    shares = [F.coalesce(F.avg(F.when(part == i, late)), F.avg(late)).alias(name) for i, name in enumerate(DAY_PARTS)]
    return flights.groupBy(F.col("OriginAirportID").alias("airport_id")).agg(F.count("*").alias("n_flights"), *shares)


def airport_delay_groups(spark: SparkSession, tables_dir: str, k: int = 5, tries: int = 20) -> DataFrame:
    """Airports in ``k`` groups whose delays follow a like pattern over the day.

    Airports with equal profiles share a group. With ``k`` different profiles
    or fewer, each is a group of its own.
    """
    out = run_folder(spark, "airport_delay_groups")
    airport_profiles(spark, tables_dir).write.parquet(f"{out}/profiles")
    airports = spark.read.parquet(f"{out}/profiles")
    different = airports.select(*DAY_PARTS).distinct()
    if len(different.take(k + 1)) <= k:
        numbered = different.withColumn("group_id", F.row_number().over(Window.orderBy(*DAY_PARTS)) - 1)
        return airports.join(numbered, list(DAY_PARTS)).select("airport_id", "n_flights", *DAY_PARTS, "group_id")
    profiles = airports.withColumn("profile", array_to_vector(F.array(*DAY_PARTS)))
    for seed in range(tries):
        # A start can leave a group empty; the next one is tried then.
        model = KMeans(k=k, seed=seed, maxIter=500, tol=0.0, featuresCol="profile", predictionCol="group_id").fit(profiles)
        if len(model.summary.clusterSizes) == k and min(model.summary.clusterSizes) > 0:
            return model.transform(profiles).drop("profile")
    raise RuntimeError(f"No grouping of the airports into {k} groups found in {tries} tries")


def airport_delay_influence(spark: SparkSession, tables_dir: str, damping: float = 0.85, precision: float = 1e-5) -> DataFrame:
    """How much of the network's delay goes back to each airport.

    An airport is influential if it sends a large part of the late flights
    that reach other influential airports. Every step hands each airport's
    influence back to where its late arrivals came from, in proportion; what
    no late flight accounts for is spread evenly. It ends once no airport's
    influence changes by more than ``precision``, relatively. The steps work on
    routes, not flights, and each reads what the one before has written.
    """
    out = run_folder(spark, "airport_delay_influence")
    flights = _clean_with(spark, tables_dir, ["ArrDelay"], ["OriginAirportID", "DestAirportID"])
    late = F.count_if(is_late("ArrDelay", ANALYSIS_DELAY_MINUTES))
    flights.groupBy("OriginAirportID", "DestAirportID").agg(late.alias("n_late")).write.parquet(f"{out}/routes")
    routes = spark.read.parquet(f"{out}/routes")
    arriving = Window.partitionBy("DestAirportID")
    shares = routes.where("n_late > 0").select(F.col("OriginAirportID").alias("airport_id"), F.col("DestAirportID").alias("reached"),
                                              (F.col("n_late") / F.sum("n_late").over(arriving)).alias("share"))
    departing = routes.select(F.col("OriginAirportID").alias("airport_id"), "n_late")
    reached = routes.select(F.col("DestAirportID").alias("airport_id"), F.lit(0).alias("n_late"))
    n = departing.select("airport_id").union(reached.select("airport_id")).distinct().count()
    found = departing.union(reached).groupBy("airport_id").agg(F.sum("n_late").alias("n_late_out")).withColumn(
        "influence", F.lit(1.0) / F.lit(max(n, 1)))
    everywhere = Window.partitionBy()  # a row for each airport
    change, step = 1.0, 0
    while change > precision and n:
        step += 1
        handed_back = (shares.join(found.select(F.col("airport_id").alias("reached"), "influence"), "reached")
                       .groupBy("airport_id").agg((damping * F.sum(F.col("influence") * F.col("share"))).alias("handed_back")))
        own = F.coalesce("handed_back", F.lit(0.0))
        (found.join(handed_back, "airport_id", "left")
         .select("airport_id", "n_late_out", F.col("influence").alias("before"),
                 (own + (1 - F.sum(own).over(everywhere)) / n).alias("influence")).write.parquet(f"{out}/step={step}"))
        found = spark.read.parquet(f"{out}/step={step}")
        change = found.agg(F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence"))).first()[0]
    return found.select("airport_id", "n_late_out", "influence")

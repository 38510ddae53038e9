"""The flight store, connections, airport groups and delay influence."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import legs
from tarmac.plans import network
from tarmac.plans.cleaning import raw_records
from tarmac.plans.flight_store import FlightStore, merged_legs


def _files(folder):
    return {os.path.join(path, name) for path, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_a_merge_rewrites_only_the_months_of_its_reports(spark, tiny, tmp_path):
    store = FlightStore(spark, str(tmp_path / "store"))
    assert store.read().count() == 0
    first = raw_records(spark, tiny).where("coalesce(Duplicate, 'N') <> 'Y'")
    store.merge(first)
    before, files, folders = store.read().count(), _files(store.path), store.folders()
    assert before == legs.current_legs(first).count()

    leg = store.read().where("month(FlightDate) = 3").orderBy("flight_id").limit(1)
    # Made up for the test: a second report of one leg, with another delay.
    later = leg.withColumns({"flight_id": F.lit(1).cast("bigint"), "Duplicate": F.lit("Y"), "ArrDelay": F.lit(99.0)})
    month, = store.merge(later)
    assert {m for m, folder in store.folders().items() if folder != folders[m]} == {month}
    assert files < _files(store.path)
    assert store.read().count() == before
    assert [row.ArrDelay for row in store.read([month]).where("flight_id = 1").collect()] == [99.0]
    assert store.read().join(leg.select("flight_id"), "flight_id").count() == 0

    rows = sorted(map(str, store.read().collect()))
    store.merge(later)
    assert sorted(map(str, store.read().collect())) == rows
    assert store.merge(later.limit(0)) == []


def test_a_merge_shuffles_reports_once(spark, tiny, tmp_path, capsys):
    reports = raw_records(spark, tiny)
    merged = merged_legs(reports, file_rows=20)
    merged.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    rows = sorted(map(str, legs.current_legs(reports).collect()))
    assert sorted(map(str, merged.drop("flown_in").collect())) == rows
    store = FlightStore(spark, str(tmp_path / "store"))
    store.merge(reports)
    assert sorted(map(str, store.read().collect())) == rows


def test_an_unfinished_merge_is_never_read(spark, tiny, tmp_path):
    store = FlightStore(spark, str(tmp_path / "store"))
    reports = raw_records(spark, tiny)
    store.merge(reports)
    before = store.read().count()
    # Files that a stopped merge left without listing them.
    reports.withColumn("month", F.date_format("FlightDate", "yyyy-MM")).write.partitionBy("month").parquet(f"{store.path}/legs/stopped")
    assert store.read().count() == before


def test_missed_connections_of_few_flights(spark):
    # Made-up flights: one arrives at 23:30, 40 minutes late; the others leave after midnight.
    rows = [(1, "2024-01-01", 7, 8, "A", 2200, 2330, 0.0, 40.0),
            (2, "2024-01-02", 8, 9, "A", 15, 200, 0.0, 0.0),     # leaves 5 minutes after the actual arrival
            (3, "2024-01-02", 8, 9, "A", 230, 400, None, None),  # never leaves; 180 minutes is the longest wait
            (4, "2024-01-02", 8, 9, "A", 45, 400, -6.0, None),   # leaves 29 minutes after the actual arrival
            (5, "2024-01-02", 8, 9, "A", 45, 400, -5.0, None),
            (6, "2024-01-02", 8, 9, "B", 100, 400, 0.0, None), (7, "2024-01-02", 8, 9, "A", 14, 400, 0.0, None),
            (8, "2024-01-02", 8, 9, "A", 231, 400, 0.0, None)]
    flights = spark.createDataFrame(rows, "flight_id bigint, FlightDate string, OriginAirportID int, DestAirportID int, "
                                    "Marketing_Airline_Network string, CRSDepTime int, CRSArrTime int, DepDelay double, ArrDelay double")
    found = legs.missed_connections(flights.withColumn("FlightDate", F.to_date("FlightDate")))
    assert list(map(tuple, found.collect())) == [(1, 4, 3)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_airports_are_nearest_to_their_own_group(spark, data_root, folder):
    rows = network.airport_delay_groups(spark, f"{data_root}/{folder}").collect()
    profiles, groups = np.array([row[2:6] for row in rows]), np.array([row.group_id for row in rows])
    assert set(groups) == set(range(5))
    means = np.array([profiles[groups == group].mean(axis=0) for group in range(5)])
    distances = ((profiles[:, None] - means) ** 2).sum(axis=2)
    assert (distances[np.arange(len(rows)), groups] <= distances.min(axis=1) + 0.001).all()
    by_profile = {}
    assert all(by_profile.setdefault(tuple(p), g) == g for p, g in zip(profiles, groups))


def test_few_airports_are_groups_of_their_own(spark, tiny, tmp_path):
    busiest = raw_records(spark, tiny).groupBy("OriginAirportID").count().orderBy(F.desc("count")).limit(3)
    raw_records(spark, tiny).join(busiest.drop("count"), "OriginAirportID").write.parquet(str(tmp_path / "flight_records.parquet"))
    rows = network.airport_delay_groups(spark, str(tmp_path)).collect()
    assert len({row[2:6] for row in rows}) == len({row.group_id for row in rows})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delay_influence_solves_its_equations(spark, data_root, folder):
    rows = network.airport_delay_influence(spark, f"{data_root}/{folder}").collect()
    place = {row.airport_id: i for i, row in enumerate(rows)}
    flights = network._clean_with(spark, f"{data_root}/{folder}", ["ArrDelay"], ["OriginAirportID", "DestAirportID"]).collect()
    late = np.zeros((len(rows), len(rows)))
    for row in flights:
        late[place[row.OriginAirportID], place[row.DestAirportID]] += row.ArrDelay > 15
    assert [row.n_late_out for row in rows] == late.sum(axis=1).tolist()
    arrived = late.sum(axis=0)
    shares = np.where(arrived > 0, late / np.maximum(arrived, 1), 1 / len(rows))
    exact = np.linalg.solve(np.eye(len(rows)) - 0.85 * shares, np.full(len(rows), 0.15 / len(rows)))
    assert np.array([row.influence for row in rows]) == pytest.approx(exact, rel=0.001)


def test_network_jobs_take_an_empty_table(spark, tiny, tmp_path):
    raw_records(spark, tiny).limit(0).write.parquet(str(tmp_path / "flight_records.parquet"))
    for job in (network.monthly_punctuality, network.aircraft_delay_chain, network.missed_connections, network.delay_history,
                network.airport_delay_groups, network.airport_delay_influence):
        assert job(spark, str(tmp_path)).collect() == []

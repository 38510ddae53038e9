"""Edge cases of the row-level functions on small frames built by the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.functions.clocks import clock_delay, clock_to_minutes, wrap_midnight
from tarmac.functions.features import (
    delay_label,
    departure_hour,
    holiday_flag,
    is_late,
    summer_flag,
    time_of_day,
    weekday_name,
)
from tarmac.functions.messages import consumer_line, prediction_label, producer_line


def _one_col(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_clock_to_minutes(spark):
    values = [0, 5, 856, 2359, 2400, 975, None, -5]
    got = [r[0] for r in _one_col(spark, values, "int").select(clock_to_minutes("v")).collect()]
    assert got == [0, 5, 536, 1439, 1440, 615, None, -65]
    assert dict(_one_col(spark, [1], "int").select(clock_to_minutes("v").alias("m")).dtypes)["m"] == "bigint"


def test_clock_delay_with_and_without_midnight_fold(spark):
    pairs = [(900, 926), (2350, 20), (5, 2355), (2359, 2400), (None, 100)]
    df = spark.createDataFrame(pairs, "scheduled int, actual int")
    a, s = clock_to_minutes("actual"), clock_to_minutes("scheduled")
    rows = df.select(clock_delay(a, s).alias("d"), clock_delay(a, s, wrap=True).alias("w")).collect()
    assert [r.d for r in rows] == [26, -1410, 1430, 1, None]
    assert [r.w for r in rows] == [26, 30, -10, 1, None]


def test_wrap_midnight_range(spark):
    df = spark.range(-3000, 3000).select(wrap_midnight(F.col("id")).alias("w"))
    lo, hi = df.agg(F.min("w"), F.max("w")).first()
    assert (lo, hi) == (-720, 719)


def test_threshold_labels(spark):
    df = _one_col(spark, [15.0, 16.0, 25.0, 26.0, None, float("nan")], "double")
    rows = df.select(is_late("v", 15).alias("late"), delay_label("v").alias("lab")).collect()
    assert [r.late for r in rows] == [False, True, True, True, False, False]
    assert [r.lab for r in rows] == [0, 0, 0, 1, 0, 0]


def test_departure_hour(spark):
    df = _one_col(spark, [536, 600, 1439, 1440], "bigint")
    rows = df.select(departure_hour("v").alias("h100"), departure_hour("v", 60).alias("h60")).collect()
    assert [r.h100 for r in rows] == [5, 6, 14, 14]
    assert [r.h60 for r in rows] == [8, 10, 23, 24]


def test_calendar_flags(spark):
    df = _one_col(spark, [5, 6, 8, 9, 10, 11, 12, 1, None, 13], "int")
    rows = df.select(summer_flag("v").alias("s"), holiday_flag("v").alias("h")).collect()
    assert [r.s for r in rows] == [0, 1, 1, 0, 0, 0, 0, 0, 0, 0]
    assert [r.h for r in rows] == [0, 0, 0, 0, 0, 1, 1, 0, 0, 0]


def test_time_of_day(spark):
    df = _one_col(spark, [5, 6, 11, 12, 17, 18, None], "bigint")
    assert [r[0] for r in df.select(time_of_day("v")).collect()] == [0, 1, 1, 2, 2, 3, 3]


def test_weekday_name(spark):
    df = _one_col(spark, [1, 7, 0, 8, None], "int")
    assert [r[0] for r in df.select(weekday_name("v")).collect()] == ["Monday", "Sunday", None, None, None]


def test_labels_and_lines(spark):
    df = spark.createDataFrame([(1.0, " A1", "B2", ""), (0.0, "A1", None, "Q1")],
                               "p double, o string, d string, c string")
    rows = df.select(prediction_label("p").alias("label"),
                     consumer_line(F.col("o"), F.col("d"), F.col("c"), prediction_label("p")).alias("line"),
                     producer_line(F.col("o"), F.col("d"), F.lit(-1410)).alias("sent")).collect()
    assert rows[0].label == "ATRASADO ✈ " and rows[1].label == "A TEMPO ✅"
    assert rows[0].line == " A1 → B2 |  | Previsão: ATRASADO ✈ "
    assert rows[1].line == "A1 →  | Q1 | Previsão: A TEMPO ✅"
    assert rows[0].sent == "Enviado:  A1 → B2 | ArrDelay: -1410"

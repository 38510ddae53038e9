"""Property tests: clock round trips, idempotent folds and keyed splits."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.functions.clocks import clock_to_minutes, wrap_midnight
from tarmac.operators.splits import keyed_split_flag

_SETTINGS = settings(max_examples=15, deadline=None)


@_SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=1439), min_size=1, max_size=50))
def test_minutes_round_trip_through_hhmm(spark, minutes):
    df = spark.createDataFrame([((m // 60) * 100 + m % 60, m) for m in minutes], "hhmm int, m int")
    assert df.where(clock_to_minutes("hhmm") != F.col("m")).count() == 0


@_SETTINGS
@given(st.lists(st.integers(min_value=-5000, max_value=5000), min_size=1, max_size=50))
def test_midnight_fold_is_idempotent_and_congruent(spark, delays):
    df = spark.createDataFrame([(d,) for d in delays], "d long").select("d", wrap_midnight("d").alias("w"))
    rows = df.select("d", "w", wrap_midnight("w").alias("ww")).collect()
    for r in rows:
        assert r.w == r.ww and -720 <= r.w <= 719 and (r.d - r.w) % 1440 == 0


@_SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=2**62), min_size=1, max_size=60, unique=True),
       st.integers(min_value=1, max_value=7))
def test_keyed_split_ignores_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    one = {r.k: r.t for r in df.select("k", keyed_split_flag("k").alias("t")).collect()}
    many = {r.k: r.t for r in df.repartition(parts).select("k", keyed_split_flag("k").alias("t")).collect()}
    assert one == many
    for k in keys:
        h = int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16)
        assert one[k] == (h < 0.8 * 2**32)

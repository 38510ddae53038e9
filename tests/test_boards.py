"""The live delay board and the drift watch, against a count in plain Python."""

from __future__ import annotations

import collections
import datetime

import pytest
from pyspark.sql import functions as F
from tarmac.streaming import boards

UTC = datetime.timezone.utc


def _board(rows):
    hours = collections.defaultdict(list)
    for row in rows:
        hours[row.sent // 3600, row.Origin].append(row.DepDelay)
    return sorted((hour * 3600, origin, len(delays), sum(d > 15 for d in delays), max(delays)) for (hour, origin), delays in hours.items())


def _shown(board):
    return sorted(map(tuple, board.withColumn("hour_start", F.unix_seconds("hour_start")).collect()))


def _drift(feature, live, trained):
    live, trained = collections.Counter(live), collections.Counter(trained)
    values = sorted(set(live) | set(trained))
    share = lambda counts, kept: sum(counts[v] for v in kept) / counts.total()
    if feature in boards.WATCHED_NUMBERS:
        return max(abs(share(live, values[:i]) - share(trained, values[:i])) for i in range(len(values) + 1))
    return sum(abs(share(live, [v]) - share(trained, [v])) for v in values) / 2


def test_drift_is_unknown_without_training_flights(spark, tiny, tmp_path):
    spark.read.parquet(f"{tiny}/flight_messages.parquet").write.parquet(str(tmp_path / "flight_messages.parquet"))
    spark.read.parquet(f"{tiny}/flight_records.parquet").limit(0).write.parquet(str(tmp_path / "flight_records.parquet"))
    rows = boards.message_drift(spark, str(tmp_path)).collect()
    assert rows and all(row.drift is None for row in rows)

"""A model store: trained model pairs with an append-only registry.

Every training run writes its models, scored hold-out rows and metrics into a
fresh run folder, then appends one JSON record to the store's registry. Later
jobs load the newest registered run for the same data and settings. Nothing is
ever overwritten or deleted, so concurrent readers always see complete runs.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tarmac.workspace import run_folder, store_folder

REGISTRY_DDL = (
    "run STRING, created_at DOUBLE, hour_divisor INT, auc DOUBLE, accuracy DOUBLE, f1 DOUBLE, "
    "weighted_precision DOUBLE, weighted_recall DOUBLE, n_train BIGINT, n_test BIGINT"
)


def store_key(*parts: object) -> str:
    """A short stable key for the data location and settings that produced a model."""
    return hashlib.sha1("|".join(str(p) for p in parts).encode("utf-8")).hexdigest()[:16]


def _registry(spark: SparkSession, key: str, base: str | None) -> str:
    return f"{store_folder(spark, 'models', base)}/{key}/registry"


def new_run(spark: SparkSession, key: str, base: str | None = None) -> str:
    """A fresh run folder inside the store for ``key``."""
    return run_folder(spark, f"models/{key}/runs", base=base)


def register(spark: SparkSession, key: str, record: dict, base: str | None = None) -> None:
    """Append one run record to the registry of ``key``."""
    record = dict(record, created_at=time.time())
    fields = [part.split()[0] for part in REGISTRY_DDL.split(", ")]
    row = spark.createDataFrame([tuple(record.get(f) for f in fields)], REGISTRY_DDL)
    row.coalesce(1).write.mode("append").json(_registry(spark, key, base))


def latest(spark: SparkSession, key: str, base: str | None = None) -> dict | None:
    """The newest registered run of ``key``, or None when nothing is registered yet."""
    try:
        runs = spark.read.schema(REGISTRY_DDL).json(_registry(spark, key, base))
        row = runs.orderBy(F.col("created_at").desc()).limit(1).collect()
    except AnalysisException:
        return None
    return row[0].asDict() if row else None

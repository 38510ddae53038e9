"""Analysis operators over the clean table: late flights, counts, correlations."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.clocks import wrap_midnight
from tarmac.functions.features import delay_label, is_late, weekday_name
from tarmac.schema import ANALYSIS_DELAY_MINUTES, CORRELATION_COLUMNS, LABEL, LABEL_DELAY_MINUTES


def filter_delayed(clean: DataFrame, threshold: int = ANALYSIS_DELAY_MINUTES,
                   column: str = "ArrDelay") -> DataFrame:
    """Rows whose ``column`` is strictly above ``threshold``; null and NaN are out."""
    return clean.where(is_late(column, threshold))


def class_balance(clean: DataFrame, threshold: int = LABEL_DELAY_MINUTES) -> DataFrame:
    """Rows per training label value: ``(delayed, n)``."""
    return (clean.select(delay_label("ArrDelay", threshold).alias(LABEL))
            .groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")))


def delays_by_weekday(clean: DataFrame, threshold: int = ANALYSIS_DELAY_MINUTES) -> DataFrame:
    """Late arrivals per weekday, named and ordered by weekday number.

    Rows with a null weekday are left out; weekdays with no late arrival are
    absent. The grouping is a partial-then-final aggregate, so a hot weekday
    never concentrates raw rows in one task.
    """
    return (filter_delayed(clean, threshold)
            .where(F.col("DayOfWeek").isNotNull())
            .groupBy(F.col("DayOfWeek").alias("day_of_week"))
            .agg(F.count(F.lit(1)).alias("n_delayed"))
            .select("day_of_week", weekday_name("day_of_week").alias("day_name"), "n_delayed")
            .orderBy("day_of_week"))


def correlation_matrix(clean: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered column pair, as ``(col_a, col_b, pearson)``.

    MLlib's correlation makes two distributed passes (column means, then a
    tree-aggregated Gramian of the centred rows), which is numerically stable
    and ships one small partial matrix per task. Only the k x k result reaches
    the driver, its size bounded by the column count, not the data. The
    diagonal is 1.0; a pair involving a constant column is null, not NaN. So
    is every other pair where ``clean`` has fewer than two rows.
    """
    cols = list(columns)
    spark = clean.sparkSession
    vectors = (VectorAssembler(inputCols=cols, outputCol="_numeric", handleInvalid="error")
               .transform(clean.select(*[F.col(c).cast("double").alias(c) for c in cols]))
               .select("_numeric"))
    try:
        matrix = Correlation.corr(vectors, "_numeric", "pearson").head()[0].toArray()
    except (Py4JJavaError, PySparkException):
        # MLlib takes no table of under two rows. Only a failure is worth the pass that finds out.
        if len(vectors.take(2)) == 2:
            raise
        matrix = np.full((len(cols), len(cols)), np.nan)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            value = 1.0 if i == j else float(matrix[i][j])
            rows.append((a, b, None if math.isnan(value) else value))
    return spark.createDataFrame(rows, "col_a string, col_b string, pearson double")


def delays_by_category(clean: DataFrame, columns: Sequence[str],
                       threshold: int = ANALYSIS_DELAY_MINUTES) -> DataFrame:
    """Flights and late arrivals per value of each category column.

    Returns ``(column_name, category, n_flights, n_delayed, delayed_share)``.
    Each row contributes one (column, value) pair per column, and the counts
    are partial-then-final aggregates, so a value holding a large share of all
    flights is pre-aggregated in every task before the shuffle.
    """
    late = is_late("ArrDelay", threshold).cast("int")
    pairs = clean.select(late.alias("_late"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category")) for c in columns
    ])).alias("_kv")).select("_kv.column_name", "_kv.category", "_late")
    return (pairs.groupBy("column_name", "category")
            .agg(F.count(F.lit(1)).alias("n_flights"), F.sum("_late").cast("bigint").alias("n_delayed"))
            .withColumn("delayed_share", F.col("n_delayed") / F.col("n_flights")))


def midnight_distortion_count(clean: DataFrame) -> DataFrame:
    """Clean rows, and rows whose departure or arrival delay changes under the midnight fold."""
    return clean.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("DepDelay") != wrap_midnight("DepDelay")).cast("bigint").alias("n_dep_distorted"),
        F.count_if(F.col("ArrDelay") != wrap_midnight("ArrDelay")).cast("bigint").alias("n_arr_distorted"),
    )

"""Feature preprocessing for the delay model: hour, category indexes, vector, scaling.

The hour feature is a stage of the fitted pipeline, so its divisor is saved
with the model and training, batch scoring and stream scoring cannot drift
apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.schema import CATEGORY_FEATURES, NUMERIC_FEATURES

RAW_FEATURES = "features_raw"
FEATURES = "features"


def index_columns(categories: Sequence[str] = CATEGORY_FEATURES) -> list[str]:
    return [f"{c}_idx" for c in categories]


def feature_slots(numeric: Sequence[str] = NUMERIC_FEATURES,
                  categories: Sequence[str] = CATEGORY_FEATURES) -> list[str]:
    """Names of the vector slots, in order."""
    return list(numeric) + index_columns(categories)


def hour_stage(divisor: int = 100) -> SQLTransformer:
    """Pipeline stage adding ``hour = floor(CRSDepTime / divisor)``."""
    return SQLTransformer(statement=f"SELECT *, FLOOR(CRSDepTime / {int(divisor)}) AS hour FROM __THIS__")


def category_indexer(categories: Sequence[str] = CATEGORY_FEATURES) -> StringIndexer:
    """One indexer for all code columns: most frequent code first, ties by code.

    Codes never seen while fitting, and nulls, get the index equal to the
    number of fitted codes of that column.
    """
    return StringIndexer(inputCols=list(categories), outputCols=index_columns(categories),
                         handleInvalid="keep", stringOrderType="frequencyDesc")


def assembler(numeric: Sequence[str] = NUMERIC_FEATURES,
              categories: Sequence[str] = CATEGORY_FEATURES) -> VectorAssembler:
    """Packs the slots into one vector; a null or NaN input is an error."""
    return VectorAssembler(inputCols=feature_slots(numeric, categories), outputCol=RAW_FEATURES,
                           handleInvalid="error")


def scaler() -> StandardScaler:
    """Divides each slot by its sample standard deviation, without centring."""
    return StandardScaler(inputCol=RAW_FEATURES, outputCol=FEATURES, withMean=False, withStd=True)


def preprocessing(hour_divisor: int = 100) -> Pipeline:
    """Hour, indexing, assembling and scaling as one pipeline to fit."""
    return Pipeline(stages=[hour_stage(hour_divisor), category_indexer(), assembler(), scaler()])


def as_array(column: str) -> Column:
    """A vector column as ``array<double>``."""
    return vector_to_array(F.col(column), "float64")


def scaler_std(model: PipelineModel) -> list[float]:
    """The fitted per-slot standard deviations of a preprocessing model."""
    return [float(x) for x in model.stages[-1].std.toArray()]


def category_vocabulary(df: DataFrame, categories: Sequence[str] = CATEGORY_FEATURES) -> DataFrame:
    """Each code of each category column with its row count and index.

    Codes are counted with a partial-then-final aggregate, so a hot code never
    gathers its rows in one task; only the per-column vocabularies, bounded by
    the number of distinct codes, are ranked.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in categories
    ])).alias("kv")).select("kv.*").where(F.col("category").isNotNull())
    counts = stacked.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("n_rows"))
    order = Window.partitionBy("column_name").orderBy(F.col("n_rows").desc(), F.col("category").asc())
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("double"))

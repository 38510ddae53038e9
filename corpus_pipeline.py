"""From raw documents to packed training windows, in five stages.

Each stage is written as Parquet and read again by the next, so a lost
executor or a stopped run costs one stage at most. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tarmac.llm import packing, queries, secret_formats, similar_prints, source_mixing
from tarmac.llm.tables import written
from tarmac.workspace import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    judged = queries.judged_documents(spark, docs, sf_dir, name="quality verdict")
    return judged.where("`quality verdict`.kept").drop("quality verdict")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similar_prints.keep_one(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, credentials replaced by a mark; ``n_chars`` follows the new text."""
    return secret_formats.redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in an order that holds each source's share throughout."""
    return source_mixing.mixed(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of every document and their places in windows of 2,048 tokens, which follow the mixture."""
    return packing.pack_documents(source_mixing.in_written_order(docs), queries.vocabulary_file())


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("source mixture", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs

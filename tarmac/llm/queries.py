"""Corpus jobs over a folder of tables (``<dir>/<table>.parquet``), one function per job."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tarmac.llm import (item_search, language_id, language_model, main_text, packing, quality_rules, secret_formats,
                        similar_prints, source_mixing, vector_search, web_archives)
from tarmac.workspace import table_path


def _documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents")).select(*columns)


def vocabulary_file() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a mixture of the sources, and its source's share of 1,000."""
    return source_mixing.mix_positions(_documents(spark, tables_dir, "doc_id", "source"))


def judged_documents(spark: SparkSession, docs: DataFrame, tables_dir: str, **options) -> DataFrame:
    """The quality rules' verdicts; abusive words are learned from the labelled documents."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    abuse = quality_rules.learn_abuse(docs, labels)
    chance = quality_rules.measure_abuse_chance(docs, labels, abuse)
    return quality_rules.judge(docs, abuse=abuse, abuse_chance=chance, **options)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = _documents(spark, tables_dir, "doc_id", "text")
    judged = judged_documents(spark, docs, tables_dir, report=quality_rules.MEASURES)
    n_words, repeated = F.col("quality.n_words"), F.col("quality.n_repeat_words")
    return judged.select("doc_id", *(f"quality.{name}" for name in quality_rules.MEASURES),
                         ((n_words < 50) | (100 * repeated > 50 * n_words)).alias("base_failed"), "quality.kept",
                         "quality.rejected_by")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the least id among its near copies."""
    groups = similar_prints.near_copies(_documents(spark, tables_dir, "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _spelled(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in every document: counts by kind, their spans and a digest of the fixed kinds' spans."""
    found = secret_formats.find_secrets(_documents(spark, tables_dir, "doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    fixed = F.filter("secrets", lambda s: s["kind"].isin(*secret_formats.KINDS))
    return found.select("doc_id", *(of_kind(kind).alias(f"n_{kind}") for kind in secret_formats.KINDS),
                        F.sha2(_spelled(fixed), 256).alias("base_sha256"), _spelled(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every tokenised document lies in the training windows."""
    pieces = packing.pack_documents(_documents(spark, tables_dir, "doc_id", "text"), vocabulary_file())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, pages with equal content once, and list what the archives hold."""
    name = lambda page: F.concat(F.lit("urn:page:"), page.cast("string"))
    number = lambda urn: F.expr(f"try_cast(substring_index({urn}, ':', -1) as bigint)")
    pages = web_archives.mark_revisits(spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html"))
    archives = web_archives.write_archives(pages.select(
        F.coalesce(name(F.col("page_id")), F.lit("urn:page:")).alias("record_id"), F.col("url").alias("uri"),
        F.col("html").alias("payload"), name(F.col("first_id")).alias("refers_to")))
    whole = web_archives.read_archives(archives).where("last")
    stored = F.col("record_type") == "response"
    return whole.select(number("record_id").alias("page_id"),
                        F.when(stored, F.col("bytes_so_far")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
                        F.when(stored, F.col("digest_so_far")).otherwise(F.col("payload_digest")).alias("payload_digest"),
                        "record_type", number("refers_to").alias("refers_to"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, by a tagger fitted to four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    tagger = language_id.fit_tagger(_documents(spark, tables_dir, "doc_id", "text", "lang").where(~held_out))
    found = language_id.add_language(_documents(spark, tables_dir, "doc_id", "text"), tagger)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.label").alias("lang_pred"), "language.score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a language model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = language_model.score_documents(_documents(spark, tables_dir, "doc_id", "text"), ~held_out)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def item_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find texts that give its answers away."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return item_search.rank_documents(items, _documents(spark, tables_dir, "doc_id", "text"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, in steps of 1/256.

    Embeddings that are null or hold a null, NaN or infinite component take no part.
    """
    component = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vectors = (spark.read.parquet(table_path(tables_dir, "embeddings")).where(F.forall("embedding", component))
               .select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector")))
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def reference_sql() -> dict[str, str]:
    """What some of these jobs return, as DuckDB SQL over the tables, by the job's name."""
    return {path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
            for path in resources.files(__package__).joinpath("sql").iterdir() if path.name.endswith(".sql")}

"""MinHash fingerprints of documents, and near copies found by their bands."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.quality_rules import word_codes

SLOTS = 128
BANDS, BAND_SLOTS = 25, 5
SHINGLE = 5

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 63, SLOTS, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, SLOTS, np.uint64)[:, None]


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """64-bit codes of the runs of ``size`` words, A-Z in lower case; a shorter text is one run."""
    codes = word_codes((text or "").encode().lower().split())
    if not len(codes):
        return codes
    runs = max(1, len(codes) - size + 1)
    mixed = np.zeros(runs, np.uint64)
    for shift in range(min(size, len(codes))):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[shift:shift + runs]
    return mixed ^ (mixed >> np.uint64(29))


def signature(text: str | None) -> bytes:
    """The least value of each universal hash over the shingles, its low 16 bits kept."""
    codes = shingles(text)
    least = np.full(SLOTS, 0xFFFFFFFF, np.uint64)
    for part in range(0, len(codes), 1024):  # small enough to stay in the processor's cache
        hashed = (codes[part:part + 1024] * _FACTORS + _OFFSETS) >> np.uint64(32)
        np.minimum(least, hashed.min(axis=1), out=least)
    return least.astype("<u2").tobytes()


def _signatures(texts: pa.Array) -> pa.Array:
    return pa.array([signature(text.as_py()) for text in texts], pa.binary())


def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    left, right = (np.frombuffer(b"".join(side.to_pylist()), "<u2").reshape(-1, SLOTS) for side in (a, b))
    return pa.array((left == right).mean(axis=1))


def _jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = ((set(shingles(x.as_py()).tolist()), set(shingles(y.as_py()).tolist())) for x, y in zip(a, b))
    return pa.array([len(x & y) / len(x | y) if x or y else 1.0 for x, y in pairs], pa.float64())


def add_fingerprint(docs: DataFrame, *, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the 256-byte MinHash fingerprint of each text over runs of five words.

    Equal texts have equal fingerprints. Texts without words, nulls included,
    share one that is like no other. Rows are independent: order, repeats and
    other columns don't matter, and a column of that name is replaced.
    """
    return docs.withColumn(name, F.arrow_udf(_signatures, "binary")(F.col(text_column).cast("string")))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated Jaccard likeness (0 to 1) of the texts behind two fingerprints, neither null."""
    return F.arrow_udf(_likeness, "double")(a, b)


def near_copies_of(wanted: DataFrame, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                   least: float = 0.8) -> DataFrame:
    """Rows of ``docs`` whose text is like one of ``wanted``: wanted_id, doc_id and their exact likeness.

    Fingerprints that agree in one of 25 bands are candidates, which finds all
    but one in 10,000 pairs at 0.8; exact Jaccard likeness of the five-word
    shingles decides. Equal texts are compared once, and each pair of ids is
    returned once; a row isn't matched with itself. Texts without words match
    nothing. Null ids are ignored; empty tables give no rows.
    """
    def banded(table: DataFrame, side: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        rows = table.select(F.col(id_column).cast("bigint").alias(f"{side}_id"),
                            F.col(text_column).cast("string").alias("text")).where("text rlike '[^ \\\\t-\\\\r]'")
        rows = rows.where(f"{side}_id is not null").withColumn(side, F.sha2("text", 256))
        texts = rows.groupBy(side).agg(F.min("text").alias(f"{side}_text"))
        bands = F.array(*(F.struct(F.lit(i).alias("band"), F.substring("fingerprint", 1 + 2 * BAND_SLOTS * i,
                                                                      2 * BAND_SLOTS).alias("slots"))
                          for i in range(BANDS)))
        keys = add_fingerprint(texts, text_column=f"{side}_text").select(side, F.explode(bands).alias("key"))
        return rows.select(f"{side}_id", side), texts, keys

    wanted_ids, wanted_texts, wanted_keys = banded(wanted, "wanted")
    doc_ids, doc_texts, doc_keys = banded(docs, "doc")
    alike = (wanted_keys.join(doc_keys, "key").select("wanted", "doc").distinct()
             .join(wanted_texts, "wanted").join(doc_texts, "doc")
             .withColumn("likeness", F.arrow_udf(_jaccard, "double")("wanted_text", "doc_text")).where(F.col("likeness") >= least))
    return (alike.select("wanted", "doc", "likeness").join(wanted_ids, "wanted").join(doc_ids, "doc")
            .where("wanted_id != doc_id").select("wanted_id", "doc_id", "likeness").distinct())

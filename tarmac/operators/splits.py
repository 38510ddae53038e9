"""Train/test splits: a repeatable keyed split and a seeded random split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296


def key_hash(key: Column | str, seed: int = 42) -> Column:
    """The first 8 hex digits of md5('<seed>:<key>') as a number below 2^32.

    It depends only on the key, so it is the same under any partitioning, row
    order, recomputation or executor loss.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_split_flag(key: Column | str, seed: int = 42, fraction: float = 0.8) -> Column:
    """True for training rows: those whose :func:`key_hash` is below fraction x 2^32."""
    return key_hash(key, seed) < F.lit(fraction * _TWO_POW_32)


def keyed_split(df: DataFrame, key: str, seed: int = 42, fraction: float = 0.8,
                flag: str = "is_train") -> DataFrame:
    """``df`` with a boolean ``flag`` column from :func:`keyed_split_flag`."""
    return df.withColumn(flag, keyed_split_flag(key, seed, fraction))


def random_split(df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42,
                 flag: str = "is_train") -> DataFrame:
    """``df`` with a pseudo-random boolean ``flag`` from Spark's seeded ``randomSplit``.

    ``randomSplit`` sorts each partition before sampling, so the two sides are
    disjoint and complete as long as the input's partitions are stable; call it
    on a written table, not on the output of a shuffle.
    """
    train, test = df.randomSplit(list(weights), seed=seed)
    return train.withColumn(flag, F.lit(True)).unionByName(test.withColumn(flag, F.lit(False)))

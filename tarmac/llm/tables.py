"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, Row, Window, functions as F

from tarmac.workspace import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    Later steps then start from files: a lost executor costs a reread, never a
    repeat of the work above.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def blocks(rows: Iterable[Row], size: Callable[[Row], int], limit: int) -> Iterator[list[Row]]:
    """``rows`` in blocks whose sizes add up to ``limit`` at most; a larger row is a block of its own."""
    block, held = [], 0
    for row in rows:
        if block and held + size(row) > limit:
            yield block
            block, held = [], 0
        block.append(row)
        held += size(row)
    if block:
        yield block


def merge_best(found: DataFrame, key: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of every ``key`` by ``order``, with their ``rank`` from 1.

    ``found`` holds up to ``k`` rows a key from every task. They are merged in
    two steps, so that no task gets those of all tasks.
    """
    place = lambda *columns: F.row_number().over(Window.partitionBy(*columns).orderBy(*order))
    parts = found.withColumn("part", F.spark_partition_id() % 1024)
    return (parts.withColumn("rank", place(key, "part")).where(F.col("rank") <= k)
            .withColumn("rank", place(key)).where(F.col("rank") <= k).drop("part"))

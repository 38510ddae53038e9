"""Exact nearest vectors by inner product, one component (term) at a time.

Every query is scored against every vector: no index, no pruning and no
approximation. The queries go out in blocks of bounded size. Each task turns
its vectors into one posting list per component, adds each list, times the
queries' weights for that component, to an array of scores, and keeps the best
few of every query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tarmac.llm.tables import blocks, merge_best
from tarmac.workspace import run_folder

#: Components of all queries that one pass over the vectors handles; an id and its best finds count as 64.
BLOCK = 4_000_000
#: Queries and vectors whose scores are added up together, small enough for a processor's cache.
QUERIES, VECTORS = 64, 1024
NEAREST = "query_id bigint, rank int, vec_id bigint, score bigint"

_NONE = np.iinfo(np.int64).min


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lists), lengths.max(initial=0)), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


def _postings(column: np.ndarray) -> tuple[slice | np.ndarray, np.ndarray]:
    """Where a component isn't zero, and its values there; for one that rarely is zero, all of it."""
    places = np.flatnonzero(column)
    return (places, column[places]) if 4 * len(places) < len(column) else (slice(None), column)


def _scores(queries: np.ndarray, postings: list, n_vectors: int) -> np.ndarray:
    """Inner product of every query with every vector, added up component by component."""
    scores = np.zeros((len(queries), n_vectors), queries.dtype)
    for weights, (places, values) in zip(queries.T, postings):
        asking, weights = _postings(weights)
        if isinstance(asking, slice):
            scores[:, places] += np.multiply.outer(weights, values)
        else:
            for query, weight in zip(asking, weights):
                scores[query, places] += weight * values
    return scores


def _highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Marks the ``k`` highest scores of each row; of equal ones the leftmost."""
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    above, equal = scores > least, scores == least
    return above | equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have the columns ``vec_id`` and ``vector``, a list of whole
    numbers without nulls; others are ignored. Ties go to the smaller vec_id.
    A query is never compared with rows of its own id. Where lists differ in
    length, missing components count as 0. Scores are exact up to 64 bits.
    Rows with a null id or vector take no part; a query that is repeated
    exactly counts once.
    """
    spark = vectors.sparkSession
    known = lambda df: df.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>"))
    # In the order of their ids, so that of equal scores the first one met stays.
    vectors = known(vectors).sortWithinPartitions("vec_id")
    out, first = run_folder(spark, "nearest"), 0
    spark.createDataFrame([], NEAREST).write.parquet(out)
    for block in blocks(known(queries).distinct().toLocalIterator(), lambda row: 64 + len(row.vector), BLOCK):
        asked = spark.sparkContext.broadcast((
            np.array([row.vec_id for row in block]), _matrix(pa.array([row.vector for row in block], pa.list_(pa.int64())))))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, weights = asked.value
            heaviest = int(np.abs(weights).max(initial=0)) * weights.shape[1]
            best = np.full((len(query_ids), k), _NONE)
            best_ids = np.zeros_like(best)
            for batch in (whole.slice(start, VECTORS) for whole in batches for start in range(0, whole.num_rows, VECTORS)):
                ids, rows = batch.column(0).to_numpy(), _matrix(batch.column(1))
                # Half the width where no sum can pass it: twice the speed.
                kind = np.int32 if heaviest * int(np.abs(rows).max(initial=0)) < 2**31 else np.int64
                postings = [_postings(column) for column in np.ascontiguousarray(rows.T, kind)]
                for part in (slice(start, start + QUERIES) for start in range(0, len(query_ids), QUERIES)):
                    scores = _scores(weights[part].astype(kind), postings, len(ids)).astype(np.int64)
                    scores[query_ids[part, None] == ids] = _NONE
                    scores = np.hstack([best[part], scores])
                    chosen = _highest(scores, k)
                    all_ids = np.hstack([best_ids[part], np.broadcast_to(ids, (len(scores), len(ids)))])
                    best[part], best_ids[part] = scores[chosen].reshape(-1, k), all_ids[chosen].reshape(-1, k)
            queries, places = np.nonzero(best > _NONE)
            yield pa.RecordBatch.from_pydict({"query": first + queries, "query_id": query_ids[queries],
                                              "vec_id": best_ids[queries, places], "score": best[queries, places]})

        found = vectors.mapInArrow(search, "query bigint, query_id bigint, vec_id bigint, score bigint")
        merge_best(found, "query", [F.desc("score"), "vec_id"], k).select(
            "query_id", "rank", "vec_id", "score").write.mode("append").parquet(out)
        asked.destroy()
        first += len(block)
    return spark.read.schema(NEAREST).parquet(out)

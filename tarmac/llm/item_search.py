"""Ranked search turned round: documents stream past an index of the items they are ranked for.

The items (benchmark questions, say) are few and the documents many. So the
index is built over the items' terms and sent to every task, which reads its
documents once, looks up each one's terms and keeps the best documents of
every item in a heap. Only the heaps are merged.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from tarmac.llm.tables import blocks, merge_best
from tarmac.workspace import run_folder

#: Size of the items handled in one pass over the documents: bytes of text, and 1,000 for each item's heap.
BLOCK = 64_000_000
#: A long text is taken apart in slices of about this many bytes.
SLICE = 1 << 20
RANKS = "item_id bigint, rank int, doc_id bigint, score bigint"

# A term is made of ASCII letters and digits and of all characters beyond ASCII.
_BETWEEN = re.compile(rb"[\x00-/:-@\[-`{-\x7f]")
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def count_terms(text: bytes) -> Counter:
    """Each term of a UTF-8 text and how often it occurs; A-Z count as a-z."""
    counts, start = Counter(), 0
    while start < len(text):
        gap = _BETWEEN.search(text, start + SLICE)
        end = gap.end() if gap else len(text)
        counts.update(text[start:end].translate(_FOLDED).split())
        start = end
    return counts


class ItemIndex:
    """Inverted index of some items: for every term, the places of the items that hold it."""

    def __init__(self, texts: list[str | None]) -> None:
        postings: dict[bytes, list[int]] = {}
        for place, text in enumerate(texts):
            for term in count_terms((text or "").encode()):
                postings.setdefault(term, []).append(place)
        self.n_items = len(texts)
        self.numbers = {term: number for number, term in enumerate(postings)}
        self.items = [np.array(places, np.int32) for places in postings.values()]

    def find(self, counts: Counter) -> list[tuple[int, int]]:
        """The number of each term of the index in ``counts``, with its count."""
        if len(counts) > len(self.numbers):
            return [(number, counts[term]) for term, number in self.numbers.items() if term in counts]
        return [(self.numbers[term], n) for term, n in counts.items() if term in self.numbers]


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Counter]]:
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            yield doc_id, count_terms(text.as_py() or b"")


def _corpus_counts(docs: DataFrame, index: Broadcast) -> dict[int, int]:
    """Documents that hold each term of the index; at -1 all documents with a term, at -2 their terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for _, counts in _documents(batches):
            held.update(number for number, _ in index.value.find(counts))
            held[-1] += bool(counts)
            held[-2] += counts.total()
        yield pa.RecordBatch.from_pydict({"term": pa.array(held.keys(), pa.int32()), "n": pa.array(held.values(), pa.int64())})

    return dict(docs.mapInArrow(count, "term int, n bigint").groupBy("term").agg(F.sum("n")).collect())


def _best_in_tasks(docs: DataFrame, index: Broadcast, corpus: dict[int, int], first_item: int, k: int) -> DataFrame:
    """Up to ``k`` best documents of every item from each task."""
    n_docs, n_terms = corpus.get(-1, 0), corpus.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * corpus.get(term, 0) + 1)))
               for term in range(len(index.value.items))]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value.items
        heaps = [[] for _ in range(index.value.n_items)]
        # The score a document needs at least to enter an item's heap.
        floors = np.ones(len(heaps), np.int64)
        for doc_id, counts in _documents(batches):
            found = index.value.find(counts)
            if doc_id is None or not found:
                continue
            length = 8 * (10 + 90 * counts.total() * n_docs // n_terms)
            gains = [weights[term] * (1_000_000_000 * n // (1000 * n + length)) for term, n in found]
            postings = [items[term] for term, _ in found]
            scores = np.zeros(len(heaps), np.int64)
            np.add.at(scores, np.concatenate(postings), np.repeat(gains, [len(places) for places in postings]))
            for item in np.flatnonzero(scores >= floors).tolist():
                entry = int(scores[item]), -doc_id
                if len(heaps[item]) < k:
                    heapq.heappush(heaps[item], entry)
                else:
                    heapq.heappushpop(heaps[item], entry)
                if len(heaps[item]) == k:
                    floors[item] = heaps[item][0][0]
        for item, heap in enumerate(heaps):
            if heap:
                scores, ids = zip(*heap)
                yield pa.RecordBatch.from_pydict({"item": pa.array([first_item + item] * len(heap), pa.int64()),
                                                  "doc_id": pa.array([-i for i in ids], pa.int64()),
                                                  "score": pa.array(scores, pa.int64())})

    return docs.mapInArrow(search, "item bigint, doc_id bigint, score bigint")


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``items`` has the columns ``item_id`` and ``text``, ``docs`` has ``doc_id``
    and ``text``; others are ignored. A document's score sums over the item's
    terms, each once, what the term is worth (more if few documents hold it)
    times a share that grows with its count and falls with the document's
    length. Scores are whole numbers, so every run gives the same ones. Ties
    go to the smaller doc_id. Documents that score 0 are left out, so an item
    without terms (null or empty text) gives no row. Documents without an id
    are counted, but never listed. An item that is repeated exactly counts
    once; items that share an id but not the text are ranked each for itself.

    The items are taken in blocks of bounded size, each with two passes over
    the documents: one counts terms, the other ranks.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    out, first = run_folder(spark, "item_ranks"), 0
    spark.createDataFrame([], RANKS).write.parquet(out)
    rows = items.select("item_id", "text").distinct().toLocalIterator()
    for block in blocks(rows, lambda row: 1000 + len(row.text or ""), BLOCK):
        index = spark.sparkContext.broadcast(ItemIndex([row.text for row in block]))
        found = _best_in_tasks(docs, index, _corpus_counts(docs, index), first, k)
        best = merge_best(found, "item", [F.desc("score"), "doc_id"], k)
        ids = spark.createDataFrame([(first + i, row.item_id) for i, row in enumerate(block)], "item bigint, item_id bigint")
        best.join(ids, "item").select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(out)
        index.destroy()
        first += len(block)
    return spark.read.schema(RANKS).parquet(out)

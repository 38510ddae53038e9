"""Pack tokenised documents into training windows by multiway differencing."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
PACKED = ("doc_id bigint, start bigint, length bigint, tokens binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def balanced_windows(lengths: np.ndarray, n_windows: int) -> np.ndarray:
    """Deal pieces to ``n_windows`` windows of near-equal total length; returns each piece's window.

    Karmarkar-Karp differencing: every piece starts as a partial partition of
    its own. The two partitions with the widest gap between their fullest and
    emptiest window are merged, fullest onto emptiest, until one is left.
    """
    n = len(lengths)
    parent = np.arange(n)
    heap = []
    for i, length in enumerate(lengths):
        sums, heads = np.zeros(n_windows, np.int64), np.full(n_windows, -1)
        sums[0], heads[0] = length, i
        heap.append((-int(length), i, sums, heads))
    heapq.heapify(heap)
    for ticket in range(n, 2 * n - 1):
        _, _, sums_a, heads_a = heapq.heappop(heap)
        _, _, sums_b, heads_b = heapq.heappop(heap)
        sums, other = sums_a + sums_b[::-1], heads_b[::-1]
        both = (heads_a >= 0) & (other >= 0)
        parent[other[both]] = heads_a[both]
        heads = np.where(heads_a >= 0, heads_a, other)
        order = np.argsort(-sums, kind="stable")
        sums, heads = sums[order], heads[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), ticket, sums, heads))
    while (parent[parent] != parent).any():
        parent = parent[parent]
    window = np.zeros(n, np.int64)
    heads = heap[0][3]
    window[heads[heads >= 0]] = np.flatnonzero(heads >= 0)
    return window[parent]


def fit_windows(lengths: np.ndarray, capacity: int, bundle: int = 64) -> np.ndarray:
    """Window of each piece, none above ``capacity``: the window count rises until the fullest one fits.

    Neighbours that begin within the same ``bundle`` ids are dealt together, so
    that any number of tiny pieces takes little memory.
    """
    n_windows = max(1, -(-int(lengths.sum()) // capacity))
    _, bundles = np.unique((np.cumsum(lengths) - lengths) // bundle, return_inverse=True)
    totals = np.bincount(bundles, lengths).astype(np.int64)
    while True:
        window = balanced_windows(totals, n_windows)
        if np.bincount(window, totals).max() <= capacity:
            return window[bundles]
        n_windows += 1


class _Encoder:
    """Token ids of whole texts by the fast library, or by the robust one for what the first can't take."""

    def __init__(self, ranks: bytes, vocabulary: bytes) -> None:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table,
                                      special_tokens={END_OF_TEXT: len(table)})
        self.vocabulary = vocabulary

    @cached_property
    def robust(self) -> Tokenizer:
        return Tokenizer.from_buffer(self.vocabulary)

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of a million blanks is too long for its pattern
            return np.array(self.robust.encode(text, add_special_tokens=False).ids)


def _columns(pieces: list[tuple], window: np.ndarray, first: int) -> pa.RecordBatch:
    order = np.argsort(window, kind="stable")
    lengths = np.array([pieces[i][2] for i in order])
    window = window[order]
    before = np.cumsum(lengths) - lengths
    opens = np.r_[True, window[1:] != window[:-1]]
    offsets = before - np.maximum.accumulate(np.where(opens, before, 0))
    sequence = first + np.cumsum(opens) - 1
    doc_id, start, length, tokens, total = zip(*(pieces[i] for i in order))
    types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in
         zip((doc_id, start, length, tokens, total, sequence, offsets), types)],
        names=[field.split()[0] for field in PACKED.split(", ")])


def pack_documents(docs: DataFrame, ranks_path: str, *, id_column: str = "doc_id", text_column: str = "text",
                   window: int = 2048, end_id: int = 1, piece: int = 512, group_windows: int = 256) -> DataFrame:
    """Tokenise every document and pack the tokens into windows of at most ``window`` ids.

    Each document ends with ``end_id``. Its full windows become sequences of
    their own; the rest is cut into pieces of at most ``piece`` ids, and the
    pieces of about ``group_windows`` windows are dealt out together so that
    the windows are nearly equally full. Work stays within the input's
    partitions: nothing is shuffled, and a repeated task gives the same rows.

    Returns one row per piece: its document, first id and length, its ids as
    little-endian unsigned 32-bit numbers, the document's id count, and the
    sequence and offset where it lies. A null text counts as empty and holds
    only the end id; repeated rows are packed once each; other columns are
    ignored; an empty table gives no rows.

    ``ranks_path`` is a byte-level BPE vocabulary in tiktoken's rank format;
    beside it lies the same one as .json. Both are read once on Spark's driver
    and broadcast.
    """
    spark = docs.sparkSession
    files = Path(ranks_path), Path(ranks_path).with_suffix(".json")
    vocabulary = spark.sparkContext.broadcast([file.read_bytes() for file in files])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _Encoder(*vocabulary.value)
        sequence = TaskContext.get().partitionId() << 40
        pieces: list[tuple] = []
        held = 0
        for batch in batches:
            full: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                whole = len(ids) // window * window
                cuts = [*range(0, whole, window), *range(whole, len(ids), piece), len(ids)]
                for start, stop in zip(cuts, cuts[1:]):
                    cut = (doc_id, start, stop - start, ids[start:stop].tobytes(), len(ids))
                    if stop - start == window:
                        full.append(cut)
                    else:
                        pieces.append(cut)
                        held += stop - start
                if held >= group_windows * window:
                    dealt = fit_windows(np.array([p[2] for p in pieces]), window)
                    yield _columns(pieces, dealt, sequence)
                    sequence += int(dealt.max()) + 1
                    pieces, held = [], 0
                if len(full) >= group_windows:
                    yield _columns(full, np.arange(len(full)), sequence)
                    sequence += len(full)
                    full = []
            if full:
                yield _columns(full, np.arange(len(full)), sequence)
                sequence += len(full)
        if pieces:
            yield _columns(pieces, fit_windows(np.array([p[2] for p in pieces]), window), sequence)

    return (docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(pack, PACKED))

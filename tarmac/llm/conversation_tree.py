"""The tree of shared beginnings of conversations, and what training on them once would save.

A node is a distinct sequence of first turns. The tree is peeled from its
deepest turns: conversations that end at a depth join the nodes that are left
there, their last turn is stripped, and nodes that have become equal are
merged. What a node needs to know of its subtree is handed up on the way.

Texts never travel: every turn is known by a digest of 128 bits. Tasks take
conversations in the order of these digests, so each peels almost all of its
nodes to the end. Nodes that reach into the next task are finished in a second
round, which has a row for each of them at most.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.tables import written

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
_PEELED = f"{NODE}, node_key binary, parent_key binary, path binary, sizes array<int>"
_ARROW = pa.schema([*((name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", *COUNTS)), ("ends_sha256", pa.string()),
                    *((name, pa.binary()) for name in ("node_key", "parent_key", "path")), ("sizes", pa.list_(pa.int32()))])
_MARK = 16  # bytes of a turn's digest
_NO_ENDS = hashlib.sha256().hexdigest()
#: The ids of equal conversations are gathered in rows for as many ids.
_ID_RANGE = 1024


def sequences(turns: DataFrame) -> DataFrame:
    """Each conversation of a table of turns (``conv_id``, ``turn``, ``role``, ``text``) as one row.

    ``turns`` lists each turn's digest and its text's code points, by turn
    number, null first. Turns with one number are ordered by role, then by how
    their texts begin. A null role or text counts as empty. Rows without a
    ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    turn = F.struct("turn", role.alias("role"), F.left(text, F.lit(32)).alias("begins"),
                    F.substring(digest, 1, _MARK).alias("mark"), F.length(text).alias("size"))
    listed = turns.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t["mark"], t["size"])).alias("turns"))


@dataclass
class _Node:
    """What is known of a node, or of the part of it that one task holds."""

    start: int  # places of its first and last conversation in the task
    end: int
    conv_id: int | None = None
    counts: list[int] = field(default_factory=lambda: [0, 0, 0, 0])
    ends: str | None = None
    is_open: bool = False  # whether it may reach into another task
    is_child: bool = False

    def take_in(self, other: _Node) -> None:
        """Add a child, or another part of this node."""
        self.end = other.end
        self.is_open |= other.is_open
        if other.is_child and other.is_open:
            return  # the second round hands up what an open child holds
        n_convs, n_children, n_leaves, saved = other.counts
        added = n_convs, 1 if other.is_child else n_children, n_leaves, saved
        self.counts = [a + b for a, b in zip(self.counts, added)]
        self.conv_id = other.conv_id if self.conv_id is None else min(self.conv_id, other.conv_id)
        if not other.is_child:
            self.ends = self.ends or other.ends


def _common_turns(a: bytes, b: bytes) -> int:
    n = 0
    while n < min(len(a), len(b)) and a[n:n + _MARK] == b[n:n + _MARK]:
        n += _MARK
    return n // _MARK


def _prefix_keys(path: bytes) -> list[bytes]:
    """A key for every node on the way from the root to the end of ``path``."""
    running = hashlib.blake2b(digest_size=_MARK)
    keys = [running.digest()]
    for start in range(0, len(path), _MARK):
        running.update(path[start:start + _MARK])
        keys.append(running.digest())
    return keys


def _peel(paths: list[bytes], sizes: list[list[int]], ended: list[_Node], whole: bool) -> Iterator[tuple]:
    """Peel the conversations of a task, sorted by path; ``whole`` if no other task has any.

    Gives a row for every finished node, and one with its path for every open
    node that something was found of.
    """
    if not paths:
        return
    shared = [0, *map(_common_turns, paths, paths[1:])]
    ending = defaultdict(list)
    for path, node in zip(paths, ended):
        node.is_open = not whole and node.start in (0, len(paths) - 1)
        ending[len(path) // _MARK].append(node)
    keys = {place: _prefix_keys(paths[place]) for place in (range(len(paths)) if whole else {0, len(paths) - 1})}
    left: list[_Node] = []
    for depth in range(max(ending), -1, -1):
        nodes, children = [], []
        for part in sorted(left + ending.pop(depth, []), key=lambda node: (node.start, node.is_child)):
            if not nodes or shared[part.start] < depth:
                nodes.append(_Node(part.start, part.end))
                children.append([])
            nodes[-1].take_in(part)
            if part.is_child and not part.is_open:
                children[-1].append(part)
        for node, own in zip(nodes, children):
            known_at = node.start if node.start in keys else node.end
            key = keys[known_at][depth] if node.is_open or whole else None
            for child in own:
                yield (child.conv_id, depth + 1, None if node.is_open else node.conv_id, *child.counts, child.ends or _NO_ENDS,
                       keys[child.start][depth + 1] if whole else None, key if node.is_open else None, None, None)
            if node.is_open:
                if node.conv_id is not None:
                    yield (node.conv_id, depth, None, *node.counts, node.ends, None, None,
                           paths[known_at][:depth * _MARK], sizes[known_at][:depth])
            else:
                node.counts[2] = node.counts[2] or 1
                if depth:
                    node.counts[3] += (node.counts[0] - 1) * sizes[node.start][depth - 1]
            node.is_child = True
        left = nodes
    if whole:
        root, = left
        yield root.conv_id, 0, None, *root.counts, root.ends or _NO_ENDS, keys[0][0], None, None, None


def _in_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 10_000:
            yield _batch(held)
            held = []
    if held:
        yield _batch(held)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _ARROW.types)], schema=_ARROW)


def _peel_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First round: rows of equal conversations, sorted by path and id, with the ids as text."""
    paths, sizes, ended, digest = [], [], [], None
    for batch in batches:
        for row in batch.to_pylist():
            if not paths or row["path"] != paths[-1]:
                digest = hashlib.sha256(row["ids"].encode())
                ended.append(_Node(len(paths), len(paths), row["conv_id"]))
                paths.append(row["path"])
                sizes.append(row["sizes"])
            else:
                digest.update(f",{row['ids']}".encode())
            ended[-1].counts[0] += row["n_convs"]
            ended[-1].ends = digest.hexdigest()
    yield from _in_batches(_peel(paths, sizes, ended, whole=False))


def _peel_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Second round: the open nodes of all tasks, sorted by path."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    ended = [_Node(place, place, row["conv_id"], [row[name] for name in COUNTS], row["ends_sha256"]) for place, row in enumerate(rows)]
    yield from _in_batches(_peel([row["path"] for row in rows], [row["sizes"] for row in rows], ended, whole=True))


def _path(turns: str) -> Column:
    return F.unhex(F.array_join(F.transform(turns, lambda t: F.hex(t["mark"])), ""))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations that :func:`sequences` lists, from the empty root on.

    A node's ``conv_id`` is its smallest member, the conversations that begin
    with it; with ``depth``, its number of turns, that names it. Further
    columns: ``parent_conv_id`` (null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself
    included), ``saved_tokens`` (over its subtree, code points of each node's
    last text times the members after the first) and ``ends_sha256``, a digest
    of the ids that end there, ascending and joined by commas.

    Conversations without turns are members of the root alone. Without any
    conversation there is no root either.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    equal = (conversations.select("conv_id", _path("turns").alias("path"), F.col("turns.size").alias("sizes"))
             .groupBy("path", "sizes", F.floor(F.col("conv_id") / _ID_RANGE).alias("ids_from"))
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), ids.alias("ids")))
    peeled = written(equal.repartitionByRange("path").sortWithinPartitions("path", "conv_id")
                     .select("path", "sizes", "conv_id", "n_convs", "ids").mapInArrow(_peel_conversations, _PEELED), "conversation_nodes")
    rest = written(peeled.where(F.col("path").isNotNull()).coalesce(1).sortWithinPartitions("path")
                   .mapInArrow(_peel_rest, _PEELED), "open_conversation_nodes")
    columns = [part.split()[0] for part in NODE.split(", ")]
    done = peeled.where(F.col("path").isNull())
    parents = rest.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("found"))
    under_open = done.where(F.col("parent_key").isNotNull()).join(parents, "parent_key").withColumn("parent_conv_id", F.col("found"))
    return (done.where(F.col("parent_key").isNull()).select(columns)
            .unionAll(under_open.select(columns)).unionAll(rest.select(columns)))

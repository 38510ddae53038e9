"""SimHash near-duplicates: covering bit masks find every pair within the radius."""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tarmac.llm.tables import written

RADIUS = 2
BLOCK_BITS = 8
SEED = 42

#: Each mask blanks RADIUS of the eight 8-bit blocks. Two fingerprints that differ in at most RADIUS
#: bits differ in at most RADIUS blocks, so some mask makes them equal.
MASKS = [0xFFFF_FFFF_FFFF_FFFF ^ sum(0xFF << BLOCK_BITS * block for block in blanked)
         for blanked in combinations(range(8), RADIUS)]


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Unsigned 64-bit SimHash over word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        joined = [b" ".join(words)]
    else:
        joined = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), "<u8")
    set_bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 255):  # as many as a byte can count
        bits = np.unpackbits(hashes[part:part + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.uint8)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def close_runs(values: np.ndarray) -> np.ndarray:
    """Smallest value linked to each of ``values`` by steps of at most RADIUS bits.

    ``values`` are distinct and agree outside two blocks, so at most 65,536 of
    them exist, and each one's neighbours are looked up rather than compared.
    """
    differ = np.bitwise_or.reduce(values ^ values[0])
    places = [np.uint64(1 << bit) for bit in range(64) if int(differ) >> bit & 1]
    steps = [reduce(np.bitwise_or, c) for n in range(1, RADIUS + 1) for c in combinations(places, n)]
    values = np.sort(values)
    at = np.arange(len(values))
    links = []
    for step in steps:
        other = np.minimum(np.searchsorted(values, values ^ step), len(values) - 1)
        found = values[other] == values ^ step
        links.append((at[found], other[found]))
    left, right = (np.concatenate(side) for side in zip(*links))
    root = at.copy()
    while True:
        low = root.copy()
        np.minimum.at(low, left, root[right])
        low = low[low]
        if (low == root).all():
            return np.stack([values, values[root]])
        root = low


def _links(groups: pa.Array) -> pa.Array:
    """For each list of fingerprints, its links to the smallest reachable one; as many as its members at most."""
    found = []
    for group in groups:
        node, root = close_runs(np.array(group.as_py(), np.int64).view(np.uint64)).view(np.int64)
        found.append([{"a": a, "b": b} for a, b in zip(node.tolist(), root.tolist()) if a != b])
    return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): one row (node, root) per linked node, root the least member.

    Alternates two steps until nothing changes: link every larger neighbour of
    a node to the node's least neighbour, then every smaller one. Both are
    group minima and joins on the node, written after each round.
    """
    def towards(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.union(edges.select("b", "a"))
        least = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        joined = edges.join(least, "a")
        moved = (joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if larger
                 else joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))))
        return moved.where("a != b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a != b").distinct(), "links")
    before = state(edges)
    while True:
        edges = written(towards(towards(edges, True), False), "links")
        now = state(edges)
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_copies(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                shingle: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints link at ``RADIUS`` or fewer differing bits.

    Returns one row per input row: doc_id, text_hash (tells rows apart that
    share an id), print (the fingerprint as a signed long) and component_id,
    the least doc_id reachable through links. Texts without words, nulls
    included, have print 0 and link like any other. Rows with a null id join
    their group; a group of such rows alone has a null component_id. An empty
    table gives no rows; other columns are ignored.

    Only distinct fingerprints are compared, so copies cost nothing, and one
    mask's bucket holds at most 65,536 of them.
    """
    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
        return pa.array(values.view(np.int64))

    text = F.col(text_column).cast("string")
    rows = written(docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                               prints(text).alias("print")), "prints")
    distinct = rows.groupBy("print").agg(F.min("doc_id").alias("first"))
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in MASKS]
    masked = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("kept"))
                       for i, m in enumerate(signed)))
    # Each fingerprint grows to one row a mask, so they are spread out although they are small.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = (distinct.repartition(tasks, "print").select("print", F.explode(masked).alias("key"))
               .groupBy("key").agg(F.collect_list("print").alias("members")).where(F.size("members") > 1))
    to_links = F.arrow_udf(_links, "array<struct<a: bigint, b: bigint>>")
    links = buckets.select(F.explode(to_links("members")).alias("link")).select("link.a", "link.b")
    roots = components(links)
    named = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = named.join(least, "root").select("print", "component_id")
    return rows.join(classes, "print").select("doc_id", "text_hash", "print", "component_id")


def keep_one(docs: DataFrame, **options) -> DataFrame:
    """One document of each near-copy group: the one with the least id, every column as it was.

    Groups without any id keep the row with the least text hash, and rows that
    repeat the kept one exactly are reduced to one.
    """
    id_column, text_column = options.get("id_column", "doc_id"), options.get("text_column", "text")
    groups = near_copies(docs, **options).withColumn(
        "group", F.when(F.col("component_id").isNull(), F.col("print")).otherwise(F.lit(0)))
    chosen = (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
              .groupBy("group", "component_id").agg(F.min("text_hash").alias("kept hash"))
              .select(F.coalesce("component_id", F.lit(-1)).alias("kept id"), "kept hash"))
    keyed = docs.withColumns({"kept id": F.coalesce(F.col(id_column).cast("bigint"), F.lit(-1)),
                              "kept hash": F.xxhash64(F.col(text_column).cast("string"))})
    keys = ["kept id", "kept hash"]
    return keyed.join(chosen, keys, "left_semi").dropDuplicates(keys).drop(*keys)

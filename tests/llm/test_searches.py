"""Ranked item search, exact vector search and the conversation tree, against brute force."""

from __future__ import annotations

import collections
import hashlib
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import conversation_tree, item_search, queries, vector_search

JOBS = {"item_documents": queries.item_documents, "nearest_vectors": queries.nearest_vectors}


def test_every_sql_file_has_a_job():
    assert set(queries.reference_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_their_sql(spark, data_root, name, folder):
    con = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_root}/{folder}/{table}.parquet')")
    rows = JOBS[name](spark, f"{data_root}/{folder}").collect()
    assert collections.Counter(map(tuple, rows)) == collections.Counter(con.execute(queries.reference_sql()[name]).fetchall())


def test_terms_of_long_texts_are_cut_at_gaps_only(monkeypatch):
    monkeypatch.setattr(item_search, "SLICE", 7)
    text = "The cat's ÄPFEL, 12 cats\u00a0and\nthe verylongwordwithoutanygap"
    expected = {"the": 2, "cat": 1, "s": 1, "Äpfel": 1, "12": 1, "cats\u00a0and": 1, "verylongwordwithoutanygap": 1}
    assert item_search.count_terms(text.encode()) == {term.encode(): n for term, n in expected.items()}


def _ranks(spark, items, docs, **options):
    items = spark.createDataFrame(items, "text string, item_id bigint, doc_id string")
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, item_id string, score string")
    return [tuple(row) for row in item_search.rank_documents(items, docs, **options).orderBy("item_id", "rank").collect()]


def test_item_search_on_odd_rows(spark, monkeypatch):
    items = [("red fox", 1, "x"), ("red fox", 1, "x"), (None, 2, None), ("", 3, None), ("unseen", 4, None), ("fox", None, None)]
    docs = [(5, "a red fox", None, None), (4, "a red fox", None, None), (6, None, None, None), (7, "", None, None),
            (None, "red red fox", None, None), (8, "fox " * 50_000, None, None), (9, "blue", None, None), (-1, "one red", None, None)]
    found = _ranks(spark, items, docs, k=3)
    assert [row[:3] for row in found if row[0] == 1] == [(1, 1, 4), (1, 2, 5), (1, 3, 8)]
    assert [row[2] for row in found if row[0] is None] == [8, 4, 5]
    assert {row[0] for row in found} == {1, None}
    # One item in each pass over the documents gives the same ranks.
    monkeypatch.setattr(item_search, "BLOCK", 1)
    assert _ranks(spark, items, docs, k=3) == found
    assert _ranks(spark, [], docs) == _ranks(spark, items, []) == []


def _nearest(rows, k):
    found = []
    for query, asked in rows:
        scores = sorted((-sum(a * b for a, b in zip(asked, vector)), vec_id) for vec_id, vector in rows if vec_id != query)
        found += [(query, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("scale", [3, 10**6])
def test_vector_search_equals_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "BLOCK", 900)
    random.seed(scale)
    # Many zeros, many equal vectors and lists of several lengths.
    rows = [(i, [random.choice([0, 0, 0, 0, 0, random.randint(-scale, scale)]) for _ in range(random.choice([0, 6, 9]))]) for i in range(120)]
    rows += [(i, [1, 2, 3]) for i in range(120, 170)]
    table = spark.createDataFrame([(v, i, "x") for i, v in rows], "vector array<bigint>, vec_id bigint, score string").repartition(3)
    found = vector_search.nearest(table, table, k=4)
    assert sorted(map(tuple, found.collect())) == _nearest(rows, 4)


def test_vector_search_on_few_rows(spark):
    table = spark.createDataFrame([(1, [2]), (2, [3]), (3, None), (None, [4])], "vec_id bigint, vector array<bigint>")
    assert sorted(map(tuple, vector_search.nearest(table, table).collect())) == [(1, 1, 2, 6), (2, 1, 1, 6)]
    assert vector_search.nearest(table.limit(0), table).collect() == vector_search.nearest(table, table.limit(0)).collect() == []


def test_highest_scores_of_ties_are_the_leftmost():
    scores = np.array([[1, 5, 5, 5, 2], [3, 3, 3, 3, 3], [9, 1, 2, 8, 7]])
    assert vector_search._highest(scores, 2).astype(int).tolist() == [[0, 1, 1, 0, 0], [1, 1, 0, 0, 0], [1, 0, 0, 1, 0]]


def _tree(conversations):
    """Every beginning of every conversation, counted one by one."""
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    parents = collections.Counter(node[:-1] for node in members if node)
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ids = ",".join(map(str, ends.get(node, [])))
        yield (own[0], len(node), members[node[:-1]][0] if node else None, len(own), parents[node],
               sum(other not in parents for other in below), saved, hashlib.sha256(ids.encode()).hexdigest())


def _turn_rows(conversations):
    return [(role, n, conv_id, text, "x") for conv_id, turns in conversations.items() for n, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_conversation_tree_equals_brute_force(spark, partitions):
    random.seed(1)
    # Made-up turns of few kinds, so that conversations share beginnings, end within others and repeat.
    turn = lambda: random.choice([("user", "a"), ("user", "bb"), ("bot", "a"), ("", "ccc")])
    conversations = {i: tuple(turn() for _ in range(random.randint(1, 5))) for i in range(150)}
    conversations |= {i: (("user", "a"),) * 60 for i in range(5_000, 5_020)} | {9_999: (("user", "a"),) * 90}
    turns = spark.createDataFrame(_turn_rows(conversations), "role string, turn int, conv_id bigint, text string, depth string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        nodes = conversation_tree.prefix_tree(conversation_tree.sequences(turns)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert collections.Counter(map(tuple, nodes)) == collections.Counter(_tree(conversations))


def test_conversation_tree_on_odd_rows(spark):
    # Made-up turns: nulls, a repeated row, equal turn numbers and a row without a conversation.
    rows = [(1, None, None, "hi"), (1, 0, "user", None), (1, 0, "user", None), (2, 3, "", "hi"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    listed = conversation_tree.sequences(turns)
    nodes = conversation_tree.prefix_tree(listed)
    hi, empty = ("", "hi"), ("user", "")
    assert sorted(map(tuple, nodes.collect()), key=str) == sorted(_tree({1: (hi, empty, empty), 2: (hi,)}), key=str)
    assert conversation_tree.prefix_tree(listed.limit(0)).collect() == []
    bare = conversation_tree.prefix_tree(listed.withColumn("turns", F.slice("turns", 1, 0))).collect()
    assert list(map(tuple, bare)) == list(_tree({1: (), 2: ()}))

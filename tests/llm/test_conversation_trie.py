"""The conversation trie against one built in plain Python. All turns are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import conversation_trie as trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, inside in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(inside) - 1) * len(path[-1][1].encode()) if path else 0
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p], hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
        for p, m in members.items()
    )


def collected(df):
    assert df.columns == COLUMNS
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def branching(seed):
    """Conversations that part from each other at all places, some of them repeated or cut short."""
    chosen = random.Random(seed)
    found = {}
    for conv_id in chosen.sample(range(-50, 5000), 120):
        start = chosen.choice(list(found.values()) or [[]])
        found[conv_id] = start[: chosen.randrange(len(start) + 1)] + [(chosen.choice(["user", "bot"]), chosen.choice(["yes", "no", "é", ""])) for _ in range(chosen.randrange(6))]
    return {c: t for c, t in found.items() if t}


@pytest.mark.parametrize("span", [2, trie.RANGE])
def test_nodes_of_branching_conversations(spark, monkeypatch, span):
    monkeypatch.setattr(trie, "RANGE", span)
    conversations = branching(span)
    conversations[9000] = conversations[9001] = [("user", "again")] * 150
    rows = [(c, i, *turn, "kept") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = trie.conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, digest string").repartition(4))
    assert collected(found) == expected(conversations)


def test_nulls_and_repeated_turns(spark):
    """A null turn comes first, null texts and roles are empty, repeated rows are turns of their own, and rows of no conversation are left out."""
    rows = [(1, None, "user", "b"), (1, 0, "user", None), (1, 0, "user", None), (2, 3, "user", "b"), (2, 7, "user", ""), (3, 1, None, "b"), (None, 1, "user", "b")]
    found = trie.conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert collected(found) == expected({1: [("user", "b"), ("user", ""), ("user", "")], 2: [("user", "b"), ("user", "")], 3: [("", "b")]})


def test_conversations_without_turns_end_at_the_root(spark):
    turns = trie.numbered_turns(spark.createDataFrame([(5, 0, "user", "hi")], "conv_id long, turn long, role string, text string"))
    ids = spark.createDataFrame([(5,), (10,), (9,)], "conv_id long")
    assert collected(trie.prefix_trie(turns, ids)) == expected({5: [("user", "hi")], 10: [], 9: []})
    assert collected(trie.prefix_trie(turns.limit(0), ids)) == expected({5: [], 10: [], 9: []})


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string").withColumn("x", F.lit(1))
    assert trie.conversation_trie(none).count() == 0

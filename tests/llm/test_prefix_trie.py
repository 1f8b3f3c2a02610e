import collections
import random

import pytest

from roadstar.llm.prefix_trie import conversation_paths, prefix_trie

COLUMNS = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]


def brute_force(conversations):
    members = collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = []
    for node, own in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in members) for n in subtree)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n)
        children = sum(len(n) == len(node) + 1 for n in subtree)
        out.append((len(node), min(own), min(members[node[:-1]]) if node else None, len(own), children, leaves, saved))
    return collections.Counter(out)


def trie(spark, rows, ids=None, **options):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    named = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return collections.Counter(map(tuple, prefix_trie(conversation_paths(turns, named), **options).select(*COLUMNS).collect()))


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_equals_brute_force_over_several_levels(spark, adaptive):
    rng = random.Random(4)
    # Made-up turns: few different texts, so that many conversations begin alike or are copies.
    built = {c: [(rng.choice(["user", "assistant"]), rng.choice(["a", "bé"]))[:2] for _ in range(rng.choice([0, 1, 2, 3, 6]))] for c in range(-20, 200)}
    built |= {c: [("user", "hello")] * 9 for c in range(300, 400)}
    rows = [(c, i, role, text) for c, turns in built.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    spark.conf.set("spark.sql.shuffle.partitions", 23)
    try:
        assert trie(spark, rows, built, fan_in=2) == brute_force(built)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", 8)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 1, "user", "x"), (2, 5, "", ""), (2, 6, "user", "x"), (3, 1, "user", "x"), (3, 1, "user", "x"), (None, 1, "user", "x")]
    expected = brute_force({1: [("", ""), ("user", "x")], 2: [("", ""), ("user", "x")], 3: [("user", "x")] * 2, 9: []})
    assert trie(spark, rows, [9, 9, None, 1]) == expected


def test_digits_do_not_run_together(spark):
    assert len(trie(spark, [(1, 0, "ab", "c"), (2, 0, "a", "bc")])) == 3


def test_no_conversations(spark):
    assert not trie(spark, [])
    assert trie(spark, [], [4]) == collections.Counter([(0, 4, None, 1, 0, 1, 0)])

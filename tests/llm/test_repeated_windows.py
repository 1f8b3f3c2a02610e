import collections
import os
import random

import pyarrow.parquet as pq
import pytest

from roadstar.llm.repeated_windows import cut_repeated_windows


def brute_force(rows, size):
    least = collections.defaultdict(lambda: float("inf"))
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, w in split:
        for k in range(len(w) - size + 1):
            if i is not None:
                least[tuple(w[k : k + size])] = min(least[tuple(w[k : k + size])], i)
    out = []
    for i, w in split:
        gone = {j for k in range(len(w) - size + 1) if i is not None and least[tuple(w[k : k + size])] < i for j in range(k, k + size)}
        out.append((i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return collections.Counter(out)


def cut(spark, rows, size, **options):
    done = cut_repeated_windows(spark.createDataFrame(rows, "doc_id long, text string"), size, **options)
    return collections.Counter(map(tuple, done.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table_equals_brute_force(spark, data_dir, folder):
    table = pq.read_table(os.path.join(data_dir, folder, "documents.parquet")).select(["doc_id", "text"])
    documents = spark.read.parquet(os.path.join(data_dir, folder, "documents.parquet"))
    done = cut_repeated_windows(documents, slice_windows=5000)
    assert collections.Counter(map(tuple, done.collect())) == brute_force([tuple(r.values()) for r in table.to_pylist()], 13)


def test_common_passages_and_few_different_words(spark):
    rng = random.Random(5)
    passage = " ".join(f"w{i}" for i in range(8))
    rows = [(i * 7 % 400, " ".join(rng.choice(["a", "b", "B", "é x"]) for _ in range(rng.randint(0, 30))) + (f"\n{passage}" if i % 3 == 0 else "")) for i in range(400)]
    assert cut(spark, rows, 5, slice_windows=200) == brute_force(rows, 5)


def test_window_twice_in_one_document(spark):
    rows = [(i, f"start{i} one two three middle{i} one two three end{i}") for i in range(40)]
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merged, "false")  # so that most tasks don't see the first document
    try:
        assert cut(spark, rows, 3) == brute_force(rows, 3)
    finally:
        spark.conf.unset(merged)


def test_odd_rows(spark):
    text = "one two three four"
    rows = [(1, text), (1, text), (1, "x " + text), (2, text + " six"), (None, text), (None, None), (3, None), (4, ""), (5, "three four"), (-6, "three\tfour\x0bfive")]
    assert cut(spark, rows, 3) == brute_force(rows, 3)
    assert (2, 5, 4, "six") in cut(spark, rows, 3)


def test_empty_table_and_more_columns(spark):
    assert not cut(spark, [], 13)
    table = spark.createDataFrame([(1, "a b c", "x", 1), (2, "a b c", None, None)], "doc_id long, text string, mark string, slice int")
    assert sorted(map(tuple, cut_repeated_windows(table, 3).collect())) == [(1, 3, 0, "a b c"), (2, 3, 3, "")]

import random
from collections import Counter

from roadstar.llm.repeated_passages import cut_repeated_passages


def expected(rows, size):
    """Every string of ``size`` bytes counted in plain Python."""
    data = {d: (t or "").encode() for d, t in rows}
    counts = Counter(b[i : i + size] for b in data.values() for i in range(len(b) - size + 1))
    out = {}
    for d, b in data.items():
        gone = {j for i in range(len(b) - size + 1) if counts[b[i : i + size]] > 1 for j in range(i, i + size)}
        starts = [j for j in gone if j - 1 not in gone]
        out[d] = (len(b), len(gone), len(starts), bytes(x for j, x in enumerate(b) if j not in gone))
    return out


def made_up_texts():
    """Random text with shared, edited and periodic passages, made up for the test."""
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [text(n) for n in (30, 41, 60, 90, 200)]
    rows = [(0, None), (1, ""), (2, "a" * 100), (3, "ab" * 60), (4, text(39)), (5, shared[3]), (6, shared[3]), (7, "a" * 40)]
    for i in range(60):
        parts = []
        for _ in range(rng.randrange(1, 4)):
            part = rng.choice(shared)
            if rng.random() < 0.5:
                cut = rng.randrange(len(part))
                part = part[:cut] + "#" + part[cut + 1 :]
            parts += [text(rng.randrange(30)), part[rng.randrange(8) : len(part) - rng.randrange(8)]]
        rows.append((100 + i, "".join(parts)))
    return rows


def found(df):
    return {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept)) for r in df.collect()}


def test_cuts_equal_counting_every_string(spark):
    rows = made_up_texts()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert found(cut_repeated_passages(df, 40)) == expected(rows, 40)


def test_anchor_with_many_surroundings_is_counted(spark):
    rows = made_up_texts()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(cut_repeated_passages(df, 40, group_contexts=2)) == expected(rows, 40)


def test_few_bytes_repeated_over_and_over(spark):
    # Made up for the test: periodic passages between texts that differ or agree.
    rng = random.Random(5)
    edges = ["".join(rng.choice("abcdefg") for _ in range(n)) for n in (0, 3, 25, 50)]
    rows = [(i, rng.choice(edges) + (rng.choice(["xyz", "Is on ", "q", edges[2]]) * 60)[: rng.randrange(20, 200)] + rng.choice(edges)) for i in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert found(cut_repeated_passages(df, 40)) == expected(rows, 40)
    assert found(cut_repeated_passages(df, 40, group_contexts=2)) == expected(rows, 40)


def test_empty_table_and_extra_columns(spark):
    df = spark.createDataFrame([(1, "x" * 500, "p", 1), (2, None, None, None)], "doc_id long, text string, spans string, anchor int")
    assert found(cut_repeated_passages(df)) == {1: (500, 500, 1, b""), 2: (0, 0, 0, b"")}
    assert cut_repeated_passages(df.limit(0)).collect() == []

import random
import re

from roadstar.llm.decontamination import find_benchmark_passages


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, benchmark):
    out = {}
    for doc_id, text in documents:
        words, hit, items = split(text), set(), set()
        for item_id, item in benchmark:
            own = split(item)
            size = min(10, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    items.add(str(item_id))
        out[doc_id] = (len(words), len(hit), sorted(items), bool(hit))
    return out


def found(documents, benchmark):
    return {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in find_benchmark_passages(documents, benchmark).collect()}


def made_up(rng):
    """Random words with planted passages, all made up for the test."""
    text = lambda n: " ".join(rng.choice("ab cd. É,f 7g hi-j K".split()) + rng.choice("xyzw") for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate((3, 9, 10, 11, 25, 40, 12))] + [(7, None), (8, ""), (20, "same words here"), (21, "Same WORDS, here"), (22, "solo")]
    documents = [(0, None), (1, ""), (2, "..."), (3, "same words here same words"), (4, "a " * 40), (5, "SOLO"), (6, "same\0words\there")]
    for i in range(40):
        source = items[rng.randrange(7)][1].split()
        start = rng.randrange(len(source))
        documents.append((10 + i, text(rng.randrange(30)) + " " + " ".join(source[start : start + rng.randrange(8, 30)]).upper().replace("É", "é" if i % 7 == 0 else "É") + "\n" + text(5)))
    return documents, items + [(30, "a " * 30)]


def test_hits_equal_comparing_every_window(spark):
    documents, benchmark = made_up(random.Random(3))
    df = spark.createDataFrame(documents, "doc_id long, text string")
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    assert found(df, items) == expected(documents, benchmark)


def test_large_benchmark_is_joined_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr("roadstar.llm.decontamination.BROADCAST_ROWS", 0)
    documents, benchmark = made_up(random.Random(4))
    df = spark.createDataFrame(documents, "doc_id long, text string")
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    assert found(df, items) == expected(documents, benchmark)


def test_empty_tables_and_extra_columns(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    df = spark.createDataFrame([(1, "one two", "x", 5), (2, None, None, None)], "doc_id long, text string, words string, size int")
    assert found(df, none) == {1: (2, 0, [], False), 2: (0, 0, [], False)}
    assert found(df.limit(0), none) == {}

import random
import re

from roadstar.llm.near_duplicates import near_duplicates, signatures


def expected(rows, size, percent):
    """Every pair compared in plain Python."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    component = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((component[a], component[b]))
                component = {d: x if c == y else c for d, c in component.items()}
    return {d: (len(sets[d]), component[d], component[d] == d) for d in sets}


def made_up_documents():
    """Groups of copies with 0 to 12 changed words, and odd rows, all made up for the test."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = [(900, None), (901, ""), (902, " \n\t "), (903, "Äb"), (904, "äb"), (905, "one TWO"), (906, "One two"), (907, "one"), (908, "x" * 3000)]
    for group in range(6):
        base = [word() for _ in range(60 + 40 * group)]
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randrange(13)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows) + 1000 * (group % 2), " ".join(copy)))
    return rows


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_components_equal_comparing_every_pair(spark):
    rows = made_up_documents()
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(near_duplicates(documents, 3, 85)) == expected(rows, 3, 85)
    assert found(near_duplicates(documents, 5, 80)) == expected(rows, 5, 80)


def test_clusters_of_many_blocks_lose_no_link(spark):
    rows = made_up_documents()
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(near_duplicates(documents, 3, 85, block_documents=4)) == expected(rows, 3, 85)


def test_empty_table_and_extra_columns(spark):
    none = spark.createDataFrame([], "doc_id long, text string, bands string, cluster int")
    assert near_duplicates(none).collect() == []
    rows = [(1, "a b c d e f", "x", 3), (2, "A b c d e f", None, None), (3, "q", "y", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, bands string, cluster int")
    assert found(near_duplicates(df)) == {1: (2, 1, True), 2: (2, 1, False), 3: (1, 3, True)}


def test_signatures_do_not_depend_on_how_rows_are_split(spark):
    documents = spark.createDataFrame(made_up_documents(), "doc_id long, text string")
    together, apart = (sorted(map(tuple, signatures(d, 3, 85).collect())) for d in (documents.coalesce(1), documents.repartition(40)))
    assert together == apart

import random

import corpus_pipeline
from roadstar.llm.sentence_pieces import Pieces, decode, default_model_file


def test_stages_catch_what_they_should_and_keep_the_rest(spark, tmp_path):
    """Prose, copies and a benchmark item are made up for the test."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choices(["the", "ing", "er", "on", "at", "re", "th"], k=rng.randrange(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    item, passage, clean = prose(30), prose(90), [prose(150) for _ in range(12)]
    texts = clean + [clean[0], clean[1] + " more", prose(80) + " " + item + " " + prose(80), prose(99) + " " + passage, passage + " " + prose(99), None, "", "12 34"]
    rows = [(i, t, "en" if t else None, "s", len(t) if t is not None else None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = corpus_pipeline.run(spark, str(tmp_path))
    back = {r.doc_id: r.decoded for r in decode(docs, Pieces.load(default_model_file()), ["doc_id"]).collect()}
    assert sorted(back) == [*range(12), 15, 16]
    assert [back[i] for i in range(12)] == clean
    assert passage[100:200] not in back[15] and passage[100:200] not in back[16]


def test_repeated_deliveries_and_unclear_ids_lose_no_text(spark, tmp_path):
    """Prose is made up for the test; no row names its language."""
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices(["the", "ing", "er", "on", "at", "re", "th"], k=rng.randrange(1, 4))) for _ in range(120)) for _ in range(7)]
    ids = [0, 1, 2, 2, None, None, 6]
    rows = [(i, t, None, "s", len(t)) for i, t in zip(ids, texts)]
    rows += [rows[0], rows[2], rows[4], (7, "12 34", None, "s", 5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, texts[6][:300])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = corpus_pipeline.run(spark, str(tmp_path))
    back = [(r.doc_id, r.decoded) for r in decode(docs, Pieces.load(default_model_file()), ["doc_id"]).collect()]
    assert sorted(back, key=str) == sorted(zip(ids[:6], texts), key=str)


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_without_named_languages_all_texts_with_letters_stay(spark):
    """Texts are made up for the test."""
    docs = spark.createDataFrame([(1, "some words", None), (2, "слова", None), (3, "12 34", None), (4, None, None), (5, "", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.with_known_language(spark, docs, "").collect()} == {1, 2}


def test_columns_that_share_names_with_the_stages_come_through(spark, tmp_path):
    """Prose is made up for the test; the passage stands in two texts."""
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices(["the", "ing", "er", "on", "at", "re", "th"], k=rng.randrange(1, 4))) for _ in range(n))
    passage = prose(90)
    texts = [prose(120), prose(99) + " " + passage, passage + " " + prose(99), prose(120)]
    names = ["given_id", "unclear", "reused", "spans", "kept", "n_bytes", "score", "lang_pred", "cluster", "count", "place", "column_0", "a.b c"]
    rows = [(i if i < 3 else None, t, "en", "s", len(t), *[f"{name} {i}" for name in names]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "n_chars", *names])
    spark.createDataFrame([(1, "something else")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    found = {r["given_id"]: r for r in docs.collect()}
    assert len(found) == 4 and found["given_id 3"].doc_id is None
    for i in range(4):
        assert [found[f"given_id {i}"][name] for name in names] == [f"{name} {i}" for name in names]
    assert found["given_id 1"].n_chars < 900

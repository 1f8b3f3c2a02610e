import collections
import math
import re
from collections import Counter

import numpy as np
import pytest

from roadstar.llm import language_model
from roadstar.llm.tables import read_table


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.mark.parametrize("frequent,slots", [(0, 1 << 12), (3, 1 << 12), (1000, 1 << 12), (0, 1), (3, 4)])
def test_base_scores_equal_plain_counting(spark, frequent, slots):
    texts = ["a b a", "A c.", None, "", "é É\tb", "z " * 300, "unseen words here"]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, word int, class string")
    model = language_model.fit(df.where("doc_id < 6"), slots)
    counts = Counter(w for t in texts[:6] for w in split(t))
    mass = sum(counts.values()) + len(counts) + 1
    found = {r.doc_id: r for r in language_model.score_texts(df, model, frequent).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        own = split(t)
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(w in counts for w in own))
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / mass) for w in own))
        assert -math.inf < found[i].score < 0


def test_scores_do_not_depend_on_slices(spark):
    texts = ["the cat sat on the mat", "the dog sat on the cat", "a dog and a cat " * 9, None, "new words on the mat"] * 3
    df = spark.createDataFrame([(f"d{i}", f"{t} w{i}" if t else t) for i, t in enumerate(texts)], "doc_id string, text string").repartition(3)
    for slots in (1 << 12, 4):
        model = language_model.fit(df.where("doc_id < 'd5'"), slots)
        whole, cut, known = (
            {r.doc_id: tuple(r)[1:] for r in language_model.score_texts(df, model, frequent, slice_tokens).collect()}
            for frequent, slice_tokens in ((0, 1 << 30), (0, 7), (1000, 7))
        )
        assert len(whole) == len(texts)
        for doc_id, row in whole.items():
            assert cut[doc_id] == pytest.approx(row) and known[doc_id] == pytest.approx(row)


def test_probabilities_of_each_restaurant_sum_to_one(spark):
    df = spark.createDataFrame([(i, "the cat sat on the mat and the dog " * (i % 5) + f"w{i}") for i in range(200)], "doc_id long, text string")
    model = language_model.fit(df)
    parent = {r.word: r.parent for r in model.words.collect()}
    assert sum(parent.values()) + model.unseen == pytest.approx(1)
    log_p = collections.defaultdict(dict)
    for r in model.seen(model.pairs).collect():
        log_p[r.context][r.word] = r.log_p
    rooms = model.contexts.collect()
    assert len(rooms) == len(log_p) > 160
    for r in rooms:
        new = 1 - sum(parent[w] for w in log_p[r.context])
        assert sum(10**p for p in log_p[r.context].values()) + r.back_off * new == pytest.approx(1)


def test_word_order_matters(spark):
    """The sentences are made up for the test; all words end in the same letter."""
    df = spark.createDataFrame([(i, "one blue whale gave some large cake") for i in range(50)] + [(50, "large whale one cake blue some gave")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_texts(df, language_model.fit(df.where("doc_id < 50"))).collect()}
    assert found[0] > -1 and found[50] < found[0] - 7


def test_held_out_texts_are_more_likely_than_by_word_counts(spark, data_dir):
    rows = language_model.document_scores(spark, f"{data_dir}/sf0.01").where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = language_model.fit(df.limit(0))
    row = language_model.score_texts(df, model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)

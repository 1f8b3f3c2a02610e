import re

from roadstar.llm.license_scan import PHRASES, TEMPLATES, compile_template, scan_licenses


def test_templates_accept_markup_and_nothing_else():
    t = compile_template("licensed under [the [new] terms of] acme {2} license")
    accepts = lambda text: t.find(text.split())
    assert accepts("it is licensed under acme license") and accepts("licensed under the terms of acme x y license ok")
    assert accepts("licensed licensed under the new terms of acme license")
    assert not accepts("licensed under the acme license") and not accepts("licensed under acme a b c license") and not accepts("licensed under acme")
    assert t.mandatory == ["licensed", "under"]


def test_whole_license_texts_are_told_apart(spark):
    """Texts are filled in from the templates; the holder and the changed clauses are made up for the test."""
    fill = lambda name: re.sub(r"\{\d+\}", "Acme", re.sub(r"\[[^\]]*\]", "", TEMPLATES[name]))
    names = ["bsd-2-clause", "bsd-3-clause", "bsd-4-clause", "isc", "mit-text"]
    changed = [fill("mit-text").replace("merge publish", "publish"), fill("isc").replace("appear in all copies", "appear in no copies"), fill("bsd-3-clause").split("neither")[0]]
    df = spark.createDataFrame(list(enumerate([fill(n) for n in names] + changed)), "doc_id long, text string")
    found = {r.doc_id: r.templates for r in scan_licenses(df).collect()}
    assert [found[i] for i in range(8)] == [[n] for n in names] + [[], [], []]


def test_scan_of_small_rows(spark):
    # Statements made up for the test, around customary license wording.
    texts = {
        1: "Licensed under CC BY-NC 4.0.", 2: "All rights reserved. all RIGHTS reserved", 3: None, 4: "", 5: "cc", 6: "by the way, cc",
        7: "Copyright (c) 2020 Some Body. All rights reserved.", 8: "general public\nlicense", 9: "général public license all rights", 10: "word " * 3000 + "Licensed under the Apache License, Version 2.0.",
    }
    df = spark.createDataFrame([(k, v, "x", 1.5) for k, v in texts.items()], "doc_id long, text string, labels string, score double").coalesce(1)
    found = {r.doc_id: r for r in scan_licenses(df).collect()}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        r = found[doc_id]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(places), sorted({label for _, label in places}))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
    assert found[1]["labels"] == ["cc-by", "cc-by-nc-4.0"] and found[7]["templates"] == ["notice"] and found[10]["templates"] == ["apache-2.0"]
    assert [found[i].score for i in (1, 2, 3)] == [1.0, 0.5, 0.0]
    assert scan_licenses(df.limit(0)).collect() == []

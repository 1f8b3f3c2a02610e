import random
import re
from collections import Counter

from roadstar.llm import quality_rules
from roadstar.llm.tables import read_table


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a b c d", "a a a a a a a", "é|É\n\n \nx\nx \nx", "a b c d e a b c d e", "w " * 3000, "a\x0bb\x0cc\rd e"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "#d ", "E! "]) for _ in range(rng.randrange(80))) for _ in range(60)]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, lines string, words int")
    assert {r.doc_id: tuple(r)[1:6] for r in quality_rules.measure(df).collect()} == {i: expected(t) for i, t in enumerate(texts)}
    assert quality_rules.measure(df.limit(0)).collect() == []


def test_rules_find_bad_documents_and_spare_good_ones(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    verdict = quality_rules.document_quality(spark, folder).join(read_table(spark, folder, "labels"), "doc_id")
    kept = {r.quality: r.share for r in verdict.selectExpr("quality", "cast(kept AS int) AS kept", "n_words").where("n_words >= 10").groupBy("quality").agg({"kept": "avg"}).toDF("quality", "share").collect()}
    assert kept[1] > 0.97 and kept[0] < 0.3


def test_without_labels_there_are_no_rules(spark):
    df = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    measures = quality_rules.measure(df)
    assert quality_rules.learn_rules(measures, spark.createDataFrame([(1, None)], "doc_id long, quality int")) == []
    assert quality_rules.judge(measures, []).first()["rule"] is None


def test_learning_goes_on_while_rules_are_precise(spark):
    """Eight kinds of bad documents, each with its own number of words, between good ones."""
    rows = [(i, 100 * (i % 8 + 1), True) for i in range(800)] + [(i, 100 * (i % 9) + 50, False) for i in range(800, 2600)]
    numbers = ["word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclamations"]
    measures = spark.createDataFrame([(i, n) for i, n, _ in rows], "doc_id long, n_words long").selectExpr("*", *[f"0L AS {c}" for c in numbers])
    rules = quality_rules.learn_rules(measures, spark.createDataFrame([(i, int(not bad)) for i, _, bad in rows], "doc_id long, quality int"))
    assert len(rules) > 6
    dropped = {r.doc_id for r in quality_rules.judge(measures, rules).where("rule is not null").collect()}
    assert dropped == {i for i, _, bad in rows if bad}

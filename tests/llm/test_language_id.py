import numpy as np
from pyspark.sql import functions as F

from roadstar.llm import language_id
from roadstar.llm.tables import read_table


def test_held_out_documents_are_recognised(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = language_id.document_languages(spark, folder).join(read_table(spark, folder, "documents"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.97 and 0 <= right[1] <= right[2] <= 1


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    model = language_id.ByteTagger.new(["a", "b", "c"], 3, rng)
    model.weights = {k: v.astype(np.float64) * 0.3 for k, v in model.weights.items()}
    data, labels = rng.integers(97, 100, (5, 4)).astype(np.uint8), rng.integers(3, size=5)
    loss = lambda: -np.log(model.label(data)[:, np.arange(5), labels]).mean()
    for name, gradient in model.gradients(data, labels).items():
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = model.weights[name][place]
        model.weights[name][place] = before + 1e-3
        up = loss()
        model.weights[name][place] = before - 1e-3
        down = loss()
        model.weights[name][place] = before
        assert abs((up - down) / 2e-3 - gradient[place]) < 1e-3 * max(1, abs(gradient[place])), name


def test_odd_rows(spark):
    rows = [(i, w, l, 1) for i, (w, l) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 20)]
    rows += [(100, None, "en", 1), (101, "", None, 1), (102, "12 !? 34", "en", None), (103, "the " + "x" * 5000, None, 1), (104, "— —", "de", 1), (105, "ß", None, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = language_id.fit_language_model(df, steps=200)
    found = {r.doc_id: r for r in language_id.identify_languages(df, model).collect()}
    assert len(found) == len(rows)
    assert [found[i].lang_pred for i in (0, 1, 100, 101, 102, 104)] == ["en", "de", "und", "und", "und", "und"]
    assert found[105].lang_pred in ("en", "de") and found[100].score == 0
    none = language_id.fit_language_model(df.limit(0))
    assert none is None and {r.lang_pred for r in language_id.identify_languages(df, none).collect()} == {"und"}

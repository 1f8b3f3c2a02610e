"""Feed reports on a few records whose results are worked out by hand."""

import datetime as dt

from roadstar import schema
from roadstar.plans.feed_reports import dangerous_stretches, misreported_accident_types, redelivered_accidents


def test_redelivered_accidents(spark):
    # Made up: one accident under two files and copied once more, one with an impossible date, one delivered once.
    landed = lambda month: dt.datetime(2024, month, 5, 12)
    rows = [("a", 2, landed(1), "01/01/2024"), ("b", 7, landed(2), "01/01/2024"), ("b", 7, landed(2), "01/01/2024"),
            ("a", 3, landed(1), "31/02/2024"), ("b", 8, landed(2), "31/02/2024"), ("b", 9, landed(2), "02/01/2024")]
    feed = spark.createDataFrame(rows, "arquivo string, linha long, recebido_em timestamp, data string")
    feed = feed.selectExpr("*", *[f"cast(null as string) {c}" for c in schema.RAW_COLUMNS if c != "data"])
    assert [tuple(r) for r in redelivered_accidents(feed).collect()] == [("01/2024", 2, 2, 0), ("02/2024", 4, 3, 2)]


def test_misreported_accident_types(spark):
    rows = [("a", 1, 5, "queda"), ("a", 2, 5, "colisão"), ("a", 3, 5, "colisão"), ("a", 4, 6, "colisão"), ("a", 5, 6, None)]
    clean = spark.createDataFrame(rows, "arquivo string, linha long, n_da_ocorrencia long, tipo_de_acidente string")
    found = {tuple(r) for r in misreported_accident_types(clean).collect()}
    assert found == {("colisão", 3, 2, 2), ("queda", 1, 3, 0), (None, 1, 0, 1)}


def test_dangerous_stretches(spark):
    places = spark.sql("select * from values (1, 101, 10.00BD), (2, 101, 10.50BD), (3, 101, 11.01BD), (4, 116, 10.00BD), (5, null, 1.00BD) "
                       "as t(id_localizacao, trecho, km)")
    facts = spark.createDataFrame([(1, 1), (1, None), (2, 2), (3, -1), (4, 0), (5, 9)], "id_localizacao int, mortos int")
    found = [(r[0], float(r[1]), r[2], r[3]) for r in dangerous_stretches(facts, places).collect()]
    assert found == [(101, 10.0, 3, 3), (101, 10.5, 3, 3), (101, 11.01, 1, -1), (116, 10.0, 1, 0)]

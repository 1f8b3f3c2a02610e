"""Analyses on a few made-up accidents whose results are worked out by hand or by comparing all pairs."""

import itertools
import random

from roadstar import schema
from roadstar.plans.analyses import accident_cube, misspelled_accident_types, publish_cube, road_accident_trends, secondary_accidents

PLACES = "select * from values (1, 101, 10.00BD, 'norte'), (2, 101, 12.00BD, null), (3, 101, 12.01BD, 'sul'), (4, 116, 10.00BD, 'sul'), (5, null, 1.00BD, 'sul') as t(id_localizacao, trecho, km, sentido)"


def test_cube_adds_up(spark, scratch):
    days = spark.sql("select * from values (1, 2023), (2, 2024) as t(id_data, ano)")
    types = spark.sql("select * from values (1, 'queda'), (2, null), (3, 'não informado') as t(id_ocorrencia, tipo_de_acidente)")
    rows = [(1, 1, 1, "fatal", 3, 1), (2, 2, 2, None, None, None), (2, 2, 3, None, -1, 2), (9, 1, 1, "fatal", 5, 5)]
    facts = spark.createDataFrame(rows, "id_data int, id_localizacao int, id_ocorrencia int, gravidade_acidente string, total_vitimas int, mortos int")
    found = {tuple(r)[:5]: tuple(r)[5:] for r in accident_cube(facts, days, spark.sql(PLACES), types).collect()}
    unknown = schema.NOT_REPORTED
    assert found[None, None, None, None, None] == (3, 2, 3)
    assert found[2024, "101", unknown, unknown, unknown] == (2, -1, 2)
    assert found[None, "101", None, None, None] == (3, 2, 3) and len(found) == 32 + 32 - 2  # both roads are 101
    tables = dict(zip((schema.FACT, *schema.DIMENSIONS), (facts, days, spark.sql(PLACES), types)))
    assert publish_cube(spark, tables, scratch).count() == len(found)
    assert publish_cube(spark, tables | {schema.FACT: facts.limit(0)}, scratch).count() == 0


def test_road_trends(spark):
    days = spark.sql("select id as id_data, cast(2020 + id div 12 as int) as ano, cast(id % 12 + 1 as int) as mes from range(40)")
    # 8 accidents in January 2020, 3 in January 2021, one on another road in February 2022, one without a road later.
    facts = spark.createDataFrame([(0, 1)] * 8 + [(12, 2)] * 3 + [(25, 4)] + [(39, 5)], "id_data long, id_localizacao int")
    found = [tuple(r) for r in road_accident_trends(facts, days, spark.sql(PLACES)).collect()]
    assert found == [(101, "12/2021", 3, 8, -62.5), (101, "01/2022", 0, 3, -100.0), (101, "02/2022", 0, 3, -100.0),
                     (116, "12/2021", 0, 0, None), (116, "01/2022", 0, 0, None), (116, "02/2022", 1, 0, None)]
    assert road_accident_trends(facts.limit(8), days, spark.sql(PLACES)).count() == 0
    assert road_accident_trends(facts.limit(0), days, spark.sql(PLACES)).count() == 0


def test_secondary_accidents(spark):
    days = spark.sql("select * from values (1, date'2023-12-31'), (2, date'2024-01-01') as t(id_data, data_completa)")
    rows = [(1, 1, 1, "23:30:00"), (2, 1, 2, "23:30:00"), (3, 2, 1, "01:30:00"), (4, 2, 3, "01:30:01"), (5, 2, 3, "01:30:00"),
            (6, 2, 4, "01:00:00"), (7, 2, 1, None), (8, 2, 1, "25:00:00"), (9, 2, 5, "01:31:00"), (10, 1, 1, "23:30:00")]
    facts = spark.createDataFrame(rows, "id_fato long, id_data int, id_localizacao int, horario string")
    found = {r.id_fato: tuple(r)[3:] for r in secondary_accidents(facts, days, spark.sql(PLACES)).collect()}
    assert found == {3: (3, 1, 7200), 5: (1, 2, 7200), 4: (1, 5, 1)}


def changes(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelled_types_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    labels = {"".join(rng.choices("ãb", k=rng.randint(1, 9))) for _ in range(150)} | {"colisão frontal", "colis�o frontal", "olisão frontalx", "colisão lateral"}
    counts = {label: rng.randint(1, 4) for label in labels}
    clean = spark.createDataFrame([(label,) for label, n in counts.items() for _ in range(n)], "tipo_de_acidente string")
    order = lambda label: (-counts[label], label)
    expected = {}
    for a, b in itertools.permutations(counts, 2):
        if order(b) < order(a) and changes(a, b) <= 2 and (a not in expected or order(b) < order(expected[a])):
            expected[a] = b
    found = [tuple(r) for r in misspelled_accident_types(clean).collect()]
    assert found == [(a, counts[a], expected[a], counts[expected[a]], changes(a, expected[a])) for a in sorted(expected, key=order)]

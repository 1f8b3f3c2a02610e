"""Each branch of the cell cleaners, on values built here."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roadstar import functions as fn
from roadstar import schema
from roadstar.operators.cleaning import clean_accidents

CASES = {
    "date": (fn.clean_date, [
        ("05/01/2024", "2024-01-05"), ("5/1/2024", "2024-01-05"), ("29/02/2024", "2024-02-29"),
        ("29/02/2023", None), ("31/02/2022", None), ("2024-01-05", None), ("05/01/24", None),
        (" 05/01/2024", None), ("NA", None), (None, None), ("29/02/1900", None), ("29/02/2000", "2000-02-29"),
    ]),
    "time": (fn.clean_time, [
        ("07:05:00", "07:05:00"), ("7:5:0", "07:05:00"), ("24:00:00", None), ("25:61:00", None),
        ("07:05", None), ("23:59:59", "23:59:59"), (None, None),
    ]),
    "text": (fn.normalize_text, [
        ("  Pista   NORTE ", "pista norte"), ("\tA B\u0085", "a b"), (" NaN ", None), ("NONE", None),
        ("Null", None), ("  ", None), (None, None), ("N/A", None), ("a\u001cb", "a b"), ("Sul ", "sul"),
        ("a b c", "a b c"), ("a b", "a b"), ("a  b", "a b"), ("a b  c", "a b c"),
    ]),
    "occurrence": (fn.classify_occurrence_type, [
        (None, "não informado"), ("2 - Aciden", "sem vítima"), ("3 - Aciden", "com vítima"),
        ("Acidente SEM  Vítima", "sem vítima"), ("com vitimas", "com vítima"), ("sem vit.", "sem vítima"),
        ("com 2 vitimas", "com vítima"), ("com 2 vítimas", "com 2 vítimas"), ("12 - com vítima", "sem vítima"),
        ("Atropelamento", "atropelamento"), ("nan", "não informado"),
    ]),
    "accident": (fn.canonicalize_accident_type, [
        (None, "não informado"), ("Colis�o Traseira", "colisão traseira"),
        ("colis�o lateral", "colisão lateral"), ("colis�o transversal", "colisão transversal"),
        ("colis�o frontal", "colis�o frontal"), ("Saida de Pista", "saída de pista"),
        ('"saida de pista"', "saida de pista"), ('a ""b"" c', 'a "b" c'), ('""', "não informado"),
        ('Choque - defensa, barreira ou submarino""', "choque - defensa, barreira ou submarino"),
        ('" x "', "x"),
    ]),
    "direction": (fn.normalize_direction, [(" NORTE ", "norte"), ("null", "não informado"), (None, "não informado")]),
    "road": (fn.extract_road_number, [
        ("BR-101/SC", 101), ("BR-116/376", 116), ("007", 7), ("-5", 5), ("12.9", 12), ("Contorno", None),
        (None, None), ("NaN", None), ("99999999999", None),
    ]),
    "km": (fn.clean_km, [
        ("12,5", Decimal("12.50")), (" 100 ", Decimal("100.00")), ("2,675", Decimal("2.67")),
        ("0,125", Decimal("0.12")), ("12,345", Decimal("12.35")), ("-3,2", Decimal("-3.20")),
        ("1e2", Decimal("100.00")), ("1.234,5", None), ("km 12", None), ("1d", None), ("inf", None),
        (None, None), ("0,005", Decimal("0.01")), ("0,015", Decimal("0.01")), ("1,005", Decimal("1.00")),
    ]),
    "number": (fn.to_number, [
        ("2", 2.0), ("1.5", 1.5), ("-1", -1.0), ("1,5", None), ("x", None), (None, None), (" 2 ", 2.0),
        ("123.0", 123.0), ("inf", None), ("12a", None), ("1e3", 1000.0),
        ("0", 0.0), ("9", 9.0), ("", None), ("-", None), (".", None), ("e", None), (" ", None), ("\u0663", None), ("01", 1.0),
    ]),
    "occurrence_number": (fn.occurrence_number, [
        ("10", 10), ("10.9", 10), ("s/n", 0), (None, 0), ("123.0", 123), ("-7.9", -7), ("N/A", 0),
        ("123456789012345678", 123456789012345678),
    ]),
}


@pytest.mark.parametrize("kind", sorted(CASES))
def test_cell_cases(spark, kind):
    func, pairs = CASES[kind]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(pairs)], "i int, v string")
    got = {r["i"]: r["out"] for r in df.select("i", func(F.col("v")).alias("out")).collect()}
    for i, (value, expected) in enumerate(pairs):
        out = got[i]
        if kind == "date" and out is not None:
            out = out.isoformat()
        assert out == expected, (value, out, expected)


def test_python_rounding_matches_builtin_round(spark):
    """Exhaustive over three-decimal values: the km rounding equals Python's round()."""
    df = spark.range(-5000, 700000).select((F.col("id") / F.lit(1000.0)).alias("x"))
    got = df.select("x", fn.python_round_hundredths(F.col("x")).alias("h")).collect()
    bad = [(r["x"], r["h"]) for r in got if round(r["x"], 2) != r["h"] / 100.0]
    assert bad == []


def test_severity_and_totals(spark):
    rows = [
        (0.0, 0.0, 0.0, 0.0, 3.0, "sem vítimas"),
        (1.0, 2.0, 0.0, 0.0, 0.0, "fatal"),
        (0.0, 1.0, 0.0, 1.0, 0.0, "grave"),
        (0.0, 0.0, 1.0, 0.0, 0.0, "com feridos"),
        (0.5, 0.0, 0.0, 0.0, 0.0, "fatal"),
        (-1.0, 0.0, 0.0, 0.0, 0.0, "sem vítimas"),
    ]
    df = spark.createDataFrame(rows, "m double, g double, mo double, l double, i double, e string")
    out = df.select(
        fn.severity(F.col("m"), F.col("g"), F.col("mo"), F.col("l")).alias("s"),
        fn.truncated_sum([F.lit(1.5), F.lit(1.5)]).alias("t3"),
        fn.truncated_sum([F.lit(-1.0)]).alias("tn"),
        "e",
    ).collect()
    assert [r["s"] for r in out] == [r["e"] for r in out]
    assert {r["t3"] for r in out} == {3} and {r["tn"] for r in out} == {-1}


def test_dates_and_times_with_a_final_line_break_are_invalid(spark):
    cells = ["05/01/2024\n", "05/01/2024\r\n", "7:5:0\n", "7:5:0\r\n", "05/01/2024", "7:5:0"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    rows = df.select(fn.clean_date(F.col("c")).cast("string"), fn.clean_time(F.col("c"))).collect()
    assert [tuple(r) for r in rows] == [(None, None)] * 4 + [("2024-01-05", None), (None, "07:05:00")]


def test_only_values_beyond_a_columns_range_are_named_as_misfits(spark):
    # The records are made up for the test.
    cases = [
        ({"mortos": "2147483647"}, []),
        ({"mortos": "2147483648"}, ["mortos", "total_vitimas"]),
        ({"moto": "-2147483648"}, []),
        ({"moto": "-2147483649"}, ["moto", "total_veiculos_envolvidos"]),
        ({"moto": "2147483647", "onibus": "1"}, ["total_veiculos_envolvidos"]),
        ({"km": "99999999,99"}, []),
        ({"km": "100000000"}, ["km"]),
        ({"n_da_ocorrencia": "1e30"}, ["n_da_ocorrencia"]),
        ({"n_da_ocorrencia": "s/n", "trecho": "BR"}, []),
        ({"trecho": "BR-99999999999"}, ["trecho"]),
    ]
    rows = [("a", i, *[cells.get(c, "05/01/2024" if c == "data" else None) for c in schema.RAW_COLUMNS]) for i, (cells, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "arquivo string, linha long, " + ", ".join(f"{c} string" for c in schema.RAW_COLUMNS))
    got = {r.linha: r.fora_do_intervalo for r in clean_accidents(df, name_misfits=True).collect()}
    assert got == {i: names for i, (_, names) in enumerate(cases)}

"""An eight-row delimited file through the full refresh, all tables and all reports.

The rows are made up for the test; they exercise padded and mixed-case
headers, unpadded dates, an impossible date (dropped), an invalid time,
reused and missing occurrence numbers, NULL location parts, a quoted
label and junk counters.
"""

import datetime as dt
from decimal import Decimal

import pytest

from roadstar import schema
from roadstar.plans import refresh, reports
from roadstar.sources.warehouse import Warehouse

CSV = """ Data ;HORARIO;n_da_ocorrencia;tipo_de_ocorrencia;km;trecho;sentido;tipo_de_acidente;automovel;bicicleta;caminhao;moto;onibus;outros;tracao_animal;transporte_de_cargas_especiais;trator_maquinas;utilitarios;ilesos;levemente_feridos;moderadamente_feridos;gravemente_feridos;mortos
30/12/2023;07:15:00;10;2 - Aciden;12,5;BR-101/SC;Norte;Saida de Pista;1;0;0;0;0;0;0;0;0;0;2;0;0;0;0
30/12/2023;23:59:59;11;3 - Aciden;12.50;BR-101/PR; NORTE ;Colisão  Traseira;1;0;1;0;0;0;0;0;0;0;1;1;0;0;0
1/1/2024;00:05:00;12;Com Vitima;100;BR-376/PR;Sul;Queda de moto;0;0;0;1;0;0;0;0;0;0;0;0;0;1;0
01/01/2024;25:00:00;10;com vítima;9,1;BR-116/PR;Sul;Capotamento;1;0;0;0;1;0;0;0;0;0;0;0;0;1;3
31/02/2024;10:00:00;13;com vítima;50;BR-101/SC;Sul;Capotamento;1;0;0;0;0;0;0;0;0;0;0;0;0;0;5
07/04/2024;07:45:00;;;;;;;;;;;;;;;;;;;;;
07/04/2024;10:30:00;s/n;Atropelamento;1.234,5;Contorno;N/A;Engavetamento;3;x;0;0;0;0;0;0;0;0;0;0;1;0;0
02/04/2024;10:00:00;14;sem vit.;100,00;BR-376/PR;Sul;\"\"\"Capotamento\"\"\";0;0;0;0;0;0;0;0;0;1;1;0;0;0;0"""

D = dt.date


@pytest.fixture(scope="module")
def golden(spark):
    import tempfile

    rows = [("golden.csv", i + 1, bytearray(line.encode("latin-1"))) for i, line in enumerate(CSV.split("\n"))]
    records = spark.createDataFrame(rows, "arquivo string, linha bigint, conteudo binary")
    root = tempfile.mkdtemp(prefix="roadstar-golden-")
    result = refresh.refresh_from_records(records, root)
    wh = Warehouse(spark, root)
    return {"result": result, "wh": wh, "records": records, "root": root}


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_dimensions(golden):
    wh = golden["wh"]
    assert _rows(wh.table(schema.DIM_DATE).orderBy("id_data")) == [
        (1, D(2023, 12, 30), 30, 12, 2023, 4, "sábado"),
        (2, D(2024, 1, 1), 1, 1, 2024, 1, "segunda-feira"),
        (3, D(2024, 4, 2), 2, 4, 2024, 2, "terça-feira"),
        (4, D(2024, 4, 7), 7, 4, 2024, 2, "domingo"),
    ]
    assert _rows(wh.table(schema.DIM_LOCATION).orderBy("id_localizacao")) == [
        (1, Decimal("12.50"), 101, "norte"),
        (2, None, None, "não informado"),
        (3, Decimal("9.10"), 116, "sul"),
        (4, Decimal("100.00"), 376, "sul"),
    ]
    assert _rows(wh.table(schema.DIM_OCCURRENCE).orderBy("id_ocorrencia")) == [
        (1, 0, "não informado", "não informado"),
        (2, 10, "sem vítima", "saída de pista"),
        (3, 11, "com vítima", "colisão traseira"),
        (4, 12, "com vítima", "queda de moto"),
        (5, 14, "sem vítima", "capotamento"),
    ]


def test_fact(golden):
    fact = golden["wh"].table(schema.FACT).orderBy("id_fato")
    got = [
        (r.id_fato, r.id_data, r.id_localizacao, r.id_ocorrencia, r.horario, r.total_veiculos_envolvidos,
         r.total_vitimas, r.gravidade_acidente)
        for r in fact.collect()
    ]
    assert got == [
        (1, 1, 1, 2, "07:15:00", 1, 2, "sem vítimas"),
        (2, 1, 1, 3, "23:59:59", 2, 2, "com feridos"),
        (3, 2, 4, 4, "00:05:00", 1, 1, "grave"),
        (4, 2, 3, 2, None, 2, 4, "fatal"),
        (5, 4, 2, 1, "07:45:00", 0, 0, "sem vítimas"),
        (6, 4, 2, 1, "10:30:00", 3, 1, "com feridos"),
        (7, 3, 4, 5, "10:00:00", 1, 1, "sem vítimas"),
    ]
    assert _rows(golden["result"].checks.where("violacoes > 0")) == []
    counts = dict(_rows(golden["result"].row_counts))
    assert counts == {"entrada": 8, "dim_data": 4, "dim_localizacao": 4, "dim_ocorrencia": 5, "fato_acidentes": 7}


EXPECTED_REPORTS = {
    "accidents_by_month": [("12/2023", 2), ("01/2024", 2), ("04/2024", 3)],
    "top_accident_types": [("não informado", 2), ("saída de pista", 2), ("capotamento", 1),
                           ("colisão traseira", 1), ("queda de moto", 1)],
    "accidents_by_severity": [("sem vítimas", 3), ("com feridos", 2), ("fatal", 1), ("grave", 1)],
    "top_km_by_accidents": [("12.50", 2), ("100.00", 2), ("9.10", 1)],
    "accidents_by_hour": [("0h", 1), ("7h", 2), ("10h", 2), ("23h", 1)],
    "accidents_by_weekday": [("segunda-feira", 2), ("terça-feira", 1), ("sábado", 2), ("domingo", 2)],
    "victims_by_year": [(2023, 4), (2024, 7)],
    "vehicles_by_type": [("automovel", 6), ("caminhao", 1), ("moto", 1), ("onibus", 1), ("utilitarios", 1),
                         ("bicicleta", 0), ("outros", 0), ("tracao_animal", 0),
                         ("transporte_de_cargas_especiais", 0), ("trator_maquinas", 0)],
    "avg_vehicles_by_severity": [("com feridos", 2.5), ("fatal", 2.0), ("grave", 1.0), ("sem vítimas", 0.67)],
    "accidents_by_road_severity": [("101", "com feridos", 1), ("101", "sem vítimas", 1), ("116", "fatal", 1),
                                   ("376", "grave", 1), ("376", "sem vítimas", 1),
                                   ("não informado", "com feridos", 1), ("não informado", "sem vítimas", 1)],
    "deaths_by_year": [(2023, 0), (2024, 3)],
    "serious_injuries_by_year": [(2023, 0), (2024, 2)],
    "avg_victims_per_accident": [(1.57,)],
    "avg_vehicles_per_accident": [(1.43,)],
    "accidents_by_occurrence_type": [("sem vítima", 3), ("com vítima", 2), ("não informado", 2)],
    "accidents_by_quarter": [("2023 T4", 2), ("2024 T1", 2), ("2024 T2", 3)],
    "accidents_by_road": [("101", 2), ("376", 2), ("não informado", 2), ("116", 1)],
    "accidents_by_direction": [("sul", 3), ("norte", 2), ("não informado", 2)],
    "top_km_by_deaths": [(Decimal("9.10"), 3), (Decimal("12.50"), 0), (Decimal("100.00"), 0)],
    "top_km_by_victims": [(Decimal("9.10"), 4), (Decimal("12.50"), 4), (Decimal("100.00"), 2)],
    "fatality_rate_by_road": [("116", 1, 1, 3, 100.0), ("101", 2, 0, 0, 0.0), ("376", 2, 0, 0, 0.0),
                              ("não informado", 2, 0, 0, 0.0)],
}

DIM_OF = {
    "accidents_by_month": schema.DIM_DATE, "accidents_by_weekday": schema.DIM_DATE,
    "victims_by_year": schema.DIM_DATE, "deaths_by_year": schema.DIM_DATE,
    "serious_injuries_by_year": schema.DIM_DATE, "accidents_by_quarter": schema.DIM_DATE,
    "top_accident_types": schema.DIM_OCCURRENCE, "accidents_by_occurrence_type": schema.DIM_OCCURRENCE,
    "top_km_by_accidents": schema.DIM_LOCATION, "accidents_by_road_severity": schema.DIM_LOCATION,
    "accidents_by_road": schema.DIM_LOCATION, "accidents_by_direction": schema.DIM_LOCATION,
    "top_km_by_deaths": schema.DIM_LOCATION, "top_km_by_victims": schema.DIM_LOCATION,
    "fatality_rate_by_road": schema.DIM_LOCATION,
}


@pytest.mark.parametrize("name", sorted(EXPECTED_REPORTS))
def test_reports_in_order(golden, name):
    wh = golden["wh"]
    args = [wh.table(schema.FACT)] + ([wh.table(DIM_OF[name])] if name in DIM_OF else [])
    assert _rows(getattr(reports, name)(*args)) == EXPECTED_REPORTS[name]


def test_refresh_twice_gives_same_tables(spark, golden):
    again = refresh.refresh_from_records(golden["records"], golden["root"])
    wh = golden["wh"]
    assert sorted(_rows(again.fact)) == sorted(_rows(wh.table(schema.FACT)))
    assert wh.table(schema.FACT).count() == 7


def test_repeated_row_adds_a_fact_only(spark):
    import tempfile

    lines = CSV.split("\n")
    lines = lines + [lines[1]]
    rows = [("golden.csv", i + 1, bytearray(line.encode("latin-1"))) for i, line in enumerate(lines)]
    records = spark.createDataFrame(rows, "arquivo string, linha bigint, conteudo binary")
    root = tempfile.mkdtemp(prefix="roadstar-golden-")
    result = refresh.refresh_from_records(records, root)
    counts = dict(_rows(result.row_counts))
    assert counts["fato_acidentes"] == 8
    assert (counts["dim_data"], counts["dim_localizacao"], counts["dim_ocorrencia"]) == (4, 4, 5)


def test_empty_fact_reports(spark):
    empty = spark.createDataFrame([], schema.FACT_SCHEMA)
    assert _rows(reports.vehicles_by_type(empty)) == [(c, None) for c in sorted(schema.VEHICLES)]
    assert _rows(reports.avg_victims_per_accident(empty)) == [(None,)]
    assert _rows(reports.avg_vehicles_per_accident(empty)) == [(None,)]
    assert _rows(reports.accidents_by_severity(empty)) == []

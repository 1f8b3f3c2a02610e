"""DuckDB SQL stating what each report returns, used to test the reports.

Statements read the stored star as tables named ``fato_acidentes``,
``dim_data``, ``dim_localizacao`` and ``dim_ocorrencia``.  Means use
integer arithmetic, ``(200 * |s| + n) // (2 * n)`` hundredths, so halves
round away from zero exactly.
"""

from __future__ import annotations

from roadstar import schema

NI = "'não informado'"


def _mean(s: str, n: str) -> str:
    return (
        f"CAST(CASE WHEN {n} > 0 THEN sign({s}) * ((200 * abs({s}) + {n}) // (2 * {n})) / 100.0 END AS DOUBLE)"
    )


ACCIDENTS_BY_MONTH_SQL = """
SELECT lpad(CAST(d.mes AS VARCHAR), 2, '0') || '/' || lpad(CAST(d.ano AS VARCHAR), 4, '0') AS periodo,
       CAST(count(*) AS BIGINT) AS total_acidentes
FROM fato_acidentes f JOIN dim_data d ON f.id_data = d.id_data
GROUP BY d.ano, d.mes
ORDER BY d.ano, d.mes
"""

TOP_ACCIDENT_TYPES_SQL = f"""
SELECT coalesce(o.tipo_de_acidente, {NI}) AS tipo_de_acidente, CAST(count(*) AS BIGINT) AS total_acidentes
FROM fato_acidentes f JOIN dim_ocorrencia o ON f.id_ocorrencia = o.id_ocorrencia
GROUP BY 1
ORDER BY total_acidentes DESC, tipo_de_acidente
LIMIT 10
"""

ACCIDENTS_BY_SEVERITY_SQL = f"""
SELECT coalesce(gravidade_acidente, {NI}) AS gravidade_acidente, CAST(count(*) AS BIGINT) AS total_acidentes
FROM fato_acidentes
GROUP BY 1
ORDER BY total_acidentes DESC, gravidade_acidente
"""

TOP_KM_BY_ACCIDENTS_SQL = """
SELECT CAST(km AS VARCHAR) AS km, total_acidentes FROM (
  SELECT l.km, CAST(count(*) AS BIGINT) AS total_acidentes
  FROM fato_acidentes f JOIN dim_localizacao l ON f.id_localizacao = l.id_localizacao
  WHERE l.km IS NOT NULL
  GROUP BY l.km
  ORDER BY total_acidentes DESC, l.km
  LIMIT 10
) t
ORDER BY total_acidentes DESC, t.km
"""

ACCIDENTS_BY_HOUR_SQL = """
SELECT CAST(h AS VARCHAR) || 'h' AS hora, CAST(count(*) AS BIGINT) AS total_acidentes
FROM (SELECT CAST(substr(horario, 1, 2) AS INTEGER) AS h FROM fato_acidentes WHERE horario IS NOT NULL) t
GROUP BY h
ORDER BY h
"""

_WEEKDAY_POSITION = f"nullif(list_position([{', '.join(repr(d) for d in schema.WEEKDAYS)}], d.dia_semana), 0)"

ACCIDENTS_BY_WEEKDAY_SQL = f"""
SELECT d.dia_semana, CAST(count(*) AS BIGINT) AS total_acidentes
FROM fato_acidentes f JOIN dim_data d ON f.id_data = d.id_data
GROUP BY d.dia_semana
ORDER BY {_WEEKDAY_POSITION} NULLS LAST, d.dia_semana
"""

ACCIDENTS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT d.dia_semana, CAST(h AS VARCHAR) || 'h' AS hora, CAST(count(*) AS BIGINT) AS total_acidentes
FROM (SELECT id_data, CAST(substr(horario, 1, 2) AS INTEGER) AS h FROM fato_acidentes WHERE horario IS NOT NULL) f
JOIN dim_data d ON f.id_data = d.id_data
GROUP BY d.dia_semana, h
ORDER BY {_WEEKDAY_POSITION} NULLS LAST, d.dia_semana, h
"""


def _by_year(column: str, name: str) -> str:
    return f"""
SELECT d.ano, CAST(sum(coalesce(f.{column}, 0)) AS BIGINT) AS {name}
FROM fato_acidentes f JOIN dim_data d ON f.id_data = d.id_data
GROUP BY d.ano
ORDER BY d.ano
"""


VICTIMS_BY_YEAR_SQL = _by_year("total_vitimas", "total_vitimas")
DEATHS_BY_YEAR_SQL = _by_year("mortos", "total_mortos")
SERIOUS_INJURIES_BY_YEAR_SQL = _by_year("gravemente_feridos", "total_feridos_graves")

VEHICLES_BY_TYPE_SQL = f"""
SELECT * FROM (
  SELECT unnest({schema.VEHICLES}) AS tipo_veiculo, unnest(totais) AS total
  FROM (SELECT [{', '.join(f"CAST(sum(coalesce({c}, 0)) AS BIGINT)" for c in schema.VEHICLES)}] AS totais FROM fato_acidentes) t
) t ORDER BY total DESC NULLS LAST, tipo_veiculo
"""

AVG_VEHICLES_BY_SEVERITY_SQL = f"""
SELECT gravidade_acidente, {_mean('s', 'n')} AS media_veiculos FROM (
  SELECT coalesce(gravidade_acidente, {NI}) AS gravidade_acidente,
         sum(coalesce(total_veiculos_envolvidos, 0)) AS s, count(*) AS n
  FROM fato_acidentes GROUP BY 1
) t
ORDER BY media_veiculos DESC, gravidade_acidente
"""

ACCIDENTS_BY_ROAD_SEVERITY_SQL = f"""
SELECT coalesce(CAST(l.trecho AS VARCHAR), {NI}) AS trecho,
       coalesce(f.gravidade_acidente, {NI}) AS gravidade_acidente,
       CAST(count(*) AS BIGINT) AS total_acidentes
FROM fato_acidentes f JOIN dim_localizacao l ON f.id_localizacao = l.id_localizacao
GROUP BY 1, 2
ORDER BY total_acidentes DESC, trecho, gravidade_acidente
"""

AVG_VICTIMS_PER_ACCIDENT_SQL = f"""
SELECT {_mean('s', 'n')} AS media_vitimas_por_acidente
FROM (SELECT sum(coalesce(total_vitimas, 0)) AS s, count(*) AS n FROM fato_acidentes) t
"""

AVG_VEHICLES_PER_ACCIDENT_SQL = f"""
SELECT {_mean('s', 'n')} AS media_veiculos_por_acidente
FROM (SELECT sum(coalesce(total_veiculos_envolvidos, 0)) AS s, count(*) AS n FROM fato_acidentes) t
"""

ACCIDENTS_BY_OCCURRENCE_TYPE_SQL = f"""
SELECT coalesce(o.tipo_de_ocorrencia, {NI}) AS tipo_de_ocorrencia, CAST(count(*) AS BIGINT) AS total_acidentes
FROM fato_acidentes f JOIN dim_ocorrencia o ON f.id_ocorrencia = o.id_ocorrencia
GROUP BY 1
ORDER BY total_acidentes DESC, tipo_de_ocorrencia
"""

ACCIDENTS_BY_QUARTER_SQL = """
SELECT CAST(d.ano AS VARCHAR) || ' T' || CAST(d.trimestre AS VARCHAR) AS periodo,
       CAST(count(*) AS BIGINT) AS total_acidentes
FROM fato_acidentes f JOIN dim_data d ON f.id_data = d.id_data
GROUP BY d.ano, d.trimestre
ORDER BY d.ano, d.trimestre
"""

ACCIDENTS_BY_ROAD_SQL = f"""
SELECT coalesce(CAST(l.trecho AS VARCHAR), {NI}) AS trecho, CAST(count(*) AS BIGINT) AS total_acidentes
FROM fato_acidentes f JOIN dim_localizacao l ON f.id_localizacao = l.id_localizacao
GROUP BY 1
ORDER BY total_acidentes DESC, trecho
"""

ACCIDENTS_BY_DIRECTION_SQL = f"""
SELECT coalesce(l.sentido, {NI}) AS sentido, CAST(count(*) AS BIGINT) AS total_acidentes
FROM fato_acidentes f JOIN dim_localizacao l ON f.id_localizacao = l.id_localizacao
GROUP BY 1
ORDER BY total_acidentes DESC, sentido
"""


def _top_km(column: str, name: str) -> str:
    return f"""
SELECT l.km, CAST(sum(coalesce(f.{column}, 0)) AS BIGINT) AS {name}
FROM fato_acidentes f JOIN dim_localizacao l ON f.id_localizacao = l.id_localizacao
WHERE l.km IS NOT NULL
GROUP BY l.km
ORDER BY {name} DESC, l.km
LIMIT 10
"""


TOP_KM_BY_DEATHS_SQL = _top_km("mortos", "total_mortos")
TOP_KM_BY_VICTIMS_SQL = _top_km("total_vitimas", "total_vitimas")

FATALITY_RATE_BY_ROAD_SQL = f"""
SELECT trecho, total_acidentes, acidentes_fatais, total_mortos,
       {_mean('acidentes_fatais * 100', 'total_acidentes')} AS taxa_fatal
FROM (
  SELECT coalesce(CAST(l.trecho AS VARCHAR), {NI}) AS trecho,
         CAST(count(*) AS BIGINT) AS total_acidentes,
         CAST(count(*) FILTER (WHERE f.gravidade_acidente = 'fatal') AS BIGINT) AS acidentes_fatais,
         CAST(sum(coalesce(f.mortos, 0)) AS BIGINT) AS total_mortos
  FROM fato_acidentes f JOIN dim_localizacao l ON f.id_localizacao = l.id_localizacao
  GROUP BY 1
) t
ORDER BY taxa_fatal DESC, total_acidentes DESC, trecho
"""

STAR_JOIN_SQL = """
SELECT f.id_fato, d.data_completa, d.ano, d.mes, d.trimestre, d.dia_semana, l.km, l.trecho, l.sentido,
       o.n_da_ocorrencia, o.tipo_de_ocorrencia, o.tipo_de_acidente, f.horario, f.mortos,
       f.total_veiculos_envolvidos, f.total_vitimas, f.gravidade_acidente
FROM fato_acidentes f
JOIN dim_data d ON f.id_data = d.id_data
JOIN dim_localizacao l ON f.id_localizacao = l.id_localizacao
JOIN dim_ocorrencia o ON f.id_ocorrencia = o.id_ocorrencia
"""

_PUBLISHED = {
    "accidents_by_month": ACCIDENTS_BY_MONTH_SQL,
    "top_accident_types": TOP_ACCIDENT_TYPES_SQL,
    "accidents_by_severity": ACCIDENTS_BY_SEVERITY_SQL,
    "top_km_by_accidents": TOP_KM_BY_ACCIDENTS_SQL,
    "accidents_by_hour": ACCIDENTS_BY_HOUR_SQL,
    "accidents_by_weekday": ACCIDENTS_BY_WEEKDAY_SQL,
    "victims_by_year": VICTIMS_BY_YEAR_SQL,
    "vehicles_by_type": VEHICLES_BY_TYPE_SQL,
    "avg_vehicles_by_severity": AVG_VEHICLES_BY_SEVERITY_SQL,
    "accidents_by_road_severity": ACCIDENTS_BY_ROAD_SEVERITY_SQL,
    "deaths_by_year": DEATHS_BY_YEAR_SQL,
    "serious_injuries_by_year": SERIOUS_INJURIES_BY_YEAR_SQL,
    "avg_victims_per_accident": AVG_VICTIMS_PER_ACCIDENT_SQL,
    "avg_vehicles_per_accident": AVG_VEHICLES_PER_ACCIDENT_SQL,
    "accidents_by_occurrence_type": ACCIDENTS_BY_OCCURRENCE_TYPE_SQL,
    "accidents_by_quarter": ACCIDENTS_BY_QUARTER_SQL,
    "accidents_by_road": ACCIDENTS_BY_ROAD_SQL,
    "accidents_by_direction": ACCIDENTS_BY_DIRECTION_SQL,
    "top_km_by_deaths": TOP_KM_BY_DEATHS_SQL,
    "top_km_by_victims": TOP_KM_BY_VICTIMS_SQL,
}


def _published(name: str, sql: str) -> str:
    """A report's rows, numbered in its own order; its last column is the value, the others are the label."""
    labels = ["a", "b"] if name == "accidents_by_road_severity" else [] if name.endswith("_per_accident") else ["a"]
    label = " || ' | ' || ".join(f"CAST({c} AS VARCHAR)" for c in labels) or "NULL"
    return f"""SELECT '{name}' AS relatorio, CAST(row_number() OVER () AS INTEGER) AS posicao, {label} AS rotulo, CAST(v AS DOUBLE) AS valor
FROM ({sql}) AS t({', '.join([*labels, 'v'])})"""


PUBLISH_REPORTS_SQL = "\nUNION ALL\n".join(_published(*r) for r in _PUBLISHED.items())

"""DuckDB SQL stating what the cleaning jobs return, used to test them.

The statements read the decoded feed as a table named ``acidentes_brutos``
and restate every cleaning rule independently, in SQL.  ``CLEAN_CHAIN``
holds the shared common table expressions: ``cells`` (missing-value
tokens to NULL), ``prepared`` (trimmed and normalised text), ``parsed``
(typed values, every row) and ``clean`` (rows with a valid date, plus
calendar parts, totals and severity).
"""

from __future__ import annotations

from roadstar import schema

# Unicode white space plus U+001C..U+001F (RE2 needs the class spelt out).
WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_NA = "(" + ", ".join(_quote(t) for t in schema.MISSING_TOKENS) + ")"
_RAW = ["data", "horario", "n_da_ocorrencia", "tipo_de_ocorrencia", "km", "trecho", "sentido", "tipo_de_acidente"]


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def _norm(c: str) -> str:
    t = f"lower(trim(regexp_replace({c}, '{WS}+', ' ', 'g')))"
    return f"CASE WHEN {t} IN ('', 'nan', 'none', 'null') THEN NULL ELSE {t} END"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{NUMBER}') THEN TRY_CAST({c} AS DOUBLE) END"


_FIXES = " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in schema.ACCIDENT_TYPE_FIXES.items())
_WEEKDAYS = "[" + ", ".join(_quote(d) for d in schema.WEEKDAYS) + "]"
_DATE = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
_TIME = r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"

_cells = ",\n    ".join(
    [f"CASE WHEN {c} IN {_NA} THEN NULL ELSE {c} END AS {c}" for c in _RAW + schema.METRICS]
)
_prepared_metrics = ",\n    ".join(f"{_strip(c)} AS {c}" for c in schema.METRICS)
_parsed_metrics = ",\n    ".join(f"coalesce({_num(c)}, 0) AS {c}" for c in schema.METRICS)

_CHAIN = f"""
cells AS (
  SELECT arquivo, linha, recebido_em,
    {_cells}
  FROM @SOURCE@
),
prepared AS (
  SELECT arquivo, linha, recebido_em,
    regexp_full_match(coalesce(data, ''), '{_DATE}') AS data_ok,
    TRY_CAST(regexp_extract(data, '^{_DATE}$', 1) AS INTEGER) AS d_dia,
    TRY_CAST(regexp_extract(data, '^{_DATE}$', 2) AS INTEGER) AS d_mes,
    TRY_CAST(regexp_extract(data, '^{_DATE}$', 3) AS INTEGER) AS d_ano,
    regexp_full_match(coalesce(horario, ''), '{_TIME}') AS hora_ok,
    TRY_CAST(regexp_extract(horario, '^{_TIME}$', 1) AS INTEGER) AS t_h,
    TRY_CAST(regexp_extract(horario, '^{_TIME}$', 2) AS INTEGER) AS t_m,
    TRY_CAST(regexp_extract(horario, '^{_TIME}$', 3) AS INTEGER) AS t_s,
    {_strip('n_da_ocorrencia')} AS n_txt,
    {_norm('tipo_de_ocorrencia')} AS ocorrencia_txt,
    replace({_strip('km')}, ',', '.') AS km_txt,
    TRY_CAST(nullif(regexp_extract(trecho, '[0-9]+'), '') AS INTEGER) AS trecho,
    {_norm('sentido')} AS sentido_txt,
    {_norm('tipo_de_acidente')} AS acidente_txt,
    {_prepared_metrics}
  FROM cells
),
typed AS (
  SELECT *,
    CASE WHEN data_ok AND d_ano >= 1
         THEN TRY_CAST(printf('%04d-%02d-%02d', d_ano, d_mes, d_dia) AS DATE) END AS data,
    CASE WHEN hora_ok AND t_h <= 23 AND t_m <= 59 AND t_s <= 59
         THEN printf('%02d:%02d:%02d', t_h, t_m, t_s) END AS horario,
    coalesce(
      CASE WHEN regexp_full_match(n_txt, '[+-]?[0-9]{{1,18}}') THEN TRY_CAST(n_txt AS BIGINT)
           WHEN regexp_full_match(n_txt, '{NUMBER}') THEN TRY_CAST(trunc(TRY_CAST(n_txt AS DOUBLE)) AS BIGINT) END,
      0) AS n_da_ocorrencia,
    CASE WHEN ocorrencia_txt IS NULL THEN {_quote(schema.NOT_REPORTED)}
         WHEN contains(ocorrencia_txt, '2 -') OR contains(ocorrencia_txt, 'sem vítima')
              OR contains(ocorrencia_txt, 'sem vitima') THEN 'sem vítima'
         WHEN contains(ocorrencia_txt, '3 -') OR contains(ocorrencia_txt, 'com vítima')
              OR contains(ocorrencia_txt, 'com vitima') THEN 'com vítima'
         WHEN contains(ocorrencia_txt, 'sem') AND contains(ocorrencia_txt, 'vit') THEN 'sem vítima'
         WHEN contains(ocorrencia_txt, 'com') AND contains(ocorrencia_txt, 'vit') THEN 'com vítima'
         ELSE ocorrencia_txt END AS tipo_de_ocorrencia,
    {_num('km_txt')} AS km_x,
    coalesce(sentido_txt, {_quote(schema.NOT_REPORTED)}) AS sentido,
    trim(trim(replace(CASE acidente_txt {_FIXES} ELSE acidente_txt END, '""', '"'), '"')) AS acidente_fix
  FROM prepared
),
rounded AS (
  SELECT *,
    km_x * 100 AS p100,
    (km_x * 134217729.0) - ((km_x * 134217729.0) - km_x) AS km_hi
  FROM typed
),
parsed AS (
  SELECT arquivo, linha, recebido_em, data, horario, n_da_ocorrencia, tipo_de_ocorrencia,
    TRY_CAST((CASE WHEN p100 - floor(p100) = 0.5 AND ((km_hi * 100 - p100) + (km_x - km_hi) * 100) > 0 THEN ceil(p100)
                   WHEN p100 - floor(p100) = 0.5 AND ((km_hi * 100 - p100) + (km_x - km_hi) * 100) < 0 THEN floor(p100)
                   WHEN p100 - floor(p100) = 0.5 THEN 2 * round(p100 / 2)
                   ELSE round(p100) END) / 100.0 AS DECIMAL(10,2)) AS km,
    trecho, sentido,
    CASE WHEN acidente_txt IS NULL OR acidente_fix = '' THEN {_quote(schema.NOT_REPORTED)}
         ELSE acidente_fix END AS tipo_de_acidente,
    {_parsed_metrics}
  FROM rounded
),
clean AS (
  SELECT *,
    CAST(day(data) AS INTEGER) AS dia,
    CAST(month(data) AS INTEGER) AS mes,
    CAST(year(data) AS INTEGER) AS ano,
    CAST(quarter(data) AS INTEGER) AS trimestre,
    list_extract({_WEEKDAYS}, isodow(data)) AS dia_semana,
    CAST(trunc({' + '.join(schema.VEHICLES)}) AS INTEGER) AS total_veiculos_envolvidos,
    CAST(trunc({' + '.join(schema.PEOPLE)}) AS INTEGER) AS total_vitimas,
    CASE WHEN mortos > 0 THEN 'fatal'
         WHEN gravemente_feridos > 0 THEN 'grave'
         WHEN moderadamente_feridos > 0 OR levemente_feridos > 0 THEN 'com feridos'
         ELSE 'sem vítimas' END AS gravidade_acidente
  FROM parsed
  WHERE data IS NOT NULL
)
"""


def clean_chain(source: str = "acidentes_brutos") -> str:
    """The clean chain over a feed table or CTE named ``source``."""
    return _CHAIN.replace("@SOURCE@", source)


CLEAN_CHAIN = clean_chain()


def with_clean(body: str) -> str:
    """A statement over the clean chain."""
    return f"WITH {CLEAN_CHAIN}\n{body}"


_METRIC_LIST = ", ".join(schema.METRICS)
_INT_METRICS = ", ".join(f"CAST(trunc({c}) AS INTEGER) AS {c}" for c in schema.METRICS)

CLEAN_DATES_SQL = with_clean("SELECT arquivo, linha, data FROM parsed")
CLEAN_TIMES_SQL = with_clean("SELECT arquivo, linha, horario FROM parsed")
NORMALIZE_TEXT_SQL = with_clean(
    "SELECT arquivo, linha, ocorrencia_txt AS tipo_de_ocorrencia, sentido_txt AS sentido, "
    "acidente_txt AS tipo_de_acidente FROM prepared"
)
CLASSIFY_OCCURRENCE_TYPE_SQL = with_clean("SELECT arquivo, linha, tipo_de_ocorrencia FROM parsed")
CANONICALIZE_ACCIDENT_TYPE_SQL = with_clean("SELECT arquivo, linha, tipo_de_acidente FROM parsed")
NORMALIZE_DIRECTION_SQL = with_clean("SELECT arquivo, linha, sentido FROM parsed")
EXTRACT_ROAD_NUMBER_SQL = with_clean("SELECT arquivo, linha, trecho FROM parsed")
CLEAN_KM_SQL = with_clean("SELECT arquivo, linha, km FROM parsed")
COERCE_NUMERIC_SQL = with_clean(
    "SELECT arquivo, linha, "
    + ", ".join(f"{_num(c)} AS {c}" for c in ["n_txt"] + schema.METRICS).replace(" AS n_txt", " AS n_da_ocorrencia")
    + " FROM prepared"
)
FILL_MISSING_METRICS_SQL = with_clean(f"SELECT arquivo, linha, {_METRIC_LIST} FROM parsed")
DEFAULT_OCCURRENCE_NUMBER_SQL = with_clean("SELECT arquivo, linha, n_da_ocorrencia FROM parsed")
DROP_INVALID_DATES_SQL = with_clean("SELECT arquivo, linha, data FROM clean")
CALENDAR_PARTS_SQL = with_clean("SELECT arquivo, linha, data, dia, mes, ano, trimestre FROM clean")
WEEKDAY_NAME_SQL = with_clean("SELECT arquivo, linha, data, dia_semana FROM clean")
TOTAL_VEHICLES_SQL = with_clean("SELECT arquivo, linha, total_veiculos_envolvidos FROM clean")
TOTAL_VICTIMS_SQL = with_clean("SELECT arquivo, linha, total_vitimas FROM clean")
CLASSIFY_SEVERITY_SQL = with_clean("SELECT arquivo, linha, gravidade_acidente FROM clean")
PROJECT_FACT_COLUMNS_SQL = with_clean(
    f"SELECT arquivo, linha, horario, {_INT_METRICS}, total_veiculos_envolvidos, total_vitimas, "
    "gravidade_acidente FROM clean"
)
CLEAN_ACCIDENTS_SQL = with_clean(
    "SELECT arquivo, linha, data, horario, n_da_ocorrencia, tipo_de_ocorrencia, km, trecho, sentido, "
    f"tipo_de_acidente, {_METRIC_LIST}, dia, mes, ano, trimestre, dia_semana, total_veiculos_envolvidos, "
    "total_vitimas, gravidade_acidente FROM clean"
)
PROFILE_CATEGORIES_SQL = with_clean(
    "SELECT DISTINCT tipo_de_ocorrencia FROM clean WHERE tipo_de_ocorrencia IS NOT NULL ORDER BY 1"
)
PROFILE_NULLS_SQL = with_clean(
    "SELECT CAST(count(trecho) AS BIGINT) AS preenchidos, "
    "CAST(count(*) FILTER (WHERE trecho IS NULL) AS BIGINT) AS nulos FROM clean"
)
PROFILE_SAMPLE_SQL = with_clean(
    "SELECT CAST(row_number() OVER (ORDER BY arquivo, linha) AS INTEGER) AS posicao, arquivo, linha, trecho "
    "FROM (SELECT arquivo, linha, trecho FROM clean WHERE trecho IS NOT NULL ORDER BY arquivo, linha LIMIT 20) "
    "ORDER BY posicao"
)
PROFILE_ROW_COUNTS_SQL = with_clean(
    "SELECT 'entrada' AS etapa, CAST(count(*) AS BIGINT) AS linhas FROM acidentes_brutos "
    "UNION ALL SELECT 'dim_data', CAST(count(DISTINCT data) AS BIGINT) FROM clean "
    "UNION ALL SELECT 'dim_localizacao', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT km, trecho, sentido FROM clean) "
    "UNION ALL SELECT 'dim_ocorrencia', CAST(count(DISTINCT n_da_ocorrencia) AS BIGINT) FROM clean "
    "UNION ALL SELECT 'fato_acidentes', CAST(count(*) AS BIGINT) FROM clean"
)

LANDING_DELAY_BY_MONTH_SQL = with_clean("""
SELECT CAST(year(dia) AS INTEGER) AS ano_recebimento, CAST(month(dia) AS INTEGER) AS mes_recebimento,
       CAST(count(*) AS BIGINT) AS registros, CAST(count(data) AS BIGINT) AS com_data_valida,
       CAST(count(*) FILTER (WHERE dia - data > 30) AS BIGINT) AS atrasados,
       CAST(max(dia - data) AS INTEGER) AS atraso_max_dias
FROM (SELECT DATE '1970-01-01' + CAST(floor(epoch(recebido_em) / 86400) AS INTEGER) AS dia, data FROM parsed) t
GROUP BY 1, 2
ORDER BY 1, 2
""")

"""DuckDB SQL stating what the star-building jobs return, used to test them.

Builds on the clean chain of :mod:`roadstar.operators.cleaning_sql`; the
stored star is read as ``dim_data``, ``dim_localizacao``,
``dim_ocorrencia`` and ``fato_acidentes``.
"""

from __future__ import annotations

from roadstar import schema
from roadstar.operators.cleaning_sql import clean_chain

_INT_METRICS = ", ".join(f"CAST(trunc(c.{m}) AS INTEGER) AS {m}" for m in schema.METRICS)

_STAR = """,
b_dim_data AS (
  SELECT CAST(row_number() OVER (ORDER BY data) AS BIGINT) AS id_data, data AS data_completa,
         dia, mes, ano, trimestre, dia_semana
  FROM (SELECT DISTINCT data, dia, mes, ano, trimestre, dia_semana FROM clean) t
),
b_dim_localizacao AS (
  SELECT CAST(row_number() OVER (ORDER BY sentido NULLS LAST, trecho NULLS LAST, km NULLS LAST) AS BIGINT)
           AS id_localizacao, km, trecho, sentido
  FROM (SELECT DISTINCT km, trecho, sentido FROM clean) t
),
b_dim_ocorrencia AS (
  SELECT CAST(row_number() OVER (ORDER BY n_da_ocorrencia) AS BIGINT) AS id_ocorrencia,
         n_da_ocorrencia, tipo_de_ocorrencia, tipo_de_acidente
  FROM (SELECT n_da_ocorrencia, tipo_de_ocorrencia, tipo_de_acidente,
               row_number() OVER (PARTITION BY n_da_ocorrencia ORDER BY arquivo, linha) AS r
        FROM clean) t
  WHERE r = 1
),
b_fact AS (
  SELECT CAST(row_number() OVER (ORDER BY c.arquivo, c.linha) AS BIGINT) AS id_fato,
         d.id_data, l.id_localizacao, o.id_ocorrencia, c.horario, """ + _INT_METRICS + """,
         c.total_veiculos_envolvidos, c.total_vitimas, c.gravidade_acidente
  FROM clean c
  LEFT JOIN b_dim_data d ON d.data_completa = c.data
  LEFT JOIN b_dim_localizacao l
    ON l.km IS NOT DISTINCT FROM c.km AND l.trecho IS NOT DISTINCT FROM c.trecho AND l.sentido = c.sentido
  LEFT JOIN b_dim_ocorrencia o ON o.n_da_ocorrencia = c.n_da_ocorrencia
)
"""


def star_chain(source: str = "acidentes_brutos") -> str:
    """Clean chain plus the built dimensions and fact, over feed ``source``."""
    return clean_chain(source) + _STAR


STAR_CHAIN = star_chain()


def with_star(body: str) -> str:
    return f"WITH {STAR_CHAIN}\n{body}"


DIM_DATE_SQL = with_star("SELECT * FROM b_dim_data")
DIM_LOCATION_SQL = with_star("SELECT * FROM b_dim_localizacao")
DIM_OCCURRENCE_SQL = with_star("SELECT * FROM b_dim_ocorrencia")
SURROGATE_KEYS_SQL = with_star(
    "SELECT CAST(row_number() OVER (ORDER BY arquivo, linha) AS BIGINT) AS id, arquivo, linha FROM clean"
)
FACT_ACCIDENTS_SQL = with_star("SELECT * FROM b_fact")
WAREHOUSE_REFRESH_SQL = FACT_ACCIDENTS_SQL

LOOKUP_DATE_KEY_SQL = with_star(
    "SELECT c.arquivo, c.linha, c.data, d.id_data FROM clean c LEFT JOIN dim_data d ON d.data_completa = c.data"
)
LOOKUP_LOCATION_KEY_SQL = with_star(
    "SELECT c.arquivo, c.linha, c.km, c.trecho, c.sentido, l.id_localizacao FROM clean c "
    "LEFT JOIN dim_localizacao l ON l.km IS NOT DISTINCT FROM c.km AND l.trecho IS NOT DISTINCT FROM c.trecho "
    "AND l.sentido IS NOT DISTINCT FROM c.sentido"
)
LOOKUP_OCCURRENCE_KEY_SQL = with_star(
    "SELECT c.arquivo, c.linha, c.n_da_ocorrencia, o.id_ocorrencia FROM clean c "
    "LEFT JOIN dim_ocorrencia o ON o.n_da_ocorrencia = c.n_da_ocorrencia"
)

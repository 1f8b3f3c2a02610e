"""DuckDB SQL stating which feed cells cleaning loses, used to test the job."""

from __future__ import annotations

from roadstar import schema
from roadstar.operators.cleaning_sql import _NA, _num, _strip, clean_chain

_KM = f"replace({_strip('km')}, ',', '.')"


def _cell(column: str, read: str, fits: str = "TRUE", source: str = "acidentes_brutos") -> str:
    return f"""SELECT arquivo, linha, '{column}' AS coluna, {column} AS valor, {read} AS lido, {fits} AS cabe FROM {source}"""


def _number(column: str, kind: str) -> str:
    value = _num(_strip(column))
    return _cell(column, f"{value} IS NOT NULL", f"TRY_CAST(trunc({value}) AS {kind}) IS NOT NULL")


_CELLS = "\n  UNION ALL ".join([
    _cell("data", "(arquivo, linha) IN (SELECT (arquivo, linha) FROM clean)"),
    _cell("horario", "(arquivo, linha) IN (SELECT (arquivo, linha) FROM parsed WHERE horario IS NOT NULL)"),
    _cell("km", f"{_num(_KM)} IS NOT NULL", f"abs(round({_num(_KM)}, 2)) < {schema.KM_LIMIT}"),
    _cell("trecho", "regexp_matches(trecho, '[0-9]')", "TRY_CAST(regexp_extract(trecho, '[0-9]+') AS INTEGER) IS NOT NULL"),
    _number("n_da_ocorrencia", "BIGINT"),
    *[_number(c, "INTEGER") for c in schema.METRICS],
])

FEED_QUARANTINE_SQL = f"""WITH {clean_chain()},
read_cells AS (
  {_CELLS}
),
judged AS (
  SELECT *, valor IS NULL OR valor IN {_NA} OR {_strip('valor')} = '' AS falta,
         (arquivo, linha) NOT IN (SELECT (arquivo, linha) FROM clean) AS descartado
  FROM read_cells
)
SELECT DISTINCT arquivo, linha, coluna, valor,
  CASE WHEN falta THEN 'ausente' WHEN NOT lido THEN 'ilegível' ELSE 'fora do intervalo' END AS motivo, descartado
FROM judged
WHERE NOT (lido AND cabe) AND (NOT falta OR coluna = 'data')"""

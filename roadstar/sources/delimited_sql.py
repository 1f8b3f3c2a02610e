"""DuckDB SQL stating what the raw-file jobs return, used to test them.

Reads ``linhas_csv``.  DuckDB has no Latin-1 decoder, but every Latin-1
byte is the code point of the same value, so each record's text is
rebuilt from its hexadecimal bytes.
"""

from __future__ import annotations

from roadstar import schema
from roadstar.operators.cleaning_sql import WS
from roadstar.operators.star_sql import star_chain

_NA = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in schema.MISSING_TOKENS) + ")"
_FIELD = r';("(?:[^"]|"")*(?:"|$)[^;]*|[^;]*)'
_QUOTED = r'(?s)^"((?:[^"]|"")*)"?(.*)$'

_DECODED_TEXT = """
  SELECT arquivo, linha,
    list_reduce(list_transform(range(0, octet_length(conteudo)),
        lambda i: chr(CAST(('0x' || substr(hex(conteudo), 2 * i + 1, 2)) AS INTEGER))),
      lambda a, b: a || b, '') AS texto
  FROM linhas_csv
"""

_HEADERS = f"""
  SELECT DISTINCT arquivo,
    list_transform(string_split(texto, ';'),
      lambda n: lower(regexp_replace(n, '^{WS}+|{WS}+$', '', 'g'))) AS colunas
  FROM texts WHERE linha = 1
"""

_FIELDS = f"""
  SELECT arquivo, linha,
    list_transform(
      list_transform(regexp_extract_all(';' || texto, '{_FIELD}', 1),
        lambda f: CASE WHEN starts_with(f, '"')
                       THEN replace(regexp_extract(f, '{_QUOTED}', 1), '""', '"') || regexp_extract(f, '{_QUOTED}', 2)
                       ELSE f END),
      lambda v: CASE WHEN v IN {_NA} THEN NULL ELSE v END) AS campos
  FROM texts WHERE linha > 1
"""

_COLUMNS = ",\n    ".join(
    f"list_extract(r.campos, coalesce(list_position(h.colunas, '{c}'), 0)) AS {c}" for c in schema.RAW_COLUMNS
)

DECODED_CHAIN = f"""
texts AS ({_DECODED_TEXT}),
headers AS ({_HEADERS}),
fields AS ({_FIELDS}),
decoded AS (
  SELECT r.arquivo, r.linha, CAST(NULL AS TIMESTAMPTZ) AS recebido_em,
    {_COLUMNS}
  FROM fields r JOIN headers h ON h.arquivo = r.arquivo
)
"""

NORMALIZE_HEADERS_SQL = f"WITH {DECODED_CHAIN}\nSELECT arquivo, colunas FROM headers"
CSV_INGEST_SQL = f"WITH {DECODED_CHAIN}\nSELECT arquivo, linha, {', '.join(schema.RAW_COLUMNS)} FROM decoded"
WAREHOUSE_REFRESH_FROM_CSV_SQL = f"WITH {DECODED_CHAIN},\n{star_chain('decoded')}\nSELECT * FROM b_fact"

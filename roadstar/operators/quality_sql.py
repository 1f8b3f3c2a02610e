"""DuckDB SQL stating what the warehouse checks return, used to test them."""

from __future__ import annotations

from roadstar import schema
from roadstar.operators.quality import FOREIGN_KEYS, REQUIRED, UNIQUE_KEYS

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{dim}' AS dimensao, CAST(count(*) AS BIGINT) AS orfaos FROM fato_acidentes f "
    f"WHERE f.{key} IS NULL OR NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{key})"
    for dim, key in FOREIGN_KEYS
)

CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS tabela, '{','.join(cols)}' AS chave, CAST(count(*) AS BIGINT) AS duplicados "
    f"FROM (SELECT {', '.join(cols)} FROM {table} GROUP BY ALL HAVING count(*) > 1) t"
    for table, cols in UNIQUE_KEYS
)

_DOMAIN = (
    [(t, c, "nulo", f"{c} IS NULL") for t, c in REQUIRED]
    + [(t, c, "tamanho", f"length({c}) > {n}") for (t, c), n in schema.TEXT_LIMITS.items()]
    + [(schema.DIM_LOCATION, "km", "intervalo", f"abs(km) >= {schema.KM_LIMIT}")]
)

CHECK_COLUMN_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, '{c}' AS coluna, '{r}' AS regra, "
    f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS violacoes FROM {t}"
    for t, c, r, cond in _DOMAIN
)

WAREHOUSE_VALIDATE_SQL = f"""
SELECT 'fato_acidentes' AS tabela, 'chave estrangeira' AS verificacao,
       CASE dimensao WHEN 'dim_data' THEN 'id_data' WHEN 'dim_localizacao' THEN 'id_localizacao'
                     ELSE 'id_ocorrencia' END AS coluna, orfaos AS violacoes
FROM ({CHECK_FOREIGN_KEYS_SQL}) fk
UNION ALL
SELECT tabela, 'unicidade', chave, duplicados FROM ({CHECK_UNIQUE_KEYS_SQL}) uk
UNION ALL
SELECT tabela, regra, coluna, violacoes FROM ({CHECK_COLUMN_DOMAINS_SQL}) dom
"""

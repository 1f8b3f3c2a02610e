"""DuckDB SQL stating what the feed reports return, used to test them."""

from __future__ import annotations

from roadstar import schema
from roadstar.operators.star_sql import with_star

_CELLS = ", ".join(schema.RAW_COLUMNS)

REDELIVERED_ACCIDENTS_SQL = f"""
WITH feed AS (
  SELECT *, date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch(recebido_em) / 86400) AS INTEGER)) AS mes_recebido,
         regexp_full_match(data, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime(data, '%d/%m/%Y') IS NOT NULL AS valida
  FROM acidentes_brutos
), marked AS (
  SELECT mes_recebido, valida,
         row_number() OVER (PARTITION BY {_CELLS} ORDER BY recebido_em NULLS LAST, arquivo, linha) AS entrega,
         count(DISTINCT coalesce(arquivo, '?') || '|' || coalesce(CAST(linha AS VARCHAR), '?')) OVER (PARTITION BY {_CELLS}) AS lugares
  FROM feed
)
SELECT strftime(mes_recebido, '%m/%Y') AS periodo, CAST(count(*) AS BIGINT) AS registros,
       CAST(count(*) FILTER (WHERE lugares > 1) AS BIGINT) AS repetidos,
       CAST(count(*) FILTER (WHERE valida AND entrega > 1) AS BIGINT) AS fatos_a_mais
FROM marked WHERE mes_recebido IS NOT NULL
GROUP BY mes_recebido ORDER BY mes_recebido
"""

DEDUPLICATE_FEED_SQL = f"""
WITH entregas_unicas AS (
  SELECT * FROM acidentes_brutos QUALIFY row_number() OVER (PARTITION BY arquivo, linha) = 1
)
SELECT * REPLACE (recebido_em AT TIME ZONE 'UTC' AS recebido_em), count(*) OVER (PARTITION BY {_CELLS}) AS entregas
FROM entregas_unicas
QUALIFY row_number() OVER (PARTITION BY {_CELLS} ORDER BY recebido_em, arquivo, linha) = 1
"""

MISREPORTED_ACCIDENT_TYPES_SQL = with_star("""
, pares AS (
  SELECT c.tipo_de_acidente AS proprio, o.tipo_de_acidente AS relatado
  FROM clean c JOIN b_dim_ocorrencia o ON o.n_da_ocorrencia = c.n_da_ocorrencia
)
SELECT p.proprio AS tipo_de_acidente, CAST(count(*) AS BIGINT) AS acidentes_registrados,
       CAST((SELECT count(*) FROM pares r WHERE r.relatado IS NOT DISTINCT FROM p.proprio) AS BIGINT) AS acidentes_relatados,
       CAST(count(*) FILTER (WHERE p.relatado IS DISTINCT FROM p.proprio) AS BIGINT) AS acidentes_trocados
FROM pares p GROUP BY p.proprio ORDER BY 4 DESC, 1
""")

REFRESH_PREVIEW_SQL = with_star("""
, antes AS (
  SELECT d.ano, d.mes, count(*) AS a, sum(f.total_vitimas) AS v, sum(f.mortos) AS m
  FROM fato_acidentes f JOIN dim_data d ON d.id_data = f.id_data GROUP BY d.ano, d.mes
), depois AS (
  SELECT ano, mes, count(*) AS a, sum(total_vitimas) AS v, sum(trunc(mortos)) AS m FROM clean GROUP BY ano, mes
)
SELECT lpad(CAST(mes AS VARCHAR), 2, '0') || '/' || lpad(CAST(ano AS VARCHAR), 4, '0') AS periodo,
       CAST(coalesce(x.a, 0) AS BIGINT) AS acidentes_antes, CAST(coalesce(y.a, 0) AS BIGINT) AS acidentes_depois,
       CAST(coalesce(x.v, 0) AS BIGINT) AS vitimas_antes, CAST(coalesce(y.v, 0) AS BIGINT) AS vitimas_depois,
       CAST(coalesce(x.m, 0) AS BIGINT) AS mortos_antes, CAST(coalesce(y.m, 0) AS BIGINT) AS mortos_depois
FROM antes x FULL JOIN depois y USING (ano, mes) ORDER BY ano, mes
""")

DANGEROUS_STRETCHES_SQL = """
WITH por_km AS (
  SELECT l.trecho, l.km, count(*) AS n, sum(coalesce(f.mortos, 0)) AS mortos
  FROM fato_acidentes f JOIN dim_localizacao l ON l.id_localizacao = f.id_localizacao
  WHERE l.trecho IS NOT NULL AND l.km IS NOT NULL GROUP BY l.trecho, l.km
)
SELECT a.trecho, a.km, CAST(sum(b.n) AS BIGINT) AS total_acidentes, CAST(sum(b.mortos) AS BIGINT) AS total_mortos
FROM por_km a JOIN por_km b ON b.trecho = a.trecho AND b.km BETWEEN a.km - 0.50 AND a.km + 0.50
GROUP BY a.trecho, a.km ORDER BY 3 DESC, 1, 2
"""

"""DuckDB SQL stating what the analyses return, used to test them."""

from __future__ import annotations

from roadstar.operators.star_sql import with_star

ACCIDENT_CUBE_SQL = """
SELECT d.ano, coalesce(CAST(l.trecho AS VARCHAR), 'não informado') AS trecho, coalesce(l.sentido, 'não informado') AS sentido,
       coalesce(o.tipo_de_acidente, 'não informado') AS tipo_de_acidente, coalesce(f.gravidade_acidente, 'não informado') AS gravidade_acidente,
       CAST(count(*) AS BIGINT) AS total_acidentes, CAST(sum(coalesce(f.total_vitimas, 0)) AS BIGINT) AS total_vitimas,
       CAST(sum(coalesce(f.mortos, 0)) AS BIGINT) AS total_mortos
FROM fato_acidentes f JOIN dim_data d USING (id_data) JOIN dim_localizacao l USING (id_localizacao) JOIN dim_ocorrencia o USING (id_ocorrencia)
GROUP BY CUBE (1, 2, 3, 4, 5) HAVING count(*) > 0
"""

ROAD_ACCIDENT_TRENDS_SQL = """
WITH fatos AS (
  SELECT l.trecho, make_date(d.ano, d.mes, 1) AS m
  FROM fato_acidentes f JOIN dim_data d USING (id_data) JOIN dim_localizacao l USING (id_localizacao) WHERE l.trecho IS NOT NULL
), meses AS (
  SELECT CAST(unnest(generate_series((SELECT min(m) + INTERVAL 23 MONTH FROM fatos), (SELECT max(m) FROM fatos), INTERVAL 1 MONTH)) AS DATE) AS mes
), somas AS (
  SELECT t.trecho, mes, count(*) FILTER (WHERE f.m > mes - INTERVAL 12 MONTH AND f.m <= mes) AS agora,
         count(*) FILTER (WHERE f.m > mes - INTERVAL 24 MONTH AND f.m <= mes - INTERVAL 12 MONTH) AS antes
  FROM (SELECT DISTINCT trecho FROM fatos) t CROSS JOIN meses JOIN fatos f ON f.trecho = t.trecho GROUP BY t.trecho, mes
)
SELECT trecho, strftime(mes, '%m/%Y') AS periodo, CAST(agora AS BIGINT) AS acidentes_12_meses, CAST(antes AS BIGINT) AS acidentes_12_anteriores,
       CASE WHEN antes > 0 THEN sign(agora - antes) * ((abs(agora - antes) * 20000 + antes) // (2 * antes)) / 100.0 END AS variacao
FROM somas ORDER BY trecho, mes
"""

SECONDARY_ACCIDENTS_SQL = """
WITH fatos AS (
  SELECT f.id_fato, l.trecho, l.km, epoch(d.data_completa + CAST(f.horario AS TIME)) AS t
  FROM fato_acidentes f JOIN dim_data d USING (id_data) JOIN dim_localizacao l USING (id_localizacao)
  WHERE l.trecho IS NOT NULL AND l.km IS NOT NULL AND try_cast(f.horario AS TIME) IS NOT NULL
)
SELECT b.id_fato, b.trecho, b.km, CAST(count(*) OVER (PARTITION BY b.id_fato) AS BIGINT) AS acidentes_anteriores,
       a.id_fato AS id_fato_anterior, CAST(b.t - a.t AS INTEGER) AS segundos
FROM fatos b JOIN fatos a ON a.trecho = b.trecho AND a.t < b.t AND a.t >= b.t - 7200 AND abs(a.km - b.km) <= 2
QUALIFY row_number() OVER (PARTITION BY b.id_fato ORDER BY a.t DESC, abs(a.km - b.km), a.id_fato) = 1
"""

# levenshtein() compares bytes here, so letters beyond ASCII are first replaced by capitals, which no label has.
MISSPELLED_ACCIDENT_TYPES_SQL = with_star("""
, tipos AS (
  SELECT tipo_de_acidente AS tipo, CAST(count(*) AS BIGINT) AS n, translate(tipo_de_acidente, 'áàâãéêíóôõúüç�', 'ABCDEFGHIJKLMN') AS t
  FROM clean GROUP BY tipo_de_acidente
)
SELECT a.tipo AS tipo_de_acidente, a.n AS acidentes, b.tipo AS grafia_provavel, b.n AS acidentes_grafia_provavel, CAST(levenshtein(a.t, b.t) AS INTEGER) AS diferencas
FROM tipos a JOIN tipos b ON levenshtein(a.t, b.t) BETWEEN 1 AND 2 AND (b.n > a.n OR (b.n = a.n AND b.tipo < a.tipo))
QUALIFY row_number() OVER (PARTITION BY a.tipo ORDER BY b.n DESC, b.tipo) = 1
ORDER BY 2 DESC, 1
""")

"""Data-quality checks of the star: foreign keys, unique keys, column domains.

Every check returns a small DataFrame of counts (one row per check, zero
included).  Only those counts ever reach the driver.  Checks aggregate
before they join, so a frequent key costs one row per map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar import schema

FOREIGN_KEYS = [
    (schema.DIM_DATE, "id_data"),
    (schema.DIM_LOCATION, "id_localizacao"),
    (schema.DIM_OCCURRENCE, "id_ocorrencia"),
]

UNIQUE_KEYS = [
    (schema.DIM_DATE, ["id_data"]),
    (schema.DIM_DATE, ["data_completa"]),
    (schema.DIM_LOCATION, ["id_localizacao"]),
    (schema.DIM_LOCATION, ["km", "trecho", "sentido"]),
    (schema.DIM_OCCURRENCE, ["id_ocorrencia"]),
    (schema.DIM_OCCURRENCE, ["n_da_ocorrencia"]),
    (schema.FACT, ["id_fato"]),
]

REQUIRED = [
    (schema.DIM_DATE, c) for c in ["id_data", "data_completa", "dia", "mes", "ano", "trimestre", "dia_semana"]
] + [
    (schema.DIM_LOCATION, "id_localizacao"),
    (schema.DIM_OCCURRENCE, "id_ocorrencia"),
    (schema.DIM_OCCURRENCE, "n_da_ocorrencia"),
] + [(schema.FACT, c) for c in ["id_fato", "id_data", "id_localizacao", "id_ocorrencia"]]

RULE_NULL = "nulo"
RULE_LENGTH = "tamanho"
RULE_RANGE = "intervalo"
CHECK_FOREIGN = "chave estrangeira"
CHECK_UNIQUE = "unicidade"


class ValidationError(ValueError):
    """The star breaks a key or domain rule; the message lists every count."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(dimensao, orfaos): fact rows whose key is NULL or absent from the dimension.

    The facts are read once for all keys, and grouped by key value together
    with the members: values that only facts have are orphans.
    """
    keys = [key for _, key in FOREIGN_KEYS]
    facts = tables[schema.FACT].select(F.posexplode(F.array(*keys)).alias("_key", "_value"), F.lit(1).alias("_facts"), F.lit(False).alias("_member"))
    # A NULL is no member, so facts without a key stay orphans.
    members = [
        tables[name].where(F.col(key).isNotNull()).select(F.lit(i).alias("_key"), F.col(key).alias("_value"), F.lit(0).alias("_facts"), F.lit(True).alias("_member"))
        for i, (name, key) in enumerate(FOREIGN_KEYS)
    ]
    values = _union([facts, *members]).groupBy("_key", "_value").agg(F.sum("_facts").alias("_facts"), F.max("_member").alias("_member"))
    orphans = [F.sum(F.when(F.col("_key") == i, F.col("_facts"))) for i in range(len(keys))]
    counts = values.where(~F.col("_member")).agg(
        *[F.coalesce(n, F.lit(0)).alias(name) for n, (name, _) in zip(orphans, FOREIGN_KEYS)]
    )
    return counts.unpivot([], [name for name, _ in FOREIGN_KEYS], "dimensao", "orfaos")


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(tabela, chave, duplicados): distinct key values held by more than one row, NULL equal."""
    rows = []
    for table, cols in UNIQUE_KEYS:
        dup = tables[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        rows.append(
            dup.agg(F.count(F.lit(1)).cast("bigint").alias("duplicados")).select(
                F.lit(table).alias("tabela"), F.lit(",".join(cols)).alias("chave"), "duplicados"
            )
        )
    return _union(rows)


def check_column_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """(tabela, coluna, regra, violacoes): NULLs in required columns, over-long text, km range.

    One aggregate per table computes all of its counts in a single scan;
    ``stack`` turns the counts into rows.
    """
    checks: dict[str, list[tuple[str, str, object]]] = {t: [] for t in schema.TABLES}
    for table, col in REQUIRED:
        checks[table].append((col, RULE_NULL, F.col(col).isNull()))
    for (table, col), limit in schema.TEXT_LIMITS.items():
        checks[table].append((col, RULE_LENGTH, F.char_length(col) > limit))
    checks[schema.DIM_LOCATION].append(("km", RULE_RANGE, F.abs(F.col("km")) >= schema.KM_LIMIT))
    frames = []
    for table in schema.TABLES:
        items = checks[table]
        counts = tables[table].agg(
            *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_c{i}") for i, (_, _, cond) in enumerate(items)]
        )
        stack = "stack({}, {})".format(
            len(items),
            ", ".join(f"'{col}', '{rule}', _c{i}" for i, (col, rule, _) in enumerate(items)),
        )
        frames.append(
            counts.selectExpr(stack + " as (coluna, regra, violacoes)").select(
                F.lit(table).alias("tabela"), "coluna", "regra", F.col("violacoes").cast("bigint")
            )
        )
    return _union(frames)


VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("tabela", T.StringType()),
        T.StructField("verificacao", T.StringType()),
        T.StructField("coluna", T.StringType()),
        T.StructField("violacoes", T.LongType()),
    ]
)


def validation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All 30 checks in one shape: (tabela, verificacao, coluna, violacoes)."""
    fk = check_foreign_keys(tables).select(
        F.lit(schema.FACT).alias("tabela"),
        F.lit(CHECK_FOREIGN).alias("verificacao"),
        F.element_at(
            F.create_map(*[F.lit(x) for d, k in FOREIGN_KEYS for x in (d, k)]), F.col("dimensao")
        ).alias("coluna"),
        F.col("orfaos").alias("violacoes"),
    )
    uk = check_unique_keys(tables).select(
        "tabela", F.lit(CHECK_UNIQUE).alias("verificacao"), F.col("chave").alias("coluna"),
        F.col("duplicados").alias("violacoes"),
    )
    dom = check_column_domains(tables).select(
        "tabela", F.col("regra").alias("verificacao"), "coluna", "violacoes"
    )
    return fk.unionByName(uk).unionByName(dom)


def require_fitting(clean: DataFrame) -> None:
    """Raise if a clean record holds a value too large for its warehouse column.

    Such a value would be stored as NULL or 0 and reports would count it as
    nothing.  ``clean`` has the column ``fora_do_intervalo``.
    """
    counts = clean.select(F.explode("fora_do_intervalo").alias("coluna")).groupBy("coluna").count().collect()
    if counts:
        detail = ", ".join(f"{column}: {n}" for column, n in sorted(counts))
        raise ValidationError(f"values too large for their warehouse column ({detail}); nothing was written")


def enforce(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute every check once; raise listing all counts if any is above 0.

    Returns the 30-row report (already computed, so it can be shown or
    stored without re-running the checks).
    """
    report = validation_report(tables)
    rows = report.collect()
    spark = report.sparkSession
    bad = [r for r in rows if r["violacoes"]]
    if bad:
        detail = "; ".join(f"{r['tabela']}.{r['coluna']} {r['verificacao']}: {r['violacoes']}" for r in rows)
        raise ValidationError(f"{len(bad)} of {len(rows)} warehouse checks failed: {detail}", rows)
    return spark.createDataFrame(rows, VALIDATION_SCHEMA)

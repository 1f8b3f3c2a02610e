"""Standard reports over the stored star schema.

Every report reads the fact and at most one dimension.  Reports that
group by a dimension attribute first aggregate the fact by the dimension
key (Spark combines partial aggregates on the map side), then join that
small per-key aggregate to the dimension and re-aggregate by the
attribute.  The join therefore moves at most one row per key, however
large the fact is or however skewed its keys are.

Ordering follows explicit tie-breaks on the label columns, so every
report's row order is fully determined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar import schema
from roadstar.operators.joins import lookup_join

TOP = 10
N = "total_acidentes"


def _ni(c: Column) -> Column:
    return F.coalesce(c, F.lit(schema.NOT_REPORTED))


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def _via(fact: DataFrame, dim: DataFrame, key: str, attrs: list[str], **measures: Column) -> DataFrame:
    """Per-key aggregate of the fact, inner-joined to the needed dimension attributes.

    Always carries ``_n``, the number of fact rows per key.
    """
    aggs = [F.count(F.lit(1)).alias("_n")] + [m.alias(name) for name, m in measures.items()]
    per_key = fact.groupBy(key).agg(*aggs)
    return lookup_join(per_key, dim.select(key, *attrs), [key], how="inner", unique_left=True)


def rounded_mean(total: str, rows: str) -> Column:
    """Exact mean ``total / rows`` to 2 places, halves away from zero; NULL if no rows.

    Uses exact integer division (``div``) on the sum and row count, so no
    binary fraction is ever rounded twice.
    """
    s = f"cast({total} as decimal(38,0))"
    n = f"cast({rows} as decimal(38,0))"
    hundredths = F.expr(f"sign({s}) * ((abs({s}) * 200 + {n}) div ({n} * 2))")
    return F.when(F.col(rows) > 0, hundredths / 100.0).cast("double")


def accidents_by_month(fact: DataFrame, dim_data: DataFrame) -> DataFrame:
    g = _via(fact, dim_data, "id_data", ["ano", "mes"]).groupBy("ano", "mes").agg(F.sum("_n").alias(N))
    return g.orderBy("ano", "mes").select(
        F.format_string("%02d/%04d", F.col("mes"), F.col("ano")).alias("periodo"), F.col(N).cast("bigint")
    )


def top_accident_types(fact: DataFrame, dim_ocorrencia: DataFrame) -> DataFrame:
    g = _via(fact, dim_ocorrencia, "id_ocorrencia", ["tipo_de_acidente"])
    label = _ni(F.col("tipo_de_acidente")).alias("tipo_de_acidente")
    return (
        g.groupBy(label).agg(F.sum("_n").cast("bigint").alias(N))
        .orderBy(F.desc(N), F.asc("tipo_de_acidente"))
        .limit(TOP)
    )


def accidents_by_severity(fact: DataFrame) -> DataFrame:
    label = _ni(F.col("gravidade_acidente")).alias("gravidade_acidente")
    return fact.groupBy(label).agg(F.count(F.lit(1)).alias(N)).orderBy(F.desc(N), "gravidade_acidente")


def _top_km(fact: DataFrame, dim_localizacao: DataFrame, measure: str, value: Column | None) -> DataFrame:
    measures = {} if value is None else {"_v": F.sum(value)}
    g = _via(fact, dim_localizacao.where(F.col("km").isNotNull()), "id_localizacao", ["km"], **measures)
    total = F.sum("_n" if value is None else "_v")
    return (
        g.groupBy("km").agg(F.coalesce(total, F.lit(0)).cast("bigint").alias(measure))
        .orderBy(F.desc(measure), F.asc("km"))
        .limit(TOP)
    )


def top_km_by_accidents(fact: DataFrame, dim_localizacao: DataFrame) -> DataFrame:
    top = _top_km(fact, dim_localizacao, N, None)
    return top.select(F.col("km").cast("string").alias("km"), N)


def accidents_by_hour(fact: DataFrame) -> DataFrame:
    hour = F.substring("horario", 1, 2).cast("int")
    g = fact.where(F.col("horario").isNotNull()).groupBy(hour.alias("_h")).agg(F.count(F.lit(1)).alias(N))
    return g.orderBy("_h").select(F.concat(F.col("_h").cast("string"), F.lit("h")).alias("hora"), N)


def weekday_position() -> Column:
    """Order of ``dia_semana`` in the week, Monday first; unknown names come last."""
    position = F.array_position(F.array(*[F.lit(d) for d in schema.WEEKDAYS]), F.col("dia_semana"))
    return F.when(position > 0, position).asc_nulls_last()


def accidents_by_weekday(fact: DataFrame, dim_data: DataFrame) -> DataFrame:
    g = _via(fact, dim_data, "id_data", ["dia_semana"]).groupBy("dia_semana").agg(
        F.sum("_n").cast("bigint").alias(N)
    )
    return g.orderBy(weekday_position(), "dia_semana").select("dia_semana", N)


def accidents_by_weekday_hour(fact: DataFrame, dim_data: DataFrame) -> DataFrame:
    """Accidents with a known time per weekday and hour, in the order of the week."""
    hour = F.substring("horario", 1, 2).cast("int").alias("_h")
    per_day = fact.where(F.col("horario").isNotNull()).groupBy("id_data", hour).agg(F.count(F.lit(1)).alias("_n"))
    days = dim_data.select("id_data", "dia_semana")
    g = lookup_join(per_day, days, ["id_data"], how="inner", unique_left=True)
    g = g.groupBy("dia_semana", "_h").agg(F.sum("_n").cast("bigint").alias(N))
    label = F.concat(F.col("_h").cast("string"), F.lit("h")).alias("hora")
    return g.orderBy(weekday_position(), "dia_semana", "_h").select("dia_semana", label, N)


def _by_year(fact: DataFrame, dim_data: DataFrame, column: str, name: str) -> DataFrame:
    g = _via(fact, dim_data, "id_data", ["ano"], _s=F.sum(_z(column)))
    return g.groupBy("ano").agg(F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias(name)).orderBy("ano")


def victims_by_year(fact: DataFrame, dim_data: DataFrame) -> DataFrame:
    return _by_year(fact, dim_data, "total_vitimas", "total_vitimas")


def deaths_by_year(fact: DataFrame, dim_data: DataFrame) -> DataFrame:
    return _by_year(fact, dim_data, "mortos", "total_mortos")


def serious_injuries_by_year(fact: DataFrame, dim_data: DataFrame) -> DataFrame:
    return _by_year(fact, dim_data, "gravemente_feridos", "total_feridos_graves")


def vehicles_by_type(fact: DataFrame) -> DataFrame:
    """One scan computes all ten sums; ``stack`` turns them into ten rows.

    Aggregating before unpivoting keeps the ten rows (with NULL totals)
    even when the fact is empty.
    """
    sums = fact.agg(*[F.sum(_z(c)).cast("bigint").alias(c) for c in schema.VEHICLES])
    stack = "stack({}, {}) as (tipo_veiculo, total)".format(
        len(schema.VEHICLES), ", ".join(f"'{c}', {c}" for c in schema.VEHICLES)
    )
    return sums.selectExpr(stack).orderBy(F.desc_nulls_last("total"), F.asc("tipo_veiculo"))


def avg_vehicles_by_severity(fact: DataFrame) -> DataFrame:
    label = _ni(F.col("gravidade_acidente")).alias("gravidade_acidente")
    g = fact.groupBy(label).agg(
        F.sum(_z("total_veiculos_envolvidos")).alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    return g.select("gravidade_acidente", rounded_mean("_s", "_n").alias("media_veiculos")).orderBy(
        F.desc("media_veiculos"), "gravidade_acidente"
    )


def _road_label() -> Column:
    return _ni(F.col("trecho").cast("string")).alias("trecho")


def accidents_by_road_severity(fact: DataFrame, dim_localizacao: DataFrame) -> DataFrame:
    per_pair = fact.groupBy("id_localizacao", _ni(F.col("gravidade_acidente")).alias("gravidade_acidente")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    g = lookup_join(per_pair, dim_localizacao.select("id_localizacao", "trecho"), ["id_localizacao"], how="inner", unique_left=True)
    return (
        g.groupBy(_road_label(), "gravidade_acidente").agg(F.sum("_n").cast("bigint").alias(N))
        .orderBy(F.desc(N), "trecho", "gravidade_acidente")
    )


def _global_mean(fact: DataFrame, column: str, name: str) -> DataFrame:
    g = fact.agg(F.sum(_z(column)).alias("_s"), F.count(F.lit(1)).alias("_n"))
    return g.select(rounded_mean("_s", "_n").alias(name))


def avg_victims_per_accident(fact: DataFrame) -> DataFrame:
    return _global_mean(fact, "total_vitimas", "media_vitimas_por_acidente")


def avg_vehicles_per_accident(fact: DataFrame) -> DataFrame:
    return _global_mean(fact, "total_veiculos_envolvidos", "media_veiculos_por_acidente")


def accidents_by_occurrence_type(fact: DataFrame, dim_ocorrencia: DataFrame) -> DataFrame:
    g = _via(fact, dim_ocorrencia, "id_ocorrencia", ["tipo_de_ocorrencia"])
    label = _ni(F.col("tipo_de_ocorrencia")).alias("tipo_de_ocorrencia")
    return g.groupBy(label).agg(F.sum("_n").cast("bigint").alias(N)).orderBy(F.desc(N), "tipo_de_ocorrencia")


def accidents_by_quarter(fact: DataFrame, dim_data: DataFrame) -> DataFrame:
    g = _via(fact, dim_data, "id_data", ["ano", "trimestre"]).groupBy("ano", "trimestre").agg(F.sum("_n").alias(N))
    return g.orderBy("ano", "trimestre").select(
        F.concat(F.col("ano").cast("string"), F.lit(" T"), F.col("trimestre").cast("string")).alias("periodo"),
        F.col(N).cast("bigint"),
    )


def accidents_by_road(fact: DataFrame, dim_localizacao: DataFrame) -> DataFrame:
    g = _via(fact, dim_localizacao, "id_localizacao", ["trecho"])
    return g.groupBy(_road_label()).agg(F.sum("_n").cast("bigint").alias(N)).orderBy(F.desc(N), "trecho")


def accidents_by_direction(fact: DataFrame, dim_localizacao: DataFrame) -> DataFrame:
    g = _via(fact, dim_localizacao, "id_localizacao", ["sentido"])
    label = _ni(F.col("sentido")).alias("sentido")
    return g.groupBy(label).agg(F.sum("_n").cast("bigint").alias(N)).orderBy(F.desc(N), "sentido")


def top_km_by_deaths(fact: DataFrame, dim_localizacao: DataFrame) -> DataFrame:
    return _top_km(fact, dim_localizacao, "total_mortos", _z("mortos"))


def top_km_by_victims(fact: DataFrame, dim_localizacao: DataFrame) -> DataFrame:
    return _top_km(fact, dim_localizacao, "total_vitimas", _z("total_vitimas"))


def fatality_rate_by_road(fact: DataFrame, dim_localizacao: DataFrame) -> DataFrame:
    """Per road: accidents, fatal accidents, deaths and the fatal share in percent.

    taxa_fatal = 100 * fatal / accidents, two decimals, halves away from
    zero.  Highest share first, then more accidents, then road as text.
    """
    g = _via(
        fact, dim_localizacao, "id_localizacao", ["trecho"],
        _f=F.count_if(F.col("gravidade_acidente") == schema.SEVERITY_FATAL),
        _m=F.sum(_z("mortos")),
    )
    per_road = g.groupBy(_road_label()).agg(
        F.sum("_n").cast("bigint").alias(N),
        F.sum("_f").cast("bigint").alias("acidentes_fatais"),
        F.coalesce(F.sum("_m"), F.lit(0)).cast("bigint").alias("total_mortos"),
    )
    return per_road.select(
        "trecho", N, "acidentes_fatais", "total_mortos",
        rounded_mean("acidentes_fatais * 100", N).alias("taxa_fatal"),
    ).orderBy(F.desc("taxa_fatal"), F.desc(N), "trecho")


def star_join(fact: DataFrame, dim_data: DataFrame, dim_localizacao: DataFrame, dim_ocorrencia: DataFrame) -> DataFrame:
    """Fact rows with the attributes of all three dimensions (inner joins)."""
    f = fact.select(
        "id_fato", "id_data", "id_localizacao", "id_ocorrencia", "horario", "mortos",
        "total_veiculos_envolvidos", "total_vitimas", "gravidade_acidente",
    )
    f = lookup_join(f, dim_data.select("id_data", "data_completa", "ano", "mes", "trimestre", "dia_semana"),
                    ["id_data"], how="inner")
    f = lookup_join(f, dim_localizacao.select("id_localizacao", "km", "trecho", "sentido"),
                    ["id_localizacao"], how="inner")
    f = lookup_join(f, dim_ocorrencia.select("id_ocorrencia", "n_da_ocorrencia", "tipo_de_ocorrencia",
                                             "tipo_de_acidente"), ["id_ocorrencia"], how="inner")
    return f.select(
        "id_fato", "data_completa", "ano", "mes", "trimestre", "dia_semana", "km", "trecho", "sentido",
        "n_da_ocorrencia", "tipo_de_ocorrencia", "tipo_de_acidente", "horario", "mortos",
        "total_veiculos_envolvidos", "total_vitimas", "gravidade_acidente",
    )

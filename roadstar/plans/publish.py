"""All twenty standard reports from one scan of the fact, published as one table.

The fact is aggregated once by each of the keys that reports need, all in the
same pass (grouping sets).  What is left has one row per key; the reports add it up
by the attributes of the dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar import schema
from roadstar.operators.joins import lookup_join
from roadstar.operators.keys import materialise
from roadstar.plans.reports import TOP, rounded_mean, weekday_position
from roadstar.sources.versions import current_folder, new_folder, switch_to

_SUMS = [*schema.VEHICLES, "gravemente_feridos", "mortos", "total_veiculos_envolvidos", "total_vitimas"]


def _or_unknown(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(schema.NOT_REPORTED)).alias(name)


def aggregate_once(fact: DataFrame) -> DataFrame:
    """Counts and sums of the fact by day, by place and severity, by occurrence, by hour, and by severity.

    ``corte`` tells the five apart.
    """
    keys = fact.select("id_data", "id_localizacao", "id_ocorrencia", F.substring("horario", 1, 2).cast("int").alias("hora"), _or_unknown("gravidade_acidente"), "horario", *_SUMS)
    day, place, occurrence, hour, severity = (F.col(c) for c in ("id_data", "id_localizacao", "id_ocorrencia", "hora", "gravidade_acidente"))
    cuts = keys.groupingSets([[day], [place, severity], [occurrence], [hour], [severity]], day, place, occurrence, hour, severity)
    return cuts.agg(F.grouping_id().alias("corte"), F.count("*").alias("n"), F.count("horario").alias("n_horario"), *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in _SUMS])


def _cut(name: str) -> int:
    """The number that grouping sets give a set: a bit for every key that it leaves out."""
    kept = {"day": [0], "place": [1, 4], "occurrence": [2], "hour": [3], "severity": [4]}[name]
    return sum(1 << (4 - i) for i in range(5) if i not in kept)


def all_reports(fact: DataFrame, dim_data: DataFrame, dim_localizacao: DataFrame, dim_ocorrencia: DataFrame) -> DataFrame:
    """(relatorio, posicao, rotulo, valor): every row of every report, in the report's own order."""
    once = materialise(aggregate_once(fact), "report-sums")
    cut = lambda name: once.where(F.col("corte") == _cut(name))
    days = lookup_join(cut("day"), dim_data.select("id_data", "ano", "mes", "trimestre", "dia_semana"), ["id_data"], "inner", unique_left=True)
    places = lookup_join(cut("place"), dim_localizacao.select("id_localizacao", "km", "trecho", "sentido"), ["id_localizacao"], "inner")
    occurrences = lookup_join(cut("occurrence"), dim_ocorrencia.select("id_ocorrencia", "tipo_de_ocorrencia", "tipo_de_acidente"), ["id_ocorrencia"], "inner", unique_left=True)
    marked = places.where("km is not null")
    severities = cut("severity")
    total = severities.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), *[F.sum(c).alias(c) for c in _SUMS])
    vehicles = total.select(F.inline(F.array(*[F.struct(F.lit(c).alias("tipo"), F.col(c).alias("total")) for c in schema.VEHICLES])))
    hours = cut("hour").where("n_horario > 0")
    value = F.desc_nulls_last("valor")
    reports: list[DataFrame] = []

    def add(name: str, rows: DataFrame, by: list[str | Column], order: list[Column | str], label: Column | None = None, measure: Column | str = "n", top: int | None = None) -> None:
        """One report: ``rows`` added up by ``by``, in ``order``."""
        measure = F.coalesce(F.sum(measure), F.lit(0)) if isinstance(measure, str) else measure
        found = rows.groupBy(*by).agg(measure.alias("valor"))
        found = found.withColumn("posicao", F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(*order)))
        label = F.col(by[0] if isinstance(by[0], str) else found.columns[0]) if label is None else label
        found = found.select(F.lit(name).alias("relatorio"), "posicao", label.cast("string").alias("rotulo"), F.col("valor").cast("double").alias("valor"))
        reports.append(found if top is None else found.where(F.col("posicao") <= top))

    period = F.format_string("%02d/%04d", "mes", "ano")
    quarter = F.concat(F.col("ano").cast("string"), F.lit(" T"), F.col("trimestre").cast("string"))
    add("accidents_by_month", days, ["ano", "mes"], ["ano", "mes"], period)
    add("accidents_by_quarter", days, ["ano", "trimestre"], ["ano", "trimestre"], quarter)
    add("accidents_by_weekday", days, ["dia_semana"], [weekday_position(), "dia_semana"])
    add("victims_by_year", days, ["ano"], ["ano"], measure="total_vitimas")
    add("deaths_by_year", days, ["ano"], ["ano"], measure="mortos")
    add("serious_injuries_by_year", days, ["ano"], ["ano"], measure="gravemente_feridos")
    add("accidents_by_hour", hours, ["hora"], ["hora"], F.concat(F.col("hora").cast("string"), F.lit("h")))
    add("accidents_by_road", places, [_or_unknown("trecho")], [value, "trecho"])
    add("accidents_by_direction", places, [_or_unknown("sentido")], [value, "sentido"])
    add("accidents_by_road_severity", places, [_or_unknown("trecho"), "gravidade_acidente"], [value, "trecho", "gravidade_acidente"], F.concat_ws(" | ", "trecho", "gravidade_acidente"))
    add("top_km_by_accidents", marked, ["km"], [value, "km"], top=TOP)
    add("top_km_by_deaths", marked, ["km"], [value, "km"], measure="mortos", top=TOP)
    add("top_km_by_victims", marked, ["km"], [value, "km"], measure="total_vitimas", top=TOP)
    add("top_accident_types", occurrences, [_or_unknown("tipo_de_acidente")], [value, "tipo_de_acidente"], top=TOP)
    add("accidents_by_occurrence_type", occurrences, [_or_unknown("tipo_de_ocorrencia")], [value, "tipo_de_ocorrencia"])
    add("accidents_by_severity", severities, ["gravidade_acidente"], [value, "gravidade_acidente"])
    mean = lambda rows, column: rows.select("*", rounded_mean(column, "n").alias("media"))
    add("avg_vehicles_by_severity", mean(severities, "total_veiculos_envolvidos"), ["gravidade_acidente"], [value, "gravidade_acidente"], measure=F.first("media"))
    add("vehicles_by_type", vehicles, ["tipo"], [value, "tipo"], measure=F.first("total"))
    none = F.lit(None)
    add("avg_victims_per_accident", mean(total, "total_vitimas"), [], [value], none, F.first("media"))
    add("avg_vehicles_per_accident", mean(total, "total_veiculos_envolvidos"), [], [value], none, F.first("media"))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def publish_reports(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish all reports under ``root``, replacing those published before as a whole; returns the published rows."""
    folder = new_folder(root)
    # A report's rows are few, so one file holds them all.
    all_reports(*(tables[t] for t in (schema.FACT, *schema.DIMENSIONS))).coalesce(1).write.parquet(folder)
    switch_to(spark, root, folder)
    return read_reports(spark, root)


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """The reports published last."""
    return spark.read.parquet(current_folder(spark, root))

"""Reports on what the feed does to the warehouse: re-deliveries, shared numbers, a coming refresh, dense stretches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstar import schema
from roadstar.functions import clean_date
from roadstar.operators.cleaning import fact_measures
from roadstar.operators.dimensions import input_position

HALF_STRETCH = 50
"""Half a kilometre in hundredths, the unit of stored markers."""


def _period(month: Column, year: Column) -> Column:
    return F.format_string("%02d/%04d", month, year).alias("periodo")


def redelivered_accidents(raw: DataFrame) -> DataFrame:
    """(periodo, registros, repetidos, fatos_a_mais) per landing month (UTC).

    ``repetidos`` counts records whose 23 cells equal those of a record under
    another file or line; ``fatos_a_mais`` those with a valid date that would
    go if each accident were kept at its first delivery only.  Records are
    counted per accident and month before accidents are put together, so an
    accident delivered any number of times is one row a month by then.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("recebido_em") / 86400).cast("int"))
    cells = F.struct(*[F.col(c).cast("string").alias(c) for c in schema.RAW_COLUMNS])
    place = F.struct("arquivo", "linha")
    monthly = (
        raw.select(F.sha2(F.to_json(cells), 256).alias("accident"), clean_date(F.col("data").cast("string")).isNotNull().alias("dated"),
                   F.trunc(day, "month").alias("month"), place.alias("place"))
        .groupBy("accident", "dated", "month")
        .agg(F.count("*").alias("n"), F.min("place").alias("low"), F.max("place").alias("high"))
    )
    # An accident has at most one row a month here.
    same = Window.partitionBy("accident")
    repeated = ~F.min("low").over(same).eqNullSafe(F.max("high").over(same))
    first = F.col("month") == F.min("month").over(same)
    counted = monthly.select("month", "n", repeated.alias("repeated"), F.when(F.col("dated"), F.col("n") - first.cast("int")).alias("surplus"))
    return (
        counted.where("month is not null").groupBy("month")
        .agg(F.sum("n").alias("registros"), F.sum(F.when(F.col("repeated"), F.col("n")).otherwise(0)).alias("repetidos"),
             F.coalesce(F.sum("surplus"), F.lit(0)).alias("fatos_a_mais"))
        .orderBy("month")
        .select(_period(F.month("month"), F.year("month")), "registros", "repetidos", "fatos_a_mais")
    )


def misreported_accident_types(clean: DataFrame) -> DataFrame:
    """Per accident type: records of that type, records reported as it, and records reported as another.

    The occurrence dimension keeps one type per number, that of its first
    record; all records without a number share number 0.
    """
    types = clean.groupBy("n_da_ocorrencia", "tipo_de_acidente").agg(F.count("*").alias("n"), F.min(input_position()).alias("position"))
    # One row per number and type, so even number 0 has no more rows than there are labels.
    reported = F.min_by("tipo_de_acidente", "position").over(Window.partitionBy("n_da_ocorrencia"))
    pairs = types.withColumn("reported", reported)
    own = F.col("tipo_de_acidente")
    zero = F.lit(0).cast("bigint")
    swapped = F.when(own.eqNullSafe(F.col("reported")), zero).otherwise(F.col("n"))
    sides = F.array(
        F.struct(own.alias("tipo_de_acidente"), F.col("n").alias("a"), zero.alias("b"), swapped.alias("c")),
        F.struct(F.col("reported").alias("tipo_de_acidente"), zero.alias("a"), F.col("n").alias("b"), zero.alias("c")),
    )
    return (
        pairs.select(F.inline(sides)).groupBy("tipo_de_acidente")
        .agg(F.sum("a").alias("acidentes_registrados"), F.sum("b").alias("acidentes_relatados"), F.sum("c").alias("acidentes_trocados"))
        .orderBy(F.desc("acidentes_trocados"), "tipo_de_acidente")
    )


def refresh_preview(clean: DataFrame, fact: DataFrame, dim_data: DataFrame) -> DataFrame:
    """Accidents, people and deaths per month, as stored and as a refresh from the feed would make them."""
    sums = [F.count("*").alias("acidentes"), F.sum("total_vitimas").alias("vitimas"), F.sum("mortos").alias("mortos")]
    stored = fact.groupBy("id_data").agg(*sums).join(dim_data.select("id_data", "ano", "mes"), "id_data")
    built = clean.select("ano", "mes", *fact_measures(clean)).groupBy("ano", "mes").agg(*sums)
    sides = stored.drop("id_data").withColumn("side", F.lit("antes")).unionByName(built.withColumn("side", F.lit("depois")))
    total = lambda c, side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col(c))), F.lit(0)).alias(f"{c}_{side}")
    columns = [(c, side) for c in ("acidentes", "vitimas", "mortos") for side in ("antes", "depois")]
    months = sides.groupBy("ano", "mes").agg(*[total(*c) for c in columns]).orderBy("ano", "mes")
    return months.select(_period(F.col("mes"), F.col("ano")), *["_".join(c) for c in columns])


def dangerous_stretches(fact: DataFrame, dim_localizacao: DataFrame) -> DataFrame:
    """Accidents and deaths on the kilometre of road around each marker, densest first.

    Facts are summed per location, then per marker, so the window over a road
    holds one row per marker, however many accidents the road has.
    """
    per_location = fact.groupBy("id_localizacao").agg(F.count("*").alias("n"), F.sum("mortos").alias("deaths"))
    places = dim_localizacao.where("trecho is not null and km is not null").select("id_localizacao", "trecho", "km")
    markers = per_location.join(places, "id_localizacao").groupBy("trecho", "km").agg(F.sum("n").alias("n"), F.sum("deaths").alias("deaths"))
    around = Window.partitionBy("trecho").orderBy((F.col("km") * 100).cast("bigint")).rangeBetween(-HALF_STRETCH, HALF_STRETCH)
    return markers.select(
        "trecho", "km", F.sum("n").over(around).alias("total_acidentes"),
        F.coalesce(F.sum("deaths").over(around), F.lit(0)).alias("total_mortos"),
    ).orderBy(F.desc("total_acidentes"), "trecho", "km")

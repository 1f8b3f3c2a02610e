"""Analyses of the stored star: a cube for dashboards, road trends, follow-up accidents, misspelled labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar import schema
from roadstar.functions import clean_time
from roadstar.operators.joins import lookup_join
from roadstar.operators.keys import materialise
from roadstar.plans.reports import rounded_mean
from roadstar.sources.versions import current_folder, new_folder, switch_to

CUBE_KEYS = ["ano", "trecho", "sentido", "tipo_de_acidente", "gravidade_acidente"]
FOLLOW_SECONDS, FOLLOW_HUNDREDTHS = 7200, 200
"""An accident follows another within two hours and two kilometres."""
MAX_CHANGES = 2
"""Labels that differ by at most so many characters look alike."""


def accident_cube(fact: DataFrame, dim_data: DataFrame, dim_localizacao: DataFrame, dim_ocorrencia: DataFrame) -> DataFrame:
    """Accidents, people and deaths for every combination of the five attributes; NULL means all values.

    Facts are added up to one row per full combination before the 32
    selections are formed, so only those rows are repeated.
    """
    sums = lambda n: [F.sum(n).alias("total_acidentes"), *[F.sum(F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in ("total_vitimas", "total_mortos")]]
    facts = fact.select("id_data", "id_localizacao", "id_ocorrencia", "gravidade_acidente", "total_vitimas", F.col("mortos").alias("total_mortos"))
    facts = lookup_join(facts, dim_data.select("id_data", "ano"), ["id_data"], how="inner")
    facts = lookup_join(facts, dim_localizacao.select("id_localizacao", "trecho", "sentido"), ["id_localizacao"], how="inner")
    per_occurrence = facts.groupBy("id_ocorrencia", *[k for k in CUBE_KEYS if k != "tipo_de_acidente"]).agg(*sums(F.lit(1)))
    typed = lookup_join(per_occurrence, dim_ocorrencia.select("id_ocorrencia", "tipo_de_acidente"), ["id_ocorrencia"], how="inner", key_source=fact.select("id_ocorrencia"))
    labels = [F.coalesce(F.col(k).cast("string"), F.lit(schema.NOT_REPORTED)).alias(k) for k in CUBE_KEYS[1:]]
    finest = typed.groupBy("ano", *labels).agg(*sums("total_acidentes"))
    cube = finest.cube(*CUBE_KEYS).agg(*sums("total_acidentes"))
    # Without facts, the selection of no attribute would still give a row.
    return cube.where("total_acidentes > 0")


def publish_cube(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish the cube under ``root``, replacing the earlier one as a whole; returns the published rows."""
    folder = new_folder(root)
    accident_cube(*(tables[t] for t in (schema.FACT, *schema.DIMENSIONS))).write.parquet(folder)
    switch_to(spark, root, folder)
    return spark.read.parquet(current_folder(spark, root))


def road_accident_trends(fact: DataFrame, dim_data: DataFrame, dim_localizacao: DataFrame) -> DataFrame:
    """Per road and month, accidents of the last twelve months against the twelve before.

    Starts with the 24th month of the period that any road covers; months
    without accidents count as 0.
    """
    cells = fact.groupBy("id_data", "id_localizacao").agg(F.count("*").alias("n"))
    cells = lookup_join(cells, dim_data.select("id_data", (F.col("ano") * 12 + F.col("mes") - 1).alias("month")), ["id_data"], how="inner")
    cells = lookup_join(cells, dim_localizacao.where("trecho is not null").select("id_localizacao", "trecho"), ["id_localizacao"], how="inner")
    monthly = materialise(cells.groupBy("trecho", "month").agg(F.sum("n").alias("n")), "road-months")
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    start = None if first is None or first + 23 > last else first + 23
    shown = F.sequence(F.lit(start), F.lit(last)) if start is not None else F.array().cast("array<int>")
    empty = monthly.select("trecho").distinct().select("trecho", F.explode(shown).alias("month"), F.lit(0).cast("long").alias("n"))
    every = monthly.unionByName(empty).groupBy("trecho", "month").agg(F.sum("n").alias("n"))
    # A road has one row a month here.
    road = Window.partitionBy("trecho").orderBy("month")
    total = lambda a, b: F.coalesce(F.sum("n").over(road.rangeBetween(a, b)), F.lit(0))
    counted = every.select("trecho", "month", total(-11, 0).alias("acidentes_12_meses"), total(-23, -12).alias("acidentes_12_anteriores"))
    change = rounded_mean("(acidentes_12_meses - acidentes_12_anteriores) * 100", "acidentes_12_anteriores").alias("variacao")
    period = F.format_string("%02d/%04d", F.col("month") % 12 + 1, F.floor(F.col("month") / 12)).alias("periodo")
    return counted.where(F.col("month") >= F.lit(start)).orderBy("trecho", "month").select("trecho", period, "acidentes_12_meses", "acidentes_12_anteriores", change)


def secondary_accidents(fact: DataFrame, dim_data: DataFrame, dim_localizacao: DataFrame) -> DataFrame:
    """Accidents within two hours after and two kilometres from an earlier one on the same road.

    Accidents of one place and second are compared as one row.  Every row
    meets only those of its own and the neighbouring cells of two hours by
    two kilometres, so roads with many accidents are not compared as a whole.
    """
    timed = fact.select("id_fato", "id_data", "id_localizacao", clean_time(F.col("horario")).alias("time")).where("time is not null")
    timed = lookup_join(timed, dim_data.select("id_data", F.unix_date("data_completa").cast("long").alias("day")), ["id_data"], how="inner")
    places = dim_localizacao.where("trecho is not null and km is not null").select("id_localizacao", "trecho", "km")
    timed = lookup_join(timed, places, ["id_localizacao"], how="inner")
    part = lambda start: F.substring("time", start, 2).cast("long")
    facts = timed.select("id_fato", "trecho", "km", (F.col("day") * 86400 + part(1) * 3600 + part(4) * 60 + part(7)).alias("moment"))
    facts = materialise(facts, "timed-accidents")
    spots = facts.groupBy("trecho", "km", "moment").agg(F.count("*").alias("n"), F.min("id_fato").alias("id"))
    spots = spots.withColumn("place", (F.col("km") * 100).cast("long"))
    cell = lambda c, size: F.floor(F.col(c) / size)
    earlier = spots.select(
        "trecho", cell("moment", FOLLOW_SECONDS).alias("t"), cell("place", FOLLOW_HUNDREDTHS).alias("p"),
        F.col("moment").alias("moment_before"), F.col("place").alias("place_before"), "n", "id",
    )
    t, p = cell("moment", FOLLOW_SECONDS), cell("place", FOLLOW_HUNDREDTHS)
    later = spots.select("trecho", "km", "moment", "place", F.explode(F.sequence(t - 1, t)).alias("t")).select("*", F.explode(F.sequence(p - 1, p + 1)).alias("p"))
    seconds, apart = F.col("moment") - F.col("moment_before"), F.abs(F.col("place") - F.col("place_before"))
    pairs = later.join(earlier, ["trecho", "t", "p"]).where(seconds.between(1, FOLLOW_SECONDS) & (apart <= FOLLOW_HUNDREDTHS))
    nearest = F.min(F.struct(seconds.alias("seconds"), apart.alias("apart"), "id")).alias("nearest")
    followed = materialise(pairs.groupBy("trecho", "km", "moment").agg(F.sum("n").alias("acidentes_anteriores"), nearest), "followed-accidents")
    return lookup_join(facts, followed, ["trecho", "km", "moment"], how="inner").select(
        "id_fato", "trecho", "km", "acidentes_anteriores", F.col("nearest.id").alias("id_fato_anterior"), F.col("nearest.seconds").cast("int").alias("segundos"),
    )


def _thirds(length: str, label: str, shift: str) -> str:
    """SQL for the parts (length, i, text) that a label of ``length`` would have, read from ``label`` at ``shift``."""
    return f"""transform(sequence(0, {MAX_CHANGES}), i -> struct({length} as l, i as i, {shift} as s,
        substring({label}, {length} * i div {MAX_CHANGES + 1} + {shift} + 1, {length} * (i + 1) div {MAX_CHANGES + 1} - {length} * i div {MAX_CHANGES + 1}) as part))"""


def misspelled_accident_types(clean: DataFrame) -> DataFrame:
    """Accident types that differ by at most two characters from a more common one.

    Two changes leave one third of a label untouched, moved by at most two
    places.  Labels are therefore joined on equal thirds, and only those pairs are
    compared in full.
    """
    labels = clean.groupBy("tipo_de_acidente").agg(F.count("*").alias("acidentes")).withColumn("size", F.char_length("tipo_de_acidente"))
    labels = materialise(labels, "accident-types")
    common = labels.select(F.col("tipo_de_acidente").alias("grafia_provavel"), F.col("acidentes").alias("n"), F.expr(f"inline({_thirds('size', 'tipo_de_acidente', '0')})")).drop("s")
    lengths = f"sequence(greatest(size - {MAX_CHANGES}, 1), size + {MAX_CHANGES})"
    read = f"flatten(transform({lengths}, l -> flatten(transform(sequence(-{MAX_CHANGES}, {MAX_CHANGES}), s -> {_thirds('l', 'tipo_de_acidente', 's')}))))"
    # A third that would begin before the label or end after it can't be one that was left untouched.
    inside = f"l * i div {MAX_CHANGES + 1} + s >= 0 and l * (i + 1) div {MAX_CHANGES + 1} + s <= size"
    rare = labels.select("*", F.expr(f"inline({read})")).where(inside).select("tipo_de_acidente", "acidentes", "l", "i", "part").distinct()
    more_common = (F.col("n") > F.col("acidentes")) | ((F.col("n") == F.col("acidentes")) & (F.col("grafia_provavel") < F.col("tipo_de_acidente")))
    changes = F.levenshtein("tipo_de_acidente", "grafia_provavel", MAX_CHANGES)
    pairs = rare.join(common, ["l", "i", "part"]).where(more_common).withColumn("diferencas", changes).where("diferencas >= 0")
    best = F.min(F.struct((-F.col("n")).alias("order"), "grafia_provavel", "n", "diferencas")).alias("best")
    return pairs.groupBy("tipo_de_acidente", "acidentes").agg(best).orderBy(F.desc("acidentes"), "tipo_de_acidente").select(
        "tipo_de_acidente", "acidentes", "best.grafia_provavel", F.col("best.n").alias("acidentes_grafia_provavel"), "best.diferencas",
    )

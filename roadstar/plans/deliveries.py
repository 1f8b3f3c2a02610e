"""Accidents that the feed delivers more than once, each kept at its first delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar import schema
from roadstar.operators.joins import lookup_join
from roadstar.operators.keys import materialise, ranges_for

PLACE = ["arquivo", "linha"]


def deduplicate_feed(raw: DataFrame, removed: str) -> DataFrame:
    """One row per accident: its first delivery as it came, and ``entregas``, how often it was delivered.

    Records are the same accident if all 23 cells are equal as delivered.  The
    first delivery has the earliest ``recebido_em``, then the lowest file and
    line; exact copies of a record are one delivery.  The other deliveries go
    to the new Parquet table ``removed``, each with the file and line kept in
    its place (``arquivo_mantido``, ``linha_mantida``).

    First deliveries are found on rows of place and digest alone.  Only accidents
    delivered more than once are looked up again, and the join splits those that
    are delivered very often over several tasks.  Full records aren't sorted: a
    task holds just the places of repeated accidents or records, and the records
    stream past them.
    """
    cells = F.struct(*[F.col(c).cast("string").alias(c) for c in schema.RAW_COLUMNS])
    # Should records of one place differ, both groupings by place choose the same one.
    choice = F.struct("recebido_em", F.unhex(F.md5(F.to_json(cells))).alias("_accident"))
    placed = raw.select("*", F.struct(*PLACE).alias("_place"))
    # The digest is made first, so that grouping sorts no cells.
    digests = placed.select("_place", choice.alias("_choice"))
    chosen = digests.groupBy("_place").agg(F.min("_choice").alias("_choice"), F.count("*").alias("_records"))
    places = materialise(chosen.select("_place", "_choice.*", "_records"), "places")
    first = F.min(F.struct("recebido_em", "_place")).alias("_first")
    accidents = places.groupBy("_accident").agg(first, F.count("*").alias("entregas")).where("entregas > 1")
    repeated = materialise(accidents.select("_accident", F.col("_first._place").alias("_first"), "entregas"), "accidents")
    known = lookup_join(places.select("_place", "_accident", "_records"), repeated, ["_accident"], how="left")
    known = known.where("entregas > 1 or _records > 1").select(
        "_place", F.when(~F.col("_place").eqNullSafe(F.col("_first")), F.col("_first")).alias("_kept"), "entregas", "_records"
    )
    # The places of a task can't spill, so a large feed gets more tasks.
    partitions = ranges_for(raw)
    spread = placed.repartition(partitions, "_place") if partitions else placed
    marked = spread.join(known.hint("shuffle_hash"), "_place", "left").fillna(1, ["entregas", "_records"])
    marked = materialise(marked.withColumn("_row", F.monotonically_increasing_id()), "deliveries")
    # Of records that share their place one stays, chosen by its number in the stored table.
    shared = marked.where("_records > 1")
    numbers = shared.select("_place", F.struct(choice, "_row").alias("_choice")).groupBy("_place").agg(F.min("_choice").getField("_row").alias("_row"))
    deliveries = marked.where("_records = 1").unionByName(shared.join(numbers.select("_row").hint("shuffle_hash"), "_row", "left_semi").select(*marked.columns))
    others = deliveries.where("_kept is not null").withColumns({"arquivo_mantido": F.col("_kept.arquivo"), "linha_mantida": F.col("_kept.linha")})
    others.select(*raw.columns, "arquivo_mantido", "linha_mantida").write.parquet(removed)
    return deliveries.where("_kept is null").select(*raw.columns, "entregas")

"""Appending a feed batch to a stored warehouse.

Stored members keep their keys and labels; values not yet in a dimension
become new members with keys above the stored maximum.  The batch's rows
go to the batch's own ``lote`` partition of every table, and every read of
the stored warehouse leaves that partition out, so rerunning a batch
(after a stop, for example) recomputes and rewrites exactly the same rows.
A batch can be rerun this way until the next batch is appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar import schema
from roadstar.functions import weekday_name
from roadstar.operators import dimensions, fact, quality
from roadstar.operators.joins import lookup_join
from roadstar.operators.keys import materialise, number_materialised, ordered_keys
from roadstar.plans.refresh import narrow
from roadstar.session import remove_folder, work_folder
from roadstar.sources.warehouse import Warehouse


def _max_key(df: DataFrame, key: str) -> int:
    return df.agg(F.max(key)).first()[0] or 0


def _new_members(candidates: DataFrame, stored: DataFrame, keys: list[str], null_safe: bool) -> DataFrame:
    """Candidates (one row per key) whose key is not yet a stored member."""
    found = stored.select(*keys).withColumn("_stored", F.lit(True))
    probe = lookup_join(candidates, found, keys, how="left", null_safe=null_safe, unique_left=True)
    return probe.where(F.col("_stored").isNull()).drop("_stored")


def _numbered(df: DataFrame, order, key: str, start: int, scope: str) -> DataFrame:
    return ordered_keys(df, order, "_k", scope=scope, unique=True).withColumn(key, F.col("_k") + F.lit(start)).drop("_k")


def extend_star(stored: dict[str, DataFrame], clean: DataFrame, scope: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame], DataFrame]:
    """New dimension members, the dimensions with them, and the facts of ``clean``, a stored clean table with stamps.

    Stored members keep their keys and labels.  New keys lie above all stored ones.
    """
    d = F.col("data_completa")
    dates = _new_members(clean.select(F.col("data").alias("data_completa")).distinct(), stored[schema.DIM_DATE],
                         ["data_completa"], False)
    dates = dates.select("data_completa", F.dayofmonth(d).alias("dia"), F.month(d).alias("mes"),
                         F.year(d).alias("ano"), F.quarter(d).alias("trimestre"), weekday_name(d).alias("dia_semana"))
    new_dates = _numbered(dates, [d.asc()], "id_data", _max_key(stored[schema.DIM_DATE], "id_data"), scope)

    locs = _new_members(clean.select("km", "trecho", "sentido").distinct(), stored[schema.DIM_LOCATION],
                        fact.LOCATION_KEYS, True)
    new_locs = _numbered(locs, dimensions.location_order(), "id_localizacao",
                         _max_key(stored[schema.DIM_LOCATION], "id_localizacao"), scope)

    occs = _new_members(dimensions.first_labels(clean), stored[schema.DIM_OCCURRENCE], ["n_da_ocorrencia"], False)
    new_occs = _numbered(occs, [F.col("n_da_ocorrencia").asc()], "id_ocorrencia",
                         _max_key(stored[schema.DIM_OCCURRENCE], "id_ocorrencia"), scope)

    new_dims = {
        schema.DIM_DATE: narrow(schema.DIM_DATE, new_dates),
        schema.DIM_LOCATION: narrow(schema.DIM_LOCATION, new_locs),
        schema.DIM_OCCURRENCE: narrow(schema.DIM_OCCURRENCE, new_occs),
    }
    updated = {n: stored[n].unionByName(new_dims[n]) for n in schema.DIMENSIONS}
    start = _max_key(stored[schema.FACT], "id_fato")
    numbered = number_materialised(clean, "_k").withColumn("id_fato", F.col("_k") + F.lit(start)).drop("_k")
    new_facts = narrow(
        schema.FACT,
        fact.build_fact(numbered, updated[schema.DIM_DATE], updated[schema.DIM_LOCATION],
                        updated[schema.DIM_OCCURRENCE]),
    )
    return new_dims, updated, materialise(new_facts, "fact", scope)


def with_attributes(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Facts with the attributes that the dimensions give their keys, instead of the keys."""
    out = facts
    for name, key in ((schema.DIM_DATE, "id_data"), (schema.DIM_LOCATION, "id_localizacao"), (schema.DIM_OCCURRENCE, "id_ocorrencia")):
        attributes = ["data_completa"] if name == schema.DIM_DATE else [c for c in dims[name].columns if c != key]
        # Frequent keys are looked for in the facts themselves, not in the growing chain of joins.
        out = lookup_join(out, dims[name].select(key, *attributes), [key], "inner", key_source=facts.select(key))
    return out.select("data_completa", "km", "trecho", "sentido", "n_da_ocorrencia", "tipo_de_ocorrencia", "tipo_de_acidente", *schema.FACT_MEASURES)


def append_batch(feed: DataFrame, root: str, load: str) -> DataFrame:
    """Append ``feed`` to the warehouse at ``root`` as load ``load``.

    Returns the appended facts with their attributes read back through
    the updated dimensions.
    """
    spark = feed.sparkSession
    wh = Warehouse(spark, root).pinned()
    stored = {name: wh.table(name, exclude_load=load) for name in schema.TABLES}
    scope = work_folder(spark, "append")
    clean = fact.stored_clean(feed, scope)
    quality.require_fitting(clean)

    new_dims, updated, new_facts = extend_star(stored, clean, scope)

    # Before commit: the new facts must reference members of the updated
    # dimensions, and keys must stay unique.  New members were checked
    # against the stored ones when they were found, and all new keys lie
    # above the stored maxima, so uniqueness is checked within the batch
    # only -- the cost follows the batch, not the stored warehouse.
    checks = quality.check_foreign_keys({**updated, schema.FACT: new_facts}).select(
        F.col("orfaos").alias("n")
    ).unionByName(quality.check_unique_keys({**new_dims, schema.FACT: new_facts}).select(F.col("duplicados").alias("n")))
    if checks.where(F.col("n") > 0).count():
        raise quality.ValidationError("batch would break warehouse keys; nothing was appended")

    for name in schema.DIMENSIONS:
        wh.write_load(name, new_dims[name], load)
    wh.write_load(schema.FACT, new_facts, load)

    final = {n: wh.table(n) for n in schema.DIMENSIONS}
    appended = wh.load_table(schema.FACT, load)
    remove_folder(spark, scope)
    return with_attributes(appended, final).drop(*schema.METRICS)

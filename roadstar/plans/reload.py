"""Loading one year's accidents again into a stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar import schema
from roadstar.functions import clean_date
from roadstar.operators import fact, quality
from roadstar.plans.append import extend_star, with_attributes
from roadstar.session import remove_folder, work_folder
from roadstar.sources.warehouse import Warehouse


def reload_year(feed: DataFrame, root: str, year: int) -> DataFrame:
    """Replace the facts of ``year`` in the warehouse at ``root`` by those of ``feed``; returns the whole fact with its attributes.

    Feed rows of other years play no part, and facts of other years keep their
    keys.  Stored dimension members keep theirs too, even without facts.

    The new star is checked and written as a version of its own.  Readers see
    the old star until it is complete, also if the job stops; running it again
    finishes the reload, and once more changes nothing but new keys.
    """
    spark = feed.sparkSession
    stored = Warehouse(spark, root).tables()
    scope = work_folder(spark, "reload")
    clean = fact.stored_clean(feed.where(F.year(clean_date(F.col("data").cast("string"))) == year), scope)
    quality.require_fitting(clean)
    _, updated, new_facts = extend_star(stored, clean, scope)
    # A year has 366 days at most.
    days = stored[schema.DIM_DATE].where(F.year("data_completa") == year).select("id_data")
    others = stored[schema.FACT].join(F.broadcast(days), "id_data", "left_anti").select(*stored[schema.FACT].columns)

    new = Warehouse(spark, root).replacement()
    for name in schema.DIMENSIONS:
        new.replace(name, updated[name])
    new.replace(schema.FACT, others.unionByName(new_facts))
    star = new.tables()
    checks = quality.check_foreign_keys(star).select(F.col("orfaos").alias("n")).unionByName(quality.check_unique_keys(star).select(F.col("duplicados").alias("n")))
    if not checks.where("n > 0").isEmpty():
        raise quality.ValidationError("the reloaded year would break warehouse keys; the old warehouse stays in force")
    new.switch()
    remove_folder(spark, scope)
    return with_attributes(star[schema.FACT], star)

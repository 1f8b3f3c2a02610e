"""Dimensions of the star, built from a clean accident table.

Each dimension is a pre-aggregation of the clean table (``distinct`` or a
grouped ``min_by``), so the shuffle carries at most one row per key and
map task; frequent keys never concentrate raw rows in one task.  Keys are
then numbered 1..N in the dimension's order with
:func:`roadstar.operators.keys.ordered_keys`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.functions import weekday_name
from roadstar.operators.keys import ordered_keys

def location_order() -> list:
    """Key order of locations: sentido, trecho, km, each ascending, NULLs last."""
    return [F.col("sentido").asc_nulls_last(), F.col("trecho").asc_nulls_last(), F.col("km").asc_nulls_last()]


def dim_date(clean: DataFrame, scope: str | None = None) -> DataFrame:
    """Distinct observed dates with calendar parts, keyed 1..N in date order."""
    d = F.col("data_completa")
    dates = clean.select(F.col("data").alias("data_completa")).distinct()
    parts = dates.select(
        "data_completa",
        F.dayofmonth(d).alias("dia"),
        F.month(d).alias("mes"),
        F.year(d).alias("ano"),
        F.quarter(d).alias("trimestre"),
        weekday_name(d).alias("dia_semana"),
    )
    return ordered_keys(parts, [d.asc()], "id_data", scope=scope, unique=True)


def dim_location(clean: DataFrame, scope: str | None = None) -> DataFrame:
    """Distinct (km, trecho, sentido), NULL equal to NULL, keyed by sentido, trecho, km."""
    triples = clean.select("km", "trecho", "sentido").distinct()
    return ordered_keys(triples, location_order(), "id_localizacao", scope=scope, unique=True).select(
        "id_localizacao", "km", "trecho", "sentido"
    )


def input_position() -> Column:
    """A record's place in input order, as one value to compare; NULL files and lines come last."""
    return F.struct(F.col("arquivo").isNull(), F.col("arquivo"), F.col("linha").isNull(), F.col("linha"))


def first_labels(clean: DataFrame) -> DataFrame:
    """One row per occurrence number with the labels of its first row in input order.

    Input order is ``arquivo`` then ``linha``; both labels come from that
    one row.  ``min_by`` aggregates partially on the map side, so the
    shared number 0 costs one row per map task in the shuffle.
    """
    first = F.min_by(F.struct("tipo_de_ocorrencia", "tipo_de_acidente"), input_position())
    return clean.groupBy("n_da_ocorrencia").agg(first.alias("_r")).select(
        "n_da_ocorrencia", "_r.tipo_de_ocorrencia", "_r.tipo_de_acidente"
    )


def dim_occurrence(clean: DataFrame, scope: str | None = None) -> DataFrame:
    """One row per occurrence number, labels from its first row, keyed by number."""
    return ordered_keys(first_labels(clean), [F.col("n_da_ocorrencia").asc()], "id_ocorrencia", scope=scope, unique=True)

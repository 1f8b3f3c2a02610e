"""Warehouse maintenance: emptying tables and loading a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import schema
from roadstar.sources.warehouse import Warehouse

# Fact first, so no dimension is ever emptied while facts still point at it.
TRUNCATE_ORDER = [schema.FACT] + schema.DIMENSIONS


def create_warehouse(spark: SparkSession, root: str) -> None:
    """Create (or recreate) the four tables at ``root``, empty and typed."""
    wh = Warehouse(spark, root)
    for name in schema.DIMENSIONS + [schema.FACT]:
        wh.truncate(name)


def truncate_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Empty all four tables, fact first, keeping their schemas.

    Returns (tabela, linhas): each table's row count read back afterwards.
    The next full refresh or batch numbers its keys from 1 again.
    """
    wh = Warehouse(spark, root)
    for name in TRUNCATE_ORDER:
        wh.truncate(name)
    counts = [
        wh.table(name).agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(name).alias("tabela"), "linhas")
        for name in TRUNCATE_ORDER
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out

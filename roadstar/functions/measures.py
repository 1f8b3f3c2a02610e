"""Row-level measures: totals and severity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadstar import schema


def truncated_sum(cols: list[Column]) -> Column:
    """Sum of (already filled) counters, truncated toward zero to int."""
    return reduce(lambda a, b: a + b, cols).try_cast("int")


def severity(mortos: Column, graves: Column, moderados: Column, leves: Column) -> Column:
    """Worst outcome wins: fatal, grave, com feridos, else sem vítimas."""
    return (
        F.when(mortos > 0, F.lit(schema.SEVERITY_FATAL))
        .when(graves > 0, F.lit(schema.SEVERITY_SERIOUS))
        .when((moderados > 0) | (leves > 0), F.lit(schema.SEVERITY_INJURED))
        .otherwise(F.lit(schema.SEVERITY_NONE))
    )

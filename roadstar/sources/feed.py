"""The decoded accident feed: one row per delivered record, cells as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstar import schema


class MissingColumnError(ValueError):
    """A raw feed or file header lacks one of the 23 required columns."""


def require_columns(df: DataFrame, columns: list[str] = schema.RAW_COLUMNS) -> DataFrame:
    """Fail, naming them, if any required column is absent; checks the schema only."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnError(f"feed lacks required column(s): {', '.join(missing)}")
    return df


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a decoded feed table (Parquet) and check its columns.

    Only the schema is inspected here; the scan itself stays lazy so the
    cleaning projection is pushed into it.
    """
    return require_columns(spark.read.parquet(path))

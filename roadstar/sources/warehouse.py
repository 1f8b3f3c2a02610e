"""The Parquet warehouse: four tables under one root folder.

Layout: ``<root>/<table>.parquet/lote=<load>/part-*.parquet``.  Each load
owns one ``lote`` partition of every table: a full refresh replaces whole
tables (one ``lote``), a batch append writes only its own ``lote``.
Rerunning a load therefore rewrites exactly what that load wrote, which
makes every load safe to restart.  Readers drop the ``lote`` column, and
a plain single-file table at ``<root>/<table>.parquet`` reads the same way.

A load that replaces tables writes all four to a new version's folder under
``<root>`` and then switches to it (see :mod:`roadstar.sources.versions`).
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import schema
from roadstar.sources.versions import current_folder, new_folder, switch_to

LOAD_COLUMN = "lote"
FULL_LOAD = "completa"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_star_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table with its published schema (empty tables included)."""
    fields = schema.TABLE_SCHEMAS[name].fieldNames()
    df = spark.read.schema(schema.TABLE_SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*fields)


class Warehouse:
    """The four star tables under ``root``: those of the current version, or of ``folder`` if given."""

    def __init__(self, spark: SparkSession, root: str, folder: str | None = None):
        self.spark = spark
        self.root = root
        self.folder = folder

    def pinned(self) -> Warehouse:
        """The version that is current now, whatever is switched to later."""
        return Warehouse(self.spark, self.root, self.folder or current_folder(self.spark, self.root))

    def replacement(self) -> Warehouse:
        """A new version to write all tables to; readers see it once :meth:`switch` is called on it."""
        return Warehouse(self.spark, self.root, new_folder(self.root))

    def switch(self) -> None:
        """Make this version, with all four tables written, the current one."""
        switch_to(self.spark, self.root, self.folder)

    def path(self, name: str) -> str:
        return table_path(self.folder or current_folder(self.spark, self.root), name)

    def table(self, name: str, exclude_load: str | None = None) -> DataFrame:
        """A table's rows; ``exclude_load`` leaves out one load's partition."""
        df = self.spark.read.schema(schema.TABLE_SCHEMAS[name]).parquet(self.path(name))
        if exclude_load is not None and LOAD_COLUMN in df.columns:
            df = df.where(F.col(LOAD_COLUMN) != exclude_load)
        return df.select(*schema.TABLE_SCHEMAS[name].fieldNames())

    def load_table(self, name: str, load: str) -> DataFrame:
        """Only the rows written by one load."""
        df = self.spark.read.parquet(self.path(name)).where(F.col(LOAD_COLUMN) == load)
        return df.select(*schema.TABLE_SCHEMAS[name].fieldNames())

    def tables(self) -> dict[str, DataFrame]:
        """All four tables, of one version."""
        now = self.pinned()
        return {name: now.table(name) for name in schema.TABLES}

    def replace(self, name: str, df: DataFrame, load: str = FULL_LOAD) -> None:
        """Replace the whole table with ``df`` (one load), whatever the session's overwrite mode."""
        (
            self._writer(name, df, load)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .parquet(self.path(name))
        )

    def write_load(self, name: str, df: DataFrame, load: str) -> None:
        """Write (or rewrite) only the partition of ``load``; other loads stay.

        The load's own folder is replaced as a whole, so a rerun with fewer
        rows, or none, leaves no row of the earlier run.
        """
        fields = schema.TABLE_SCHEMAS[name].fieldNames()
        df.select(*fields).write.mode("overwrite").parquet(f"{self.path(name)}/{LOAD_COLUMN}={quote(load, safe='')}")

    def truncate(self, name: str) -> None:
        """Empty the table; its schema is kept by every reader of this class."""
        empty = self.spark.createDataFrame([], schema.TABLE_SCHEMAS[name])
        self.replace(name, empty)

    def _writer(self, name: str, df: DataFrame, load: str):
        fields = schema.TABLE_SCHEMAS[name].fieldNames()
        return df.select(*fields, F.lit(load).alias(LOAD_COLUMN)).write.partitionBy(LOAD_COLUMN)

"""The warehouse as tables of the session's catalogue, with column defaults.

A load that leaves out a counter stores 0 there: the defaults belong to the
tables, so they hold for every writer that names its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import schema

ZERO_BY_DEFAULT = schema.METRICS + ["total_veiculos_envolvidos", "total_vitimas"]
_DEFAULT = "CURRENT_DEFAULT"  # where Spark keeps a column's default in the table's schema


def _table(database: str, name: str) -> str:
    return f"`{database.replace('`', '``')}`.`{name}`"


def create_tables(spark: SparkSession, database: str) -> DataFrame:
    """Create the four empty tables in ``database``, replacing any earlier ones; returns :func:`describe_tables`.

    Earlier tables are dropped fact first, so that no fact outlives its
    dimensions.  Files of external tables stay where they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database.replace('`', '``')}`")
    for name in reversed(schema.TABLES):
        spark.sql(f"DROP TABLE IF EXISTS {_table(database, name)}")
    for name in schema.TABLES:
        columns = [f"{f.name} {f.dataType.simpleString()}" + (" DEFAULT 0" if name == schema.FACT and f.name in ZERO_BY_DEFAULT else "") for f in schema.TABLE_SCHEMAS[name].fields]
        spark.sql(f"CREATE TABLE {_table(database, name)} ({', '.join(columns)}) USING parquet")
    return describe_tables(spark, database)


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of the four tables: its place, type and default, and the table's row count."""
    out = None
    for name in schema.TABLES:
        table = spark.table(_table(database, name))
        columns = [(name, f.name, i, f.dataType.simpleString(), f.metadata.get(_DEFAULT)) for i, f in enumerate(table.schema.fields, 1)]
        described = spark.createDataFrame(columns, "tabela string, coluna string, posicao int, tipo string, padrao string")
        counted = described.crossJoin(F.broadcast(table.agg(F.count("*").alias("linhas"))))  # one row
        out = counted if out is None else out.unionByName(counted)
    return out

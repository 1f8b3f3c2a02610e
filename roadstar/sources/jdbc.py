"""Loading the built star into an existing relational database over JDBC.

Dimensions are appended before the fact, so foreign keys declared in the
database are satisfied at every step.  Executors write in parallel
batches: ``num_partitions`` bounds the concurrent connections and
``batch_size`` the rows per round trip.  The caller supplies the URL,
credentials and driver class; nothing is hard-coded here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from roadstar import schema

LOAD_ORDER = schema.DIMENSIONS + [schema.FACT]


def jdbc_writer(url: str, properties: dict[str, str], batch_size: int = 10_000, num_partitions: int | None = None):
    """A writer appending one DataFrame to one table of the database at ``url``."""

    def write(table: str, df: DataFrame) -> None:
        out = df.coalesce(num_partitions) if num_partitions else df
        (
            out.write.mode("append")
            .option("batchsize", str(batch_size))
            .jdbc(url, table, properties=properties)
        )

    return write


def load_tables(tables: dict[str, DataFrame], write: Callable[[str, DataFrame], None]) -> list[str]:
    """Append the four tables with ``write``, dimensions first; returns the order used.

    Tables are appended as built, so an existing table keeps its
    constraints; empty the database tables first for a full reload.
    """
    missing = [n for n in LOAD_ORDER if n not in tables]
    if missing:
        raise ValueError(f"missing tables: {', '.join(missing)}")
    for name in LOAD_ORDER:
        write(name, tables[name].select(*schema.TABLE_SCHEMAS[name].fieldNames()))
    return list(LOAD_ORDER)

"""Full refresh: feed -> clean table -> dimensions -> fact -> checks -> four tables.

Plan at scale:

1. The raw cells are range-partitioned in input order (arquivo, linha),
   sorted, cleaned (one narrow projection, after the shuffle, so it runs
   once and in parallel) and stored once under the checkpoint folder;
   that single materialisation feeds the three dimensions, the fact and
   its keys.
2. Dimensions are pre-aggregations (one row per key per map task in the
   shuffle), numbered with range-partitioned ordered keys.
3. Fact keys come from the checkpoint's partition offsets; the three
   lookups broadcast dimensions whose row count is small and otherwise
   split frequent keys over several tasks (see ``lookup_join``).
4. The fact is materialised, all 30 checks run on the wide types, and
   only then are the four tables written to a new version, which readers see
   once all of it is there.  Independent dimension jobs are submitted together
   so they share the cluster.  Keys are a pure function of the input, so a
   restarted refresh writes exactly the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar import schema
from roadstar.operators import dimensions, fact, quality
from roadstar.operators.keys import materialise, number_materialised
from roadstar.operators.profiles import profile_row_counts
from roadstar.sources.delimited import decode_records
from roadstar.session import remove_folder, work_folder
from roadstar.sources.warehouse import Warehouse


def in_parallel(*tasks: Callable[[], object]) -> list:
    """Run independent Spark jobs together so they share the cluster's cores."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


@dataclass
class Star:
    """Built (not yet written) star tables, wide types."""

    tables: dict[str, DataFrame]
    clean: DataFrame


def build_star(feed: DataFrame, scope: str | None = None) -> Star:
    """Clean ``feed`` and build the three dimensions and the fact.

    Intermediate tables are stored under ``scope`` when given (a run's own
    scratch folder), otherwise under the checkpoint folder.
    """
    ordered = fact.ordered_clean(feed, narrow=False, scope=scope)
    dim_data, dim_loc, dim_occ = in_parallel(
        lambda: dimensions.dim_date(ordered, scope),
        lambda: dimensions.dim_location(ordered, scope),
        lambda: dimensions.dim_occurrence(ordered, scope),
    )
    numbered = number_materialised(ordered, "id_fato")
    built = materialise(fact.build_fact(numbered, dim_data, dim_loc, dim_occ), "fact", scope)
    tables = {
        schema.DIM_DATE: dim_data,
        schema.DIM_LOCATION: dim_loc,
        schema.DIM_OCCURRENCE: dim_occ,
        schema.FACT: built,
    }
    return Star(tables=tables, clean=ordered)


def narrow(name: str, df: DataFrame) -> DataFrame:
    """Cast a built table to its published schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.TABLE_SCHEMAS[name].fields])


@dataclass
class RefreshResult:
    fact: DataFrame
    checks: DataFrame
    row_counts: DataFrame


def refresh_warehouse(feed: DataFrame, root: str, scope: str | None = None) -> RefreshResult:
    """Rebuild the warehouse at ``root`` from ``feed``, replacing all four tables.

    Fails before any write if a required column is missing or any check
    finds a violation.  Readers see the old star until all four new tables are
    written, and then the new one; a refresh that stops before leaves the old
    star in force.
    """
    spark = feed.sparkSession
    scope = scope or work_folder(spark, "refresh")
    star = build_star(feed, scope)
    quality.require_fitting(star.clean)
    checks = quality.enforce(star.tables)
    wh = Warehouse(spark, root).replacement()
    in_parallel(*[lambda n=name: wh.replace(n, narrow(n, star.tables[n])) for name in schema.DIMENSIONS])
    wh.replace(schema.FACT, narrow(schema.FACT, star.tables[schema.FACT]))
    wh.switch()
    counts = profile_row_counts(
        {"entrada": feed, **{n: wh.table(n) for n in schema.DIMENSIONS}, schema.FACT: wh.table(schema.FACT)}
    )
    # Five numbers, computed now so the report stays valid after later loads.
    counts = spark.createDataFrame(counts.collect(), counts.schema)
    # The run's intermediate tables are no longer needed; a failed run leaves
    # them for inspection.
    remove_folder(spark, scope)
    return RefreshResult(fact=wh.table(schema.FACT), checks=checks, row_counts=counts)


def refresh_from_records(records: DataFrame, root: str) -> RefreshResult:
    """Full refresh starting from raw delimited records (see ``decode_records``).

    The decoded cells are stored once in the run's scratch folder, so the
    range sample and the shuffle of the refresh read stored text instead of
    decoding every record twice.
    """
    scope = work_folder(records.sparkSession, "refresh")
    decoded = materialise(decode_records(records), "decoded", scope)
    return refresh_warehouse(decoded, root, scope)

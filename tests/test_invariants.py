"""Invariants of a refreshed warehouse built from the sf0.01 feed."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roadstar import jobs, schema
from roadstar.operators.cleaning import clean_accidents
from roadstar.plans import refresh, reports
from roadstar.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def warehouse(spark, data_dir):
    feed = jobs.feed(spark, os.path.join(data_dir, "sf0.01"))
    root = tempfile.mkdtemp(prefix="roadstar-invariants-")
    result = refresh.refresh_warehouse(feed, root)
    return feed, root, Warehouse(spark, root), result


def test_keys_are_exactly_one_to_n(warehouse):
    _, _, wh, _ = warehouse
    for name, key in schema.PRIMARY_KEYS.items():
        stats = wh.table(name).agg(F.count("*"), F.countDistinct(key), F.min(key), F.max(key)).first()
        n = stats[0]
        assert tuple(stats) == (n, n, 1, n), name


def test_fact_size_and_report_totals(warehouse):
    feed, _, wh, _ = warehouse
    n = clean_accidents(feed).count()
    f = wh.table(schema.FACT)
    assert f.count() == n
    dims = {d: wh.table(d) for d in schema.DIMENSIONS}
    totals = {
        "month": reports.accidents_by_month(f, dims[schema.DIM_DATE]),
        "severity": reports.accidents_by_severity(f),
        "weekday": reports.accidents_by_weekday(f, dims[schema.DIM_DATE]),
        "road_severity": reports.accidents_by_road_severity(f, dims[schema.DIM_LOCATION]),
        "occurrence_type": reports.accidents_by_occurrence_type(f, dims[schema.DIM_OCCURRENCE]),
        "quarter": reports.accidents_by_quarter(f, dims[schema.DIM_DATE]),
        "road": reports.accidents_by_road(f, dims[schema.DIM_LOCATION]),
        "direction": reports.accidents_by_direction(f, dims[schema.DIM_LOCATION]),
    }
    for name, df in totals.items():
        assert df.agg(F.sum("total_acidentes")).first()[0] == n, name


def test_second_refresh_is_identical(spark, warehouse):
    feed, root, wh, _ = warehouse
    before = {t: sorted(map(repr, wh.table(t).collect())) for t in schema.TABLES}
    refresh.refresh_warehouse(feed.repartition(5), root)
    after = {t: sorted(map(repr, wh.table(t).collect())) for t in schema.TABLES}
    assert before == after


def test_counts_reported(warehouse):
    feed, _, wh, result = warehouse
    counts = {r["etapa"]: r["linhas"] for r in result.row_counts.collect()}
    assert counts["entrada"] == feed.count()
    assert counts["fato_acidentes"] == wh.table(schema.FACT).count()
    assert result.checks.count() == 30

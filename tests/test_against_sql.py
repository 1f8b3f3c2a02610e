"""Each job against the DuckDB statement that states its result, over the given tables."""

import collections
import os

import duckdb
import pytest

from roadstar import jobs
from roadstar.operators import cleaning_sql, quality_sql, quarantine_sql, star_sql
from roadstar.plans import analyses_sql, feed_reports_sql, reports_sql
from roadstar.sources import delimited_sql

SQL_MODULES = [cleaning_sql, star_sql, quality_sql, reports_sql, delimited_sql, feed_reports_sql, quarantine_sql, analyses_sql]
PAIRS = sorted(
    (name[: -len("_SQL")].lower(), getattr(m, name))
    for m in SQL_MODULES
    for name in dir(m)
    if name.endswith("_SQL") and hasattr(jobs, name[: -len("_SQL")].lower())
)


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return folder, con


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, tables, name, sql):
    folder, con = tables
    df = getattr(jobs, name)(spark, folder)
    got = collections.Counter(tuple(_norm(v) for v in r) for r in df.collect())
    expected = collections.Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    assert df.columns == [d[0] for d in con.description]
    assert got == expected

"""Results do not depend on the session's ANSI mode or time zone."""

import collections
import os

import duckdb
import pytest

from roadstar import jobs
from roadstar.operators import cleaning_sql, star_sql
from roadstar.plans import reports_sql

CASES = [
    ("clean_accidents", cleaning_sql.CLEAN_ACCIDENTS_SQL),
    ("landing_delay_by_month", cleaning_sql.LANDING_DELAY_BY_MONTH_SQL),
    ("fact_accidents", star_sql.FACT_ACCIDENTS_SQL),
    ("avg_vehicles_by_severity", reports_sql.AVG_VEHICLES_BY_SEVERITY_SQL),
]


@pytest.fixture(params=[("spark.sql.ansi.enabled", "false"), ("spark.sql.session.timeZone", "America/Sao_Paulo")])
def setting(spark, request):
    key, value = request.param
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_same_results(spark, data_dir, setting, name, sql):
    folder = os.path.join(data_dir, "odd")
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    got = collections.Counter(tuple(r) for r in getattr(jobs, name)(spark, folder).collect())
    assert got == collections.Counter(con.execute(sql).fetchall())

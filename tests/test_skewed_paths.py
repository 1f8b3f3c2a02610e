"""The shuffle paths give the same answers as the broadcast paths.

Broadcasting is switched off, so every
lookup takes the salted shuffle join and the shared occurrence number 0
is treated as hot.
"""

import collections
import os

import duckdb
import pytest

from roadstar import jobs
from roadstar.operators import joins, star_sql
from roadstar.plans import reports_sql


@pytest.fixture
def forced(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _rows(rows):
    return collections.Counter(tuple(r) for r in rows)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("fact_accidents", star_sql.FACT_ACCIDENTS_SQL),
        ("lookup_occurrence_key", star_sql.LOOKUP_OCCURRENCE_KEY_SQL),
        ("star_join", reports_sql.STAR_JOIN_SQL),
        ("accidents_by_occurrence_type", reports_sql.ACCIDENTS_BY_OCCURRENCE_TYPE_SQL),
    ],
)
def test_shuffle_paths_match_sql(spark, data_dir, forced, name, sql):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    df = getattr(jobs, name)(spark, folder)
    if name != "fact_accidents":  # the fact is returned as materialised
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert _rows(df.collect()) == _rows(con.execute(sql).fetchall())

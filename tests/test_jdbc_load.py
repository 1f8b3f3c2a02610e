"""JDBC load order and shapes, with a writer that records instead of connecting."""

import os

import pytest

from roadstar import schema
from roadstar.jobs import star
from roadstar.sources.jdbc import jdbc_writer, load_tables


def test_dimensions_before_fact_with_published_columns(spark, data_dir):
    tables = star(spark, os.path.join(data_dir, "sf0.001"))
    calls = []
    order = load_tables(tables, lambda name, df: calls.append((name, df.columns, df.count())))
    assert order == [schema.DIM_DATE, schema.DIM_LOCATION, schema.DIM_OCCURRENCE, schema.FACT]
    assert [c[0] for c in calls] == order
    for name, columns, rows in calls:
        assert columns == schema.TABLE_SCHEMAS[name].fieldNames()
        assert rows == tables[name].count()


def test_missing_table_is_refused(spark, data_dir):
    tables = star(spark, os.path.join(data_dir, "sf0.001"))
    del tables[schema.DIM_DATE]
    with pytest.raises(ValueError, match="dim_data"):
        load_tables(tables, lambda name, df: None)


def test_writer_is_built_without_connecting():
    # The URL and user are made up for the test; nothing connects.
    write = jdbc_writer("jdbc:postgresql://db.example/warehouse", {"user": "etl"}, batch_size=500, num_partitions=4)
    assert callable(write)

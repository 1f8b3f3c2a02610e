"""Loads that replace tables: readers see the old star or the new one, never a mix."""

import collections
import os

import pytest

from roadstar import schema
from roadstar.jobs import feed, star
from roadstar.operators import quality
from roadstar.plans import refresh, reload
from roadstar.sources.warehouse import Warehouse

SF = "sf0.001"


def rows(df):
    return collections.Counter(map(tuple, df.collect()))


def stored_star(spark, data_dir, root):
    wh = Warehouse(spark, root)
    for name, table in star(spark, os.path.join(data_dir, SF)).items():
        wh.replace(name, table)
    return {name: rows(table) for name, table in wh.tables().items()}


@pytest.mark.parametrize("load", [refresh.refresh_warehouse, lambda f, root: reload.reload_year(f, root, 2024)], ids=["refresh", "reload"])
def test_stop_between_two_tables_leaves_the_old_star(spark, data_dir, scratch, monkeypatch, load):
    before = stored_star(spark, data_dir, scratch)
    raw, replace = feed(spark, os.path.join(data_dir, SF)), Warehouse.replace

    def stop_at_the_fact(self, name, *args):
        if name == schema.FACT:
            raise InterruptedError
        replace(self, name, *args)

    monkeypatch.setattr(Warehouse, "replace", stop_at_the_fact)
    with pytest.raises(InterruptedError):
        load(raw, scratch)
    assert {name: rows(table) for name, table in Warehouse(spark, scratch).tables().items()} == before
    monkeypatch.undo()
    old = Warehouse(spark, scratch).tables()
    load(raw, scratch)
    now = Warehouse(spark, scratch).tables()
    assert rows(now[schema.FACT]) != before[schema.FACT]
    assert {name: rows(table) for name, table in old.items()} == before
    assert quality.validation_report(now).where("violacoes > 0").where("verificacao != 'nulo'").isEmpty()


def test_reloading_twice_gives_the_same_rows_and_keeps_other_years(spark, data_dir, scratch):
    before = stored_star(spark, data_dir, scratch)
    raw = feed(spark, os.path.join(data_dir, SF))
    first = rows(reload.reload_year(raw, scratch, 2023))
    dates = {r.id_data: r.data_completa.year for r in Warehouse(spark, scratch).table(schema.DIM_DATE).collect()}
    others = lambda facts: collections.Counter({f: n for f, n in facts.items() if dates[f[1]] != 2023})
    assert others(rows(Warehouse(spark, scratch).table(schema.FACT))) == others(before[schema.FACT])
    assert rows(reload.reload_year(raw, scratch, 2023)) == first
    # Without feed rows, the year is empty afterwards.
    assert rows(reload.reload_year(raw.limit(0), scratch, 2023)).total() == others(before[schema.FACT]).total()

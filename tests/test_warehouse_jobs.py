"""Refresh, batch append, truncate and stream: restarts, keys and failures."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roadstar import schema
from roadstar.jobs import feed
from roadstar.operators.cleaning import clean_accidents
from roadstar.operators.quality import ValidationError
from roadstar.plans import append, maintenance, refresh
from roadstar.sources.feed import MissingColumnError
from roadstar.sources.warehouse import Warehouse, read_star_table
from roadstar.streaming.feed import start_feed_cleaning

SF = "sf0.001"


def _seed(spark, folder):
    root = tempfile.mkdtemp(prefix="roadstar-wh-")
    wh = Warehouse(spark, root)
    for t in schema.TABLES:
        wh.replace(t, read_star_table(spark, folder, t), load="inicial")
    return root, wh


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_missing_column_fails_before_write(spark, data_dir):
    raw = feed(spark, os.path.join(data_dir, SF)).drop("mortos")
    root = tempfile.mkdtemp(prefix="roadstar-wh-")
    with pytest.raises(MissingColumnError, match="mortos"):
        refresh.refresh_warehouse(raw, root)
    assert not os.path.exists(os.path.join(root, "fato_acidentes.parquet"))


def test_append_batch_is_restartable_and_keeps_stored_members(spark, data_dir):
    folder = os.path.join(data_dir, SF)
    root, wh = _seed(spark, folder)
    before = {t: _sorted(wh.table(t)) for t in schema.TABLES}
    batch = feed(spark, folder)
    first = _sorted(append.append_batch(batch, root, "b1"))
    after_one = {t: _sorted(wh.table(t)) for t in schema.TABLES}
    again = _sorted(append.append_batch(batch, root, "b1"))
    after_two = {t: _sorted(wh.table(t)) for t in schema.TABLES}
    assert first == again
    assert after_one == after_two
    for t in schema.TABLES:
        assert set(before[t]) <= set(after_one[t])
    n_clean = clean_accidents(batch).count()
    assert len(after_one[schema.FACT]) == len(before[schema.FACT]) + n_clean
    for t in schema.TABLES:
        key = schema.PRIMARY_KEYS[t]
        assert wh.table(t).groupBy(key).count().where("count > 1").count() == 0
    dims = {t: wh.table(t) for t in schema.DIMENSIONS}
    assert dims[schema.DIM_DATE].groupBy("data_completa").count().where("count > 1").count() == 0
    assert dims[schema.DIM_OCCURRENCE].groupBy("n_da_ocorrencia").count().where("count > 1").count() == 0


def test_truncate_keeps_schema(spark, data_dir):
    root, wh = _seed(spark, os.path.join(data_dir, SF))
    counts = {r["tabela"]: r["linhas"] for r in maintenance.truncate_warehouse(spark, root).collect()}
    assert counts == {t: 0 for t in schema.TABLES}
    for t in schema.TABLES:
        assert wh.table(t).schema == schema.TABLE_SCHEMAS[t]


def test_stream_restart_neither_loses_nor_repeats(spark, data_dir):
    raw = feed(spark, os.path.join(data_dir, SF))
    base = tempfile.mkdtemp(prefix="roadstar-stream-")
    landing, out, ckpt = f"{base}/landing", f"{base}/clean", f"{base}/ckpt"
    year = F.year("recebido_em")
    years = sorted(r[0] for r in raw.select(year).distinct().collect())
    half = len(years) // 2
    for y in years[:half]:
        raw.where(year == y).write.mode("append").parquet(landing)
    q = start_feed_cleaning(spark, landing, out, ckpt, feed_schema=raw.schema)
    q.awaitTermination()
    for y in years[half:]:
        raw.where(year == y).write.mode("append").parquet(landing)
    q = start_feed_cleaning(spark, landing, out, ckpt, feed_schema=raw.schema)
    q.awaitTermination()
    # A third start with nothing new adds nothing.
    q = start_feed_cleaning(spark, landing, out, ckpt, feed_schema=raw.schema)
    q.awaitTermination()
    assert _sorted(spark.read.parquet(out)) == _sorted(clean_accidents(raw))


def test_create_then_load_starts_keys_at_one(spark, data_dir):
    root = tempfile.mkdtemp(prefix="roadstar-wh-")
    maintenance.create_warehouse(spark, root)
    wh = Warehouse(spark, root)
    assert all(wh.table(t).count() == 0 for t in schema.TABLES)
    out = append.append_batch(feed(spark, os.path.join(data_dir, SF)), root, "b1")
    assert out.count() == wh.table(schema.FACT).count()
    assert wh.table(schema.FACT).agg(F.min("id_fato")).first()[0] == 1
    assert wh.table(schema.DIM_DATE).agg(F.min("id_data")).first()[0] == 1


def test_refresh_removes_its_scratch_folder(spark, data_dir):
    from roadstar.session import checkpoint_dir

    base = checkpoint_dir(spark).replace("file:", "") + "/roadstar"

    def runs():
        return {d for d in os.listdir(base) if d.startswith("refresh-")} if os.path.isdir(base) else set()

    before = runs()
    refresh.refresh_warehouse(feed(spark, os.path.join(data_dir, SF)), tempfile.mkdtemp(prefix="roadstar-wh-"))
    assert runs() == before


def test_refresh_replaces_appended_batches_even_in_dynamic_mode(spark, data_dir):
    folder = os.path.join(data_dir, SF)
    root, wh = _seed(spark, folder)
    append.append_batch(feed(spark, folder), root, "b1")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        refresh.refresh_warehouse(feed(spark, folder), root)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    n = clean_accidents(feed(spark, folder)).count()
    assert wh.table(schema.FACT).count() == n


def test_rerun_of_a_load_leaves_only_its_new_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    dates = spark.createDataFrame([(i, None, 1, 1, 2024, 1, "segunda-feira") for i in range(5)], schema.TABLE_SCHEMAS[schema.DIM_DATE])
    wh.write_load(schema.DIM_DATE, dates, "a")
    wh.write_load(schema.DIM_DATE, dates, "b/1 x")
    assert wh.load_table(schema.DIM_DATE, "b/1 x").count() == 5
    wh.write_load(schema.DIM_DATE, dates.limit(0), "b/1 x")
    assert wh.table(schema.DIM_DATE).count() == wh.load_table(schema.DIM_DATE, "a").count() == 5


@pytest.mark.parametrize(
    "column,value",
    [("mortos", "3000000000"), ("trecho", "BR-99999999999"), ("n_da_ocorrencia", "1e30"), ("km", "123456789,5")],
)
def test_values_too_large_for_their_column_stop_every_load(spark, data_dir, column, value):
    # The oversized value is made up for the test.
    row = feed(spark, os.path.join(data_dir, SF)).limit(1).withColumn("data", F.lit("05/01/2024")).withColumn(column, F.lit(value))
    root = tempfile.mkdtemp(prefix="roadstar-wh-")
    with pytest.raises(ValidationError, match=f"{column}: 1"):
        refresh.refresh_warehouse(row, root)
    assert os.listdir(root) == []
    root, wh = _seed(spark, os.path.join(data_dir, SF))
    before = wh.table(schema.FACT).count()
    with pytest.raises(ValidationError, match=f"{column}: 1"):
        append.append_batch(row, root, "b1")
    assert wh.table(schema.FACT).count() == before

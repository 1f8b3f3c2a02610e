"""Re-delivered records, and landed values that no warehouse column can hold."""

import datetime as dt
import re

import pytest
from pyspark.errors import StreamingQueryException

from roadstar import schema
from roadstar.operators.cleaning import clean_accidents
from roadstar.plans import deliveries
from roadstar.plans.deliveries import deduplicate_feed
from roadstar.streaming.feed import start_feed_cleaning


def made_up_feed(spark, rows):
    """Records made up for the test: file, line, landing day, date and km; all other cells are NULL."""
    landed = [(a, n, dt.datetime(2024, 1, day, 12), date, km) for a, n, day, date, km in rows]
    feed = spark.createDataFrame(landed, "arquivo string, linha long, recebido_em timestamp, data string, km string")
    return feed.selectExpr("*", *[f"cast(null as string) {c}" for c in schema.RAW_COLUMNS if c not in ("data", "km")])


def test_first_delivery_stays(spark, scratch):
    rows = [("b", 2, 1, "01/01/2024", "5"), ("a", 9, 2, "01/01/2024", "5"), ("a", 9, 2, "01/01/2024", "5"),
            ("a", 3, 1, None, None), ("a", 1, 1, None, None), ("c", 1, 1, "01/01/2024", "5 "), ("c", 2, 1, "", None)]
    kept = deduplicate_feed(made_up_feed(spark, rows), f"{scratch}/removed")
    assert sorted((r.arquivo, r.linha, r.entregas) for r in kept.collect()) == [("a", 1, 2), ("b", 2, 2), ("c", 1, 1), ("c", 2, 1)]
    removed = spark.read.parquet(f"{scratch}/removed").select("arquivo", "linha", "arquivo_mantido", "linha_mantida")
    assert sorted(map(tuple, removed.collect())) == [("a", 3, "a", 1), ("a", 9, "b", 2)]
    again = deduplicate_feed(kept.drop("entregas"), f"{scratch}/removed-again")
    assert again.count() == 4 and spark.read.parquet(f"{scratch}/removed-again").count() == 0


def test_landed_value_too_large_stops_the_stream(spark, scratch):
    made_up_feed(spark, [("a", 2, 1, "01/01/2024", "5"), ("a", 3, 1, "01/01/2024", "100000000")]).write.parquet(f"{scratch}/landing")
    query = start_feed_cleaning(spark, f"{scratch}/landing", f"{scratch}/clean", f"{scratch}/checkpoint")
    with pytest.raises(StreamingQueryException, match="too large.*km in a line 3"):
        query.awaitTermination()


def test_first_deliveries_are_found_without_the_full_records(spark, scratch, monkeypatch):
    joined = []
    lookup = deliveries.lookup_join
    monkeypatch.setattr(deliveries, "lookup_join", lambda left, *rest, **options: joined.append(left.columns) or lookup(left, *rest, **options))
    deduplicate_feed(made_up_feed(spark, [("a", 1, 1, None, None)]), f"{scratch}/removed")
    assert joined and not any(set(schema.RAW_COLUMNS) & set(columns) for columns in joined)


def test_records_that_share_their_place_are_one_delivery(spark, scratch):
    rows = [("a", 1, 2, "01/01/2024", "5"), ("a", 1, 1, "02/01/2024", "6"), ("b", 1, 3, "02/01/2024", "6"), ("b", 1, 3, "02/01/2024", "6"),
            (None, None, 1, None, "7"), (None, None, 1, None, "7"), ("c", None, 2, None, "7")]
    kept = deduplicate_feed(made_up_feed(spark, rows), f"{scratch}/removed")
    assert sorted((r.km, r.arquivo, r.linha, r.recebido_em.day, r.entregas) for r in kept.collect()) == [("6", "a", 1, 1, 2), ("7", None, None, 1, 2)]
    removed = spark.read.parquet(f"{scratch}/removed").select("arquivo", "linha", "km", "arquivo_mantido", "linha_mantida")
    assert sorted(map(tuple, removed.collect())) == [("b", 1, "6", "a", 1), ("c", None, "7", None, None)]


def test_full_records_are_joined_without_a_sort(spark, scratch, monkeypatch):
    plans = {}
    store = deliveries.materialise
    monkeypatch.setattr(deliveries, "materialise", lambda df, name: plans.update({name: df._jdf.queryExecution().executedPlan().toString()}) or store(df, name))
    for partitions in (None, 3):
        monkeypatch.setattr(deliveries, "ranges_for", lambda raw: partitions)
        kept = deduplicate_feed(made_up_feed(spark, [("a", 1, 1, None, None), ("a", 2, 1, None, None)]), f"{scratch}/removed-{partitions}")
        assert [(r.linha, r.entregas) for r in kept.collect()] == [(1, 2)]
        assert "ShuffledHashJoin" in plans["deliveries"] and "Sort " not in plans["deliveries"]


def test_stream_cleans_each_record_once(spark, scratch):
    feed = made_up_feed(spark, [("a", 1, 1, None, None)])
    feed.write.parquet(f"{scratch}/landing")
    query = start_feed_cleaning(spark, f"{scratch}/landing", f"{scratch}/clean", f"{scratch}/checkpoint")
    query.awaitTermination()
    plan = query._jsq.explainInternal(True)
    assert "raise_error" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "raise_error" in line], plan


def test_jvm_can_compile_the_cleaning(spark, scratch):
    """The JVM leaves methods of 8000 bytes and more uncompiled, which makes them several times slower."""
    made_up_feed(spark, [("a", 1, 1, None, None)]).write.parquet(f"{scratch}/feed")
    clean = clean_accidents(spark.read.parquet(f"{scratch}/feed"), name_misfits=True)
    code = spark._jvm.PythonSQLUtils.explainString(clean._jdf.queryExecution(), "codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000, sizes

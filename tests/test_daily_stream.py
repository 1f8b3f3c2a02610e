"""Daily totals of landing records: late and repeated ones, restarts, and other batch sizes."""

import datetime as dt

import pytest

from roadstar import schema
from roadstar.streaming.daily import read_daily_totals, start_daily_totals


def made_up_feed(spark, rows):
    """Records made up for the test: file, line, landing day, date, deaths and uninjured people."""
    landed = [(a, n, dt.datetime(2024, 1, day, 12), *rest) for a, n, day, *rest in rows]
    feed = spark.createDataFrame(landed, "arquivo string, linha long, recebido_em timestamp, data string, mortos string, ilesos string")
    return feed.selectExpr("*", *[f"cast(null as string) {c}" for c in schema.RAW_COLUMNS if c not in ("data", "mortos", "ilesos")])


FIRST = [("a", 2, 1, "01/01/2024", "1", "1.5"), ("a", 3, 1, "02/01/2024", None, "x"), ("a", 4, 1, "32/01/2024", "9", "9")]
LATER = [("a", 2, 1, "01/01/2024", "1", "1.5"), ("b", 2, 9, "01/01/2024", "-1", "3"), ("b", 3, 8, "03/01/2024", "0", "2")]
EXPECTED = {(1, 2, 4, 0, 9), (2, 1, 0, 0, 1), (3, 1, 2, 0, 8)}


def totals(spark, output):
    return {(r.data.day, r.total_acidentes, r.total_vitimas, r.total_mortos, r.ultimo_recebimento.day) for r in read_daily_totals(spark, output).collect()}


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_late_records_change_written_days(spark, scratch, files_per_batch):
    feed = made_up_feed(spark, FIRST)
    run = lambda: start_daily_totals(spark, f"{scratch}/landing", f"{scratch}/days", f"{scratch}/checkpoint", feed.schema, max_files_per_trigger=files_per_batch).awaitTermination()
    feed.repartition(3).write.parquet(f"{scratch}/landing")
    run()
    assert totals(spark, f"{scratch}/days") == {(1, 1, 2, 1, 1), (2, 1, 0, 0, 1)}
    made_up_feed(spark, LATER).repartition(3).write.mode("append").parquet(f"{scratch}/landing")
    run()
    assert totals(spark, f"{scratch}/days") == EXPECTED
    run()
    assert totals(spark, f"{scratch}/days") == EXPECTED


def test_batch_that_is_run_again_replaces_its_days(spark, scratch):
    feed = made_up_feed(spark, FIRST + LATER)
    feed.write.parquet(f"{scratch}/landing")
    for checkpoint in ("one", "two"):  # a lost checkpoint starts the numbers anew
        start_daily_totals(spark, f"{scratch}/landing", f"{scratch}/days", f"{scratch}/{checkpoint}", feed.schema).awaitTermination()
        assert totals(spark, f"{scratch}/days") == EXPECTED


def test_each_partition_is_counted_in_a_task_of_its_own(spark, scratch):
    feed = made_up_feed(spark, FIRST)
    feed.write.parquet(f"{scratch}/landing")
    query = start_daily_totals(spark, f"{scratch}/landing", f"{scratch}/days", f"{scratch}/checkpoint", feed.schema)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds}
    tasks = [found.numTasks for s in stages if (found := tracker.getStageInfo(s))]
    # Telling records apart, and adding them up.
    assert tasks.count(int(spark.conf.get("spark.sql.shuffle.partitions"))) == 2

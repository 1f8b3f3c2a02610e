"""Accidents, people and deaths per day, kept current while feed records land.

Records are told apart by file and line, so one that lands again counts once.
The totals of a day change for as long as records of that day land, however
late; there is no watermark, because no record is too late.  What is kept for
that, a key for each record, belongs on disk: large clusters set Spark's RocksDB
state store.

Every micro-batch writes the days that it changed under its own number.  A
batch that is run again after a stop replaces its own files, so nothing is lost
or counted twice.  Readers take each day's newest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadstar import functions as fn
from roadstar import schema
from roadstar.functions.measures import truncated_sum

TOTALS = ["total_acidentes", "total_vitimas", "total_mortos", "ultimo_recebimento"]
_BATCH = "lote"


def daily_totals(feed: DataFrame) -> DataFrame:
    """(data, totals) of a feed, streamed or stored; records without a valid date are left out.

    A total or a number of deaths that is too large for its warehouse column
    stops the job, as it stops a refresh.
    """
    numbers = [F.coalesce(fn.parse_number(fn.number_text(F.col(c).cast("string"))), F.lit(0.0)).alias(c) for c in schema.PEOPLE]
    records = feed.select("arquivo", "linha", "recebido_em", fn.clean_date(F.col("data").cast("string")).alias("data"), *numbers)
    records = records.where(F.col("data").isNotNull()).dropDuplicates(["arquivo", "linha"])
    too_large = F.raise_error(F.concat_ws(" ", F.lit("people count too large for its column:"), "arquivo", F.lit("line"), F.col("linha").cast("string")))
    people = F.coalesce(truncated_sum([F.col(c) for c in schema.PEOPLE]), too_large.cast("int"))
    deaths = F.coalesce(F.col("mortos").try_cast("int"), too_large.cast("int"))
    counted = records.select("data", "recebido_em", people.alias("pessoas"), deaths.alias("mortes"))
    return counted.groupBy("data").agg(
        F.count("*").alias("total_acidentes"), F.sum("pessoas").alias("total_vitimas"), F.sum("mortes").alias("total_mortos"), F.max("recebido_em").alias("ultimo_recebimento")
    )


def start_daily_totals(
    spark: SparkSession, landing: str, output: str, checkpoint: str, feed_schema: StructType, available_now: bool = True, max_files_per_trigger: int = 1000
) -> StreamingQuery:
    """Start counting the feed files that land in ``landing``; read the result with :func:`read_daily_totals`.

    With ``available_now`` the query stops after the files present at start.
    """
    landed = spark.readStream.schema(feed_schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)

    def write(changed: DataFrame, batch: int) -> None:
        # A shuffle of the few changed days; coalesce would count all partitions in one task.
        changed.repartition(1).write.mode("overwrite").parquet(f"{output.rstrip('/')}/{_BATCH}={batch}")

    writer = daily_totals(landed).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_daily_totals(spark: SparkSession, output: str) -> DataFrame:
    """The newest row of each day."""
    rows = spark.read.schema(f"data date, total_acidentes long, total_vitimas long, total_mortos long, ultimo_recebimento timestamp, {_BATCH} long").parquet(output)
    newest = rows.groupBy("data").agg(F.max_by(F.struct(*TOTALS), _BATCH).alias("_dia"))
    return newest.select("data", "_dia.*")

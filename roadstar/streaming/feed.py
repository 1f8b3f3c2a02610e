"""Continuous cleaning of feed records as they land.

The feed lands as Parquet files in a folder.  A Structured Streaming
query reads new files as they appear, cleans each record on its own
(the same expressions as the batch clean table, so results match it)
and appends the clean rows to a Parquet table.  Cleaning is stateless,
so there is no watermark: a record is kept however late it lands.  The
query's checkpoint makes the file sink exactly-once, so a restart after
a stop neither loses nor repeats records.  A value too large for its
warehouse column stops the query before its batch is written, as it stops
a refresh; it is never stored as NULL or 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadstar.operators.cleaning import clean_accidents


def clean_stream(
    spark: SparkSession, landing: str, feed_schema: StructType, max_files_per_trigger: int = 1000
) -> DataFrame:
    """A streaming DataFrame of clean accidents from files landing in ``landing``."""
    raw = (
        spark.readStream.schema(feed_schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )
    clean = clean_accidents(raw, narrow=True, name_misfits=True)
    unfit = F.concat(F.lit("values too large for their warehouse column: "), F.concat_ws(", ", "fora_do_intervalo"),
                     F.lit(" in "), F.coalesce("arquivo", F.lit("?")), F.lit(" line "), F.coalesce(F.col("linha").cast("string"), F.lit("?")))
    # Checked in a column that every record needs: Spark would move a filter before the cleaning and clean twice.
    checked = F.when(F.size("fora_do_intervalo") == 0, F.col("data")).otherwise(F.raise_error(unfit).cast("date"))
    return clean.withColumn("data", checked).drop("fora_do_intervalo")


def start_feed_cleaning(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    feed_schema: StructType | None = None,
    available_now: bool = True,
    max_files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Start cleaning ``landing`` into the Parquet table ``output``.

    With ``available_now`` the query processes every file present at start
    (in micro-batches of ``max_files_per_trigger`` files) and stops;
    otherwise it keeps running and polls for new files.
    """
    if feed_schema is None:
        feed_schema = spark.read.parquet(landing).schema
    clean = clean_stream(spark, landing, feed_schema, max_files_per_trigger)
    writer = clean.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)

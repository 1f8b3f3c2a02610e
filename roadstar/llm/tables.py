"""Input tables and intermediate files shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadstar.session import work_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def store_at(df: DataFrame, name: str) -> tuple[str, DataFrame]:
    """Write ``df`` to a new folder of the shared work folder; the folder and the stored rows.

    The result no longer depends on the plan that made it: tasks that are run
    again after an executor is lost read the files.  The folder is removed
    when the session's JVM ends, unless the caller removes it before.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path, spark.read.schema(df.schema).parquet(path)


def store(df: DataFrame, name: str) -> DataFrame:
    """The stored rows alone, for results that are read until the session ends."""
    return store_at(df, name)[1]


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove each query's shuffle files when the query ends, instead of some time later.

    For jobs of many steps that each store their rows.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)

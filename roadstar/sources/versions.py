"""Switching several tables at once, so that readers never see a mix of old and new ones.

Every replacement is written to a folder of its own.  Only when all its tables
are there does one more small file name it as the current one; that file
appears as a whole or not at all.  Until then, and if the job stops before, readers find
the version before.  Those that have begun to read go on reading the version
that they found.

Earlier versions stay on storage; remove their folders when no reader needs them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NAMES = "_versoes"
_SCHEMA = "numero long, pasta string"


def _named(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(f"{root.rstrip('/')}/{_NAMES}")


def _newest(spark: SparkSession, root: str) -> tuple[int, str | None]:
    try:
        found = _named(spark, root).orderBy(F.desc("numero"), F.desc("pasta")).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        found = None
    return tuple(found) if found else (0, None)


def current_folder(spark: SparkSession, root: str) -> str:
    """Where the current version's tables lie: ``root`` itself before the first switch."""
    folder = _newest(spark, root)[1]
    return root.rstrip("/") if folder is None else f"{root.rstrip('/')}/{folder}"


def new_folder(root: str) -> str:
    """A folder under ``root`` for the next version's tables."""
    return f"{root.rstrip('/')}/versao-{uuid.uuid4().hex}"


def switch_to(spark: SparkSession, root: str, folder: str) -> None:
    """Make ``folder``, from :func:`new_folder` and complete, the current version."""
    row = [(_newest(spark, root)[0] + 1, folder.rpartition("/")[2])]
    spark.createDataFrame(row, _SCHEMA).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{_NAMES}")

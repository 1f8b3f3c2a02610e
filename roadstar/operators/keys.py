"""Gap-free surrogate keys 1..N in a given order, without a global sort task.

A global ``row_number()`` moves every row into one partition.  Instead the
rows are range-partitioned on the order, sorted within each partition and
stamped with ``monotonically_increasing_id`` (partition index in the high
bits, position in the low 33 bits), then materialised as a Parquet table
under the checkpoint folder, which cuts the lineage: range boundaries are
sampled and could differ if the plan ran again, but the stored stamps
cannot.  A key is then ``rows in earlier partitions + position + 1``, a
pure function of the stored stamp; the per-partition row counts are one
small aggregate (one row per partition), computed once.

A random salt is the last sort column: rows that tie on the whole order
(exact copies of a record) can then be spread over several range
partitions while still receiving consecutive keys, so even a very large
group of copies is never numbered by one task.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.session import remove_at_session_end, work_folder

_POSITION_BITS = 33
RANGE_BYTES = 128 << 20
"""Stored input that one range should hold; unpacked and sorted it is several times larger."""
_UNKNOWN_BYTES = 1 << 60


def ranges_for(df: DataFrame, range_bytes: int | None = None) -> int | None:
    """How many ranges an input needs so that each fits a task, whatever its size.

    None, which leaves the number to the session and to adaptive execution, if
    the session's shuffle partitions are enough or the size isn't known.
    ``df`` should be little more than a scan: Spark's estimate is then the size
    of the files.
    """
    try:
        plan = df._jdf.queryExecution().optimizedPlan()
    except AttributeError:
        return None  # Spark Connect gives no access to estimates
    size = int(plan.stats().sizeInBytes())
    wanted = -(-size // (range_bytes or RANGE_BYTES))
    session = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return wanted if size < _UNKNOWN_BYTES and wanted > session else None


def materialise(df: DataFrame, name: str, scope: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    One computation of the plan, columnar storage on shared storage, and a
    cut lineage: executors lost later re-read the files instead of
    recomputing the plan.
    """
    path = work_folder(df.sparkSession, name, scope)
    df.write.parquet(path)
    remove_at_session_end(df.sparkSession, path)
    return df.sparkSession.read.parquet(path)


def materialise_ordered(
    df: DataFrame,
    order: list[Column],
    partitions: int | None = None,
    then: Callable[[DataFrame], DataFrame] | None = None,
    scope: str | None = None,
    unique: bool = False,
) -> DataFrame:
    """Range-partition and sort ``df`` by ``order``, stamp and materialise it.

    ``then`` is an optional narrow, order-preserving step (projection and
    filter, such as cleaning) applied after the sort and before stamping:
    range boundaries are then sampled on the cheap input columns, and the
    step runs once, spread over all range partitions.  Returns the stored
    rows with a ``_stamp`` column that encodes partition index and
    position within the partition.
    """
    # An order without ties needs no salt, and is then the same whenever a task is run again.
    salted = df if unique else df.withColumn("_salt", F.rand(17))
    full_order = order if unique else order + [F.col("_salt")]
    # Without a fixed count, adaptive execution merges small neighbouring ranges,
    # so the order is kept.  It cannot split large ones; see ranges_for.
    ranged = (
        salted.repartitionByRange(partitions, *full_order) if partitions else salted.repartitionByRange(*full_order)
    ).sortWithinPartitions(*full_order)
    if then is not None:
        ranged = then(ranged)
    stamped = ranged.withColumn("_stamp", F.monotonically_increasing_id())
    return materialise(stamped.drop("_salt") if "_salt" in stamped.columns else stamped, "ordered", scope)


def number_materialised(stamped: DataFrame, key: str) -> DataFrame:
    """Add ``key`` = 1..N to rows stamped by :func:`materialise_ordered`.

    The rows of each partition are counted here, once, so that reading the
    numbered rows is a plain scan however often it is done.
    """
    part = F.shiftright(F.col("_stamp"), _POSITION_BITS)
    position = F.col("_stamp").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    # One number for each partition.
    sizes = dict(stamped.groupBy(part).count().collect())
    offsets = list(accumulate((sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0))
    return stamped.withColumn(key, F.lit(offsets)[part] + position + 1).drop("_stamp")


def ordered_keys(
    df: DataFrame, order: list[Column], key: str, partitions: int | None = None, scope: str | None = None, unique: bool = False
) -> DataFrame:
    """``df`` with a new first column ``key`` numbering rows 1..N in ``order``.

    ``order`` must be a total order up to identical rows; ``unique`` says that
    no two rows tie.  The result does
    not depend on how the input is split.
    """
    numbered = number_materialised(materialise_ordered(df, order, partitions, scope=scope, unique=unique), key)
    return numbered.select(key, *[c for c in numbered.columns if c != key])

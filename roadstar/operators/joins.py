"""Many-to-one lookups that stay balanced when one key is very frequent.

A lookup joins a large table to a table that holds at most one row per
key (a dimension, a per-file header).  Two physical strategies:

* the lookup side is small (its row count is checked, not assumed):
  broadcast it, so the large side is never shuffled;
* otherwise a salted shuffle join.  A key is hot if it has more rows than an
  even share per task, which bounds the number of hot keys.  Each is split
  into as many parts as it has shares: its rows get a salt from a hash of the
  row, and its lookup row is repeated once per salt; everything else has salt
  0.  One shuffle join on (keys, salt) then spreads each hot key over several
  tasks, in a single pass over the large side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast.
BROADCAST_ROWS = 1_000_000


def _key_condition(left: DataFrame, right: DataFrame, keys: list[str], renamed: list[str], null_safe: bool):
    parts = []
    for k, r in zip(keys, renamed):
        parts.append(left[k].eqNullSafe(right[r]) if null_safe else left[k] == right[r])
    return reduce(lambda a, b: a & b, parts)


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str, null_safe: bool, hint: bool) -> DataFrame:
    renamed = [f"_lookup_{k}" for k in keys]
    r = right.select(*[F.col(k).alias(n) for k, n in zip(keys, renamed)], *[c for c in right.columns if c not in keys])
    if hint:
        r = F.broadcast(r)
    return left.join(r, _key_condition(left, r, keys, renamed, null_safe), how).drop(*renamed)


def hot_keys(key_source: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with more rows than an even share per task, and in how many parts to split each.

    There are fewer such keys than shuffle partitions, so few reach the
    driver whatever the data.  They are computed once and reused by both
    sides of the salted join.
    """
    spark = key_source.sparkSession
    share = key_source.count() // int(spark.conf.get("spark.sql.shuffle.partitions")) + 1
    counts = key_source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > share)
    hot = counts.select(*keys, F.ceil(F.col("_rows") / share).cast("int").alias("_salts"))
    return spark.createDataFrame(hot.collect(), hot.schema)


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str = "left",
    null_safe: bool = False,
    broadcast_rows: int | None = None,
    key_source: DataFrame | None = None,
    unique_left: bool = False,
) -> DataFrame:
    """Join ``left`` to ``right`` (at most one row per key) on ``keys``.

    ``how`` is ``left`` or ``inner``.  With ``null_safe`` NULL keys match
    NULL keys.  Output: the columns of ``left`` followed by the non-key
    columns of ``right``.  The row count of ``right`` is computed here, so
    pass a materialised or cheap-to-scan table.  ``key_source`` is a
    cheaper table with the same key values as ``left`` (for instance the
    stored table ``left`` was derived from) for finding hot keys;
    ``unique_left`` says ``left`` has one row per key (an aggregate), so
    it cannot be skewed.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"lookup_join supports left and inner joins, not {how}")
    broadcast_rows = BROADCAST_ROWS if broadcast_rows is None else broadcast_rows
    if right.count() <= broadcast_rows:
        return _join(left, right, keys, how, null_safe, hint=True)
    if unique_left:
        return _join(left, right, keys, how, null_safe, hint=False)

    hot = hot_keys(key_source if key_source is not None else left.select(*keys), keys)
    # The salt depends on the row alone, so a task that is run again deals its rows out as before.
    # Only rows with a hot key need it.
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in left.columns])
    flagged = _join(left, hot, keys, "left", null_safe, hint=True)
    salt = F.when(F.col("_salts").isNotNull(), F.pmod(row_hash, F.col("_salts")).cast("int")).otherwise(F.lit(0))
    salted_left = flagged.withColumn("_salt", salt).drop("_salts")
    spread = F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)
    salted_right = (
        _join(right, hot, keys, "left", null_safe, hint=True).withColumn("_salt", F.explode(spread)).drop("_salts")
    )
    renamed = [f"_lookup_{k}" for k in keys]
    r = salted_right.select(
        *[F.col(k).alias(n) for k, n in zip(keys, renamed)],
        F.col("_salt").alias("_lookup_salt"),
        *[c for c in salted_right.columns if c not in keys and c != "_salt"],
    )
    cond = _key_condition(salted_left, r, keys, renamed, null_safe) & (salted_left["_salt"] == r["_lookup_salt"])
    return salted_left.join(r, cond, how).drop(*renamed, "_lookup_salt", "_salt")

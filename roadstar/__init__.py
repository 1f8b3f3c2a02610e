"""roadstar: a Spark-native road-accident warehouse.

The library turns raw accident records (decoded cells or raw Latin-1
delimited files) into a typed clean table and a star schema (date,
location and occurrence dimensions plus an accident fact), checks keys
and column domains before publishing, and answers the standard reports
over the stored star.  Every step is a DataFrame -> DataFrame function
built from native Spark expressions, so Catalyst plans the work and it
scales with the cluster.

Subpackages
-----------
functions   Column expressions for cleaning single cells and rows.
sources     Readers and writers: the decoded feed, raw delimited files,
            the Parquet warehouse and JDBC targets.
operators   Table-level steps: cleaning, ordered keys, dimensions, the
            fact, skew-aware lookups, data-quality checks and profiles.
plans       Whole jobs: full refresh, batch append, truncate and the
            reports over the stored star.
streaming   Continuous cleaning of landing feed records.
"""

from roadstar import schema

__all__ = ["schema"]

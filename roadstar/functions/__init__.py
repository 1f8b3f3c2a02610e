"""Column expressions that clean one cell or one row.

Every function takes and returns ``pyspark.sql.Column`` objects built from
native Spark SQL functions, so they run inside whole-stage code
generation with no Python in the data path.
"""

from roadstar.functions.text import (
    accident_type,
    canonicalize_accident_type,
    collapse_space,
    direction,
    occurrence_class,
    classify_occurrence_type,
    normalize_direction,
    normalize_text,
    null_if_missing,
    null_if_null_word,
    strip_space,
)
from roadstar.functions.numbers import (
    clean_km,
    extract_road_number,
    number_text,
    occurrence_number,
    parse_number,
    parse_occurrence_number,
    python_round_hundredths,
    round_km,
    to_number,
)
from roadstar.functions.temporal import clean_date, clean_time, weekday_name
from roadstar.functions.measures import severity, truncated_sum

__all__ = [
    "accident_type",
    "direction",
    "number_text",
    "occurrence_class",
    "parse_number",
    "parse_occurrence_number",
    "round_km",
    "canonicalize_accident_type",
    "classify_occurrence_type",
    "clean_date",
    "clean_km",
    "clean_time",
    "collapse_space",
    "extract_road_number",
    "normalize_direction",
    "normalize_text",
    "null_if_missing",
    "null_if_null_word",
    "occurrence_number",
    "python_round_hundredths",
    "severity",
    "strip_space",
    "to_number",
    "truncated_sum",
    "weekday_name",
]

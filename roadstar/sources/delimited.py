"""Decoding raw ``;``-separated Latin-1 records.

Input is one row per record: ``arquivo`` (file name), ``linha`` (record
number, the header is record 1) and ``conteudo`` (the record's bytes, no
line terminator).  Because each row already holds exactly one record,
quoted line breaks need no multi-line scanning: every record is split
into fields independently, in parallel, with one regular expression.
Columns are found by header name per file, so files may order, pad and
case their headers differently and carry extra columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar import schema
from roadstar.functions.text import strip_space
from roadstar.operators.joins import lookup_join
from roadstar.operators.keys import materialise
from roadstar.sources.feed import MissingColumnError

ENCODING = "ISO-8859-1"
SEPARATOR = ";"

# One field and the separator before it; records are scanned with a ';'
# prepended, so every match consumes at least that separator and empty
# fields are never skipped.  A field that starts with a quote runs to the
# next lone quote (doubled quotes stand for one) and keeps any stray text
# up to the separator; an unterminated quoted field runs to the end of the
# record.  Possessive quantifiers keep the match linear on long fields.
_FIELD = r'(?s);("(?:[^"]++|"")*+(?:"|$)[^;]*+|[^;]*+)'
_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'


def _decode(conteudo: Column) -> Column:
    return F.decode(conteudo, ENCODING)


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, _QUOTED, 1)
    rest = F.regexp_extract(field, _QUOTED, 2)
    value = F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest))
    return F.when(~value.isNull() | field.isNull(), value).otherwise(field)


def split_fields(record: Column) -> Column:
    """Record text -> array of field values, quotes removed, missing tokens NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(SEPARATOR), record), F.lit(_FIELD), 1)
    values = F.transform(raw, _unquote)
    return F.transform(values, lambda v: F.when(~v.isin(schema.MISSING_TOKENS), v))


def file_headers(records: DataFrame) -> DataFrame:
    """One row per file: ``arquivo`` and ``colunas``, its trimmed, lower-cased header names."""
    names = F.split(_decode(F.col("conteudo")), SEPARATOR, -1)
    return records.where(F.col("linha") == 1).select(
        "arquivo",
        F.transform(names, lambda n: F.lower(strip_space(n))).alias("colunas"),
    ).dropDuplicates(["arquivo"])


def check_headers(headers: DataFrame, columns: list[str] = schema.RAW_COLUMNS) -> None:
    """Fail, naming the columns and a file, if any header lacks a required column.

    Only the (at most 23) missing names reach the driver, never the files.
    """
    wanted = F.array(*[F.lit(c) for c in columns])
    missing = (
        headers.select("arquivo", F.explode(F.array_except(wanted, F.col("colunas"))).alias("coluna"))
        .groupBy("coluna")
        .agg(F.min("arquivo").alias("arquivo"))
        .collect()
    )
    if missing:
        detail = ", ".join(f"{r['coluna']} (e.g. {r['arquivo']})" for r in sorted(missing))
        raise MissingColumnError(f"file header lacks required column(s): {detail}")


def decode_records(records: DataFrame, columns: list[str] = schema.RAW_COLUMNS, check: bool = True) -> DataFrame:
    """Raw records -> decoded feed rows: ``arquivo``, ``linha`` and the named text columns.

    Each non-header record is split into fields and matched to its file's
    header by name; short records give NULL for missing trailing fields and
    extra fields are ignored.  The header lookup is a skew-aware join on
    ``arquivo`` (one header row per file), so a very large file does not
    land in one task.
    """
    # One row per file, stored once: checked, counted and joined without
    # rescanning the records.
    headers = materialise(file_headers(records), "headers")
    if check:
        check_headers(headers, columns)
        headless = records.select("arquivo").distinct().join(headers, "arquivo", "left_anti").agg(F.count("*"), F.min("arquivo")).first()
        if headless[0]:
            raise MissingColumnError(f"{headless[0]} file(s) without a header record (e.g. {headless[1]})")
    positions = headers.select(
        "arquivo", *[F.array_position("colunas", c).alias(f"_pos_{c}") for c in columns]
    )
    body = records.where(F.col("linha") > 1).select(
        "arquivo", "linha", split_fields(_decode(F.col("conteudo"))).alias("_campos")
    )
    joined = lookup_join(body, positions, ["arquivo"], how="inner")
    return joined.select(
        "arquivo",
        "linha",
        *[
            F.when(F.col(f"_pos_{c}") > 0, F.try_element_at("_campos", F.col(f"_pos_{c}").cast("int"))).alias(c)
            for c in columns
        ],
    )

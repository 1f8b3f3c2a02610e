"""Text cleaning of free-text labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadstar import schema

# White space: Unicode white space plus the information separators
# U+001C..U+001F, which Python's str.strip and \s also treat as space.
# Spelt out as characters (for btrim) and as an explicit regular-expression
# class, which is much cheaper than a Unicode-property class.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE = r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
_SPACE_RUN = WHITE_SPACE + "+"
# Printable ASCII and Latin letters: no white space but the plain one among them.
_UNUSUAL = r"[^\x20-\x7E\xA1-\u024F]"


def null_if_missing(c: Column) -> Column:
    """NULL where the cell is one of the reader's missing-value tokens."""
    return F.when(~c.isin(schema.MISSING_TOKENS), c)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def normalize_text(c: Column) -> Column:
    """Trim, lower-case, collapse inner white space; null-like words -> NULL."""
    return null_if_null_word(collapse_space(c))


def collapse_space(c: Column) -> Column:
    """Trim, lower-case and collapse inner white space of a cell.

    Collapsing runs of white space to one space before trimming gives the
    same text as trimming first, and lets one regular expression pass do
    both.  Text of usual characters with single spaces needs no replacing.
    """
    uneven = c.contains("  ") | c.rlike(_UNUSUAL)
    even = F.when(uneven, F.regexp_replace(c, _SPACE_RUN, " ")).otherwise(c)
    return F.when(~c.isin(schema.MISSING_TOKENS), F.lower(F.trim(even)))


def null_if_null_word(t: Column) -> Column:
    """NULL where collapsed text is a null-like word."""
    return F.when(~t.isin(schema.NULL_WORDS), t)


def classify_occurrence_type(c: Column) -> Column:
    """Occurrence class of a raw cell (see :func:`occurrence_class`)."""
    return occurrence_class(normalize_text(c))


def occurrence_class(t: Column) -> Column:
    """Occurrence class of normalised text, by ordered, accent-sensitive substring rules.

    First match wins: NULL, then explicit "without victim" markers, then
    explicit "with victim" markers, then the loose word pairs; anything
    else keeps its normalised text.
    """
    without = t.contains("2 -") | t.contains("sem vítima") | t.contains("sem vitima")
    with_ = t.contains("3 -") | t.contains("com vítima") | t.contains("com vitima")
    return (
        F.when(t.isNull(), F.lit(schema.NOT_REPORTED))
        .when(without, F.lit(schema.OCCURRENCE_WITHOUT_VICTIM))
        .when(with_, F.lit(schema.OCCURRENCE_WITH_VICTIM))
        .when(t.contains("sem") & t.contains("vit"), F.lit(schema.OCCURRENCE_WITHOUT_VICTIM))
        .when(t.contains("com") & t.contains("vit"), F.lit(schema.OCCURRENCE_WITH_VICTIM))
        .otherwise(t)
    )


def canonicalize_accident_type(c: Column) -> Column:
    """Canonical accident type of a raw cell (see :func:`accident_type`)."""
    return accident_type(normalize_text(c))


def accident_type(t: Column) -> Column:
    """Canonical accident type of normalised text: fix spellings, repair quotes.

    The whole-value lookup runs before the quote repair, so a literally
    quoted label is not corrected.
    """
    fixes = F.create_map(*[F.lit(x) for kv in schema.ACCIDENT_TYPE_FIXES.items() for x in kv])
    fixed = F.coalesce(F.try_element_at(fixes, t), t)
    repaired = strip_space(F.btrim(F.replace(fixed, F.lit('""'), F.lit('"')), F.lit('"')))
    return F.when(t.isNull() | (repaired == ""), F.lit(schema.NOT_REPORTED)).otherwise(repaired)


def normalize_direction(c: Column) -> Column:
    """Normalised direction, "não informado" where missing."""
    return direction(normalize_text(c))


def direction(t: Column) -> Column:
    """Direction from normalised text, "não informado" where missing."""
    return F.coalesce(t, F.lit(schema.NOT_REPORTED))

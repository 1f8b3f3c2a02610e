"""Words of a text as Spark expressions, without Python on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_LETTERS = "".join(map(chr, [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_OTHER_SPACES = "".join(map(chr, range(0x09, 0x0E)))


def letter_words(text: Column) -> Column:
    """Words of letters and digits: A-Z lower-cased, non-ASCII letters kept as they are."""
    plain = F.translate(text, _UPPER + _BETWEEN_LETTERS, _LOWER + " " * len(_BETWEEN_LETTERS))
    return F.array_remove(F.split(plain, " "), "")


def spaced_words(text: Column) -> Column:
    """Words between white space (space, tab, line breaks), punctuation and case kept."""
    return F.array_remove(F.split(F.translate(text, _OTHER_SPACES, " " * len(_OTHER_SPACES)), " "), "")

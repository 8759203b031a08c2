"""Text comparison rules.

The results compare names and comments byte-exactly by default. ``LCASE_RTRIM`` mimics the usual
case-insensitive database collation: letter case and trailing spaces are ignored, while leading
spaces, tabs, accents and every other character still compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BINARY = "binary"
LCASE_RTRIM = "lcase_rtrim"
COLLATIONS = (BINARY, LCASE_RTRIM)


def check_collation(collation: str) -> str:
    if collation not in COLLATIONS:
        raise ValueError(f"unknown collation {collation!r}; expected one of {COLLATIONS}")
    return collation


def comparison_key(text: Column, collation: str = BINARY) -> Column:
    """The value two texts must share to compare equal under ``collation``."""
    if check_collation(collation) == BINARY:
        return text
    # Lower case writes a sigma at a word's end differently; both are one letter.
    return F.translate(F.lower(F.rtrim(text)), "ς", "σ")


def text_differs(text: Column, other: str, collation: str = BINARY) -> Column:
    """``text != other`` under ``collation``; NULL (so the row is dropped) when ``text`` is NULL."""
    return comparison_key(text, collation) != comparison_key(F.lit(other), collation)

"""Splitting texts into words, the same way for every operator.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. In UTF-8 these are exactly the separators of
``bytes.split()``, and ``bytes.lower()`` changes A-Z only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def lower_words(text: bytes | None) -> list[bytes]:
    """The words of UTF-8 ``text`` with A-Z in lower case; none for ``None``."""
    return text.lower().split() if text else []


def word_count(text: Column | str) -> Column:
    """Number of words as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")

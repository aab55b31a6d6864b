"""Column helpers for texts.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
SPACES = r"[\x20\x09-\x0D]+"


def whole(text: Column) -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """All words of a text in order; none for NULL."""
    return F.array_remove(F.split(whole(text), SPACES), "")


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and every other character unchanged."""
    return F.translate(whole(text), ASCII_UPPER, ASCII_LOWER)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))

"""Text features as built-in column expressions (no Python UDFs).

Two splitters are kept apart on purpose: ``word_count`` splits on the single
space character and keeps empty pieces ("a  b " has 4 pieces, "" has 1), while
``tokens`` splits on runs of any whitespace and drops empty pieces. Java's
``\\s`` misses the ASCII separators 0x1C-0x1F that Python treats as whitespace,
so the token pattern excludes them explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters that are not whitespace in the Unicode sense used by str.split().
TOKEN_PATTERN = r"(?U)[^\s\x1c-\x1f]+"

# A title such as " Mr." or " Dr.": a space, letters, then a full stop.
TITLE_PATTERN = r" ([A-Za-z]+)\."


def char_count(c: Column) -> Column:
    """Characters, spaces included."""
    return F.length(c)


def word_count(c: Column) -> Column:
    """Pieces after splitting on one space, empty pieces kept; null stays null."""
    return F.when(c.isNotNull(), F.size(F.split(c, " ", -1)))


def tokens(c: Column) -> Column:
    """Whitespace-separated tokens as an array."""
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)


def prefix_token_count(c: Column, prefix: str) -> Column:
    """Tokens starting with ``prefix`` (case-sensitive)."""
    return F.when(c.isNotNull(), F.size(F.filter(tokens(c), lambda t: t.startswith(prefix))))


def regex_first_group(c: Column, pattern: str, group: int = 1) -> Column:
    """First capture group of the first match, null when there is no match."""
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def title(c: Column) -> Column:
    return regex_first_group(c, TITLE_PATTERN)

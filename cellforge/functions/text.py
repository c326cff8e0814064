"""String helpers for delimited lines.

The delimiter is always a literal character, never a pattern: a pipe or a
dot splits exactly where it occurs.  Splitting keeps trailing empty fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_pattern(delimiter: str) -> str:
    """A Java regular expression matching ``delimiter`` literally."""
    return "\\Q" + delimiter.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_literal(col: Column, delimiter: str) -> Column:
    """Fields of a line split on a literal delimiter, empty fields kept."""
    return F.split(col, quote_pattern(delimiter), -1)


def first_field(col: Column, delimiter: str) -> Column:
    """Text before the first delimiter; the whole line if there is none."""
    return F.substring_index(col, delimiter, 1)


def strip_one_cr(col: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def header_text(qualifiers: list[str], delimiter: str) -> str:
    """The header line a dump of these columns starts with."""
    return delimiter.join(qualifiers)


def is_header(col: Column, qualifiers: list[str], delimiter: str) -> Column:
    """Whether a line equals the column names joined, ignoring case."""
    return F.lower(col) == F.lit(header_text(qualifiers, delimiter).lower())


"""Normalization of user-entered text for comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, lower, trim, upper

from ladle.functions import ColumnLike


def clean(text: ColumnLike) -> Column:
    """Trim and lowercase the text. Tabs, internal spaces and accents are preserved."""
    return lower(trim(text))


def clean_upper(text: ColumnLike) -> Column:
    """Trim and uppercase the text."""
    return upper(trim(text))


def is_blank(text: ColumnLike) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return coalesce(trim(text), lit("")) == ""


def full_name(first_name: ColumnLike, last_name: ColumnLike) -> Column:
    """Concatenate the first and last name with a space; null if either is null."""
    return concat(first_name, lit(" "), last_name)

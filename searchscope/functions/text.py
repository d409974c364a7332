"""Text rules: emptiness, email shape and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An email: characters that are neither '@' nor white space, '@', more such
# characters, a dot, and more such characters, anchored at both ends.  White
# space covers Unicode separators as well as ASCII space, tab and line breaks
# (including the next-line character U+0085).
EMAIL_PATTERN = r"\A[^@\s\p{Z}\x{85}]+@[^@\s\p{Z}\x{85}]+\.[^@\s\p{Z}\x{85}]+\z"


def is_blank(c: Column) -> Column:
    """Missing in the site's sense: null or zero characters (white space is present)."""
    return c.isNull() | (F.length(c) == 0)


def is_email(c: Column) -> Column:
    return c.rlike(EMAIL_PATTERN)


def code_points(c: Column) -> Column:
    """Length in Unicode code points (Spark counts characters, not UTF-16 units)."""
    return F.length(c)


def capitalise_first(c: Column) -> Column:
    """Upper-case the first character and keep the rest; null and empty unchanged."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 2147483647))


def nonempty(c: Column) -> Column:
    """The value unless it is null or empty."""
    return F.when(F.length(c) > 0, c)


def normalise_keyword(c: Column) -> Column:
    """Lower-case and trim leading/trailing white space, keeping inner text as is."""
    return F.lower(F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))

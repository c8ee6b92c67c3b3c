"""Text expressions for query logs: normalization, control-character flattening and previews.

All of them are native Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Block comments: shortest /* ... */ span, may cross lines, quotes and nesting ignored.
BLOCK_COMMENT = r"(?s)/\*.*?\*/"
# Line comments: from -- up to (not including) the next line feed.
LINE_COMMENT = r"--[^\n]*"
# Whitespace runs: Unicode white space (no-break space included) and the four separator controls.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"


def normalize_query_text(col: Column | str) -> Column:
    """Canonical form of a query text used to count alike queries together.

    Lower-cases, deletes block comments, then line comments, turns every whitespace run into one
    space and trims. A comment-only query becomes the empty string; NULL stays NULL.
    """
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    c = F.regexp_replace(c, BLOCK_COMMENT, "")
    c = F.regexp_replace(c, LINE_COMMENT, "")
    c = F.regexp_replace(c, WHITESPACE_RUN, " ")
    return F.trim(c)


def flatten_control_chars(col: Column | str) -> Column:
    """Each carriage return, line feed and tab becomes one space; runs are kept as they are."""
    return F.translate(F.col(col) if isinstance(col, str) else col, "\r\n\t", "   ")


def preview_text(col: Column | str, width: int = 100) -> Column:
    """Text longer than ``width`` characters is cut there and gains ``...``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit("..."))).otherwise(c)


def blank_to_null(col: Column | str) -> Column:
    """NULL for the empty string, the value otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "", F.lit(None)).otherwise(c)


def is_blank(col: Column | str) -> Column:
    """True when the value is NULL or the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == "")

"""Number parsing for shape catalogs and storage sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GIB = 1073741824


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_number(col: Column | str) -> Column:
    """The whole text read as a number (double), else NULL.

    ``'16'`` gives 16 and ``'0.1234567'`` all its digits; ``'16 GiB'`` and ``'8d'`` give NULL. The
    form is checked first, because a cast alone would accept suffixes such as ``d`` and words such as ``NaN``.
    """
    c = _col(col).cast("string")
    return F.when(c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), c.try_cast("double"))


def extract_quantity(col: Column | str, integer: bool = False) -> Column:
    """The first number inside text that carries units, as a double.

    With ``integer`` the first run of digits is taken (``'2.5 vCPUs'`` gives 2); otherwise the
    first run of digits and dots (``'0.213 GiB'`` gives 0.213, ``'1,536 GiB'`` gives 1). A run
    that is not a number, such as ``'1.2.3'``, and text without any run give NULL.
    """
    pattern = r"([0-9]+)" if integer else r"([0-9.]+)"
    return coerce_number(F.regexp_extract(_col(col), pattern, 1))


def truncate_toward_zero(col: Column | str) -> Column:
    """Drops the fraction of a double, moving toward zero, as a long."""
    c = _col(col)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))


def bytes_to_gib(col: Column | str) -> Column:
    """Bytes as GiB truncated toward zero to two decimals, as ``DECIMAL(20, 2)``.

    Truncation, not rounding: 1,073,741,823 bytes is 0.99 GiB, where a decimal cast gives 1.00.
    """
    hundredths = truncate_toward_zero(_col(col) * F.lit(100.0) / F.lit(float(GIB)))
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(20,2)")

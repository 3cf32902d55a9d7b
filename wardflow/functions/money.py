"""Money expressions on ``decimal(10,2)`` values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_money(x, scale: int = 2, precision: int = 10) -> Column:
    """Round half away from zero to ``scale`` places and store as ``decimal(precision, scale)``."""
    return F.round(_col(x), scale).cast(f"decimal({precision},{scale})")


def format_currency(x) -> Column:
    """Format as ``$1,234.50``: thousands commas, two decimals, no zero before the point.

    Zero prints as ``$.00``, a negative amount as ``-$5.00``, and amounts of a
    billion or more are printed in full.
    """
    v = _col(x)
    body = F.regexp_replace(F.format_number(F.abs(v), 2), r"^0\.", ".")
    return F.concat(F.when(v < 0, F.lit("-")).otherwise(F.lit("")), F.lit("$"), body)

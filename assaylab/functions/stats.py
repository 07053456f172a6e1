"""Null-safe statistical column expressions.

ANSI mode makes a plain division by zero raise, so every ratio here goes
through ``try_divide`` and states its own rule for an empty denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column, empty: float | None = 0.0) -> Column:
    """``num / den``, or ``empty`` when ``den`` is 0 or NULL."""
    out = F.try_divide(num.cast("double"), den.cast("double"))
    if empty is None:
        return F.when(den != 0, out)
    return F.when(den != 0, out).otherwise(F.lit(float(empty)))


def pearson_from_moments(n: Column, cov_pop: Column, var_x: Column, var_y: Column) -> Column:
    """Pearson r from population moments; NULL for fewer than two pairs or a constant side."""
    return F.when(
        (n >= 2) & (var_x > 0) & (var_y > 0),
        cov_pop / F.sqrt(var_x * var_y),
    )


def clamp_unit(c: Column) -> Column:
    """Clamp a correlation into [-1, 1] against rounding; NULL stays NULL.

    ``greatest`` and ``least`` skip NULL arguments, so the guard is needed:
    without it an undefined correlation would come out as -1.
    """
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(-1.0)), F.lit(1.0)))

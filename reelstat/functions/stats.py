"""Exact decimal sums and half-up rounded means of ratings.

Ratings are doubles such as 3.3 or 4.25.  A mean "as decimals" must not pick up
binary rounding noise, so sums run over a fixed-point decimal.  Its 17 decimal
places hold every double from 0.5 on as it is written, and its sums have room for
more than 10^12 ratings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_DECIMAL = "decimal(21,17)"


def exact_sum(rating: Column) -> Column:
    """Sum of ratings as a decimal; exact for every rating in the valid range."""
    return F.sum(rating.cast(RATING_DECIMAL))


def mean_half_up(total: Column, count: Column, places: int = 2) -> Column:
    """``total / count`` rounded half-up to ``places`` decimals, as a double.

    ``total`` is an :func:`exact_sum`.  The division keeps 24 decimals, far more
    than needed to decide the half-up rounding of any realistic count.
    """
    return F.round(total / count, places).cast("double")

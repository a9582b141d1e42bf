"""Spatial grid cells.

A cell is a pair of coordinates rounded to a fixed number of decimals; three
decimals give cells of about 110 m x 70 m at the latitude of a European city.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DECIMALS = 3


def grid_coordinate(value: Column | str, decimals: int = DEFAULT_DECIMALS) -> Column:
    """Round half away from zero on the value's shortest decimal form.

    Spark's ``round`` on a double works on the shortest decimal text of the
    value, so 52.2305 rounds to 52.231 although its binary value is slightly
    below the tie. NaN stays NaN.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.round(col, decimals)

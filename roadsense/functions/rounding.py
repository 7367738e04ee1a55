"""Half-to-even rounding on doubles.

``F.round`` rounds half away from zero and ``F.bround`` rounds the decimal
text of a double, so neither matches the array rounding used by the reports:
scale, round to the nearest integer with ties to even, scale back.
"""

from pyspark.sql import Column, functions as F


def round_even(col: Column | str, places: int = 0) -> Column:
    """Round ``col`` to ``places`` decimals, ties to even, as a double."""
    c = F.col(col) if isinstance(col, str) else col
    if places == 0:
        return F.rint(c)
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_int(col: Column | str) -> Column:
    """Round to the nearest integer, ties to even, as an int."""
    return round_even(col, 0).cast("int")

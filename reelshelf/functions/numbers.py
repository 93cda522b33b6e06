"""Counters, averages and percentages, computed without loss of precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelshelf.schemas import SCORE_TYPE


def parse_counter(text: Column) -> Column:
    """Parse a string of 1 to 9 ASCII digits as an integer; return null for anything else."""
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def exact_average(score: Column | str) -> Column:
    """Aggregate scores to the double nearest their mean. `avg` keeps only six decimal places."""
    scale_factor = 10**SCORE_TYPE.scale
    return F.try_divide(
        (F.sum(score) * scale_factor).cast("double"), F.count(score) * scale_factor
    )


def percentage(part: Column, total: Column) -> Column:
    """Return `100 * part / total` for counts, rounded half up to 2 places; null if `total` is 0."""
    part = part.cast("decimal(20,0)")
    total = total.cast("decimal(20,0)")
    numerator = part * 20_000 + total
    denominator = total * 2
    basis_points = F.try_divide(
        numerator - F.try_mod(numerator, denominator), denominator
    )
    return (basis_points / 100).cast("decimal(5,2)")

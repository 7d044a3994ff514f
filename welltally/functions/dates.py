"""Date expressions: elapsed calendar months and axis labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from welltally.functions.text import col_of


def elapsed_months(start: Column | str, end: Column | str) -> Column:
    """Calendar months from ``start`` to ``end`` with the fraction of the month
    measured in that month's real length, rounded half-even to a whole month.

    Let k be the largest integer with start + k months <= end (month ends
    clamped, as ``add_months`` does). The value is k plus the days from
    start + k months to end over the days from start + k months to
    start + k + 1 months. Negative when ``end`` precedes ``start``.
    Spark's ``months_between`` uses a 31-day month and rounds differently.
    """
    return F.bround(elapsed_months_exact(start, end), 0)


def elapsed_months_exact(start: Column | str, end: Column | str) -> Column:
    s, e = col_of(start), col_of(end)
    guess = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    k = F.when(F.add_months(s, guess) > e, guess - 1).otherwise(guess)
    anchor = F.add_months(s, k)
    following = F.add_months(s, k + 1)
    frac = F.datediff(e, anchor).cast("double") / F.datediff(following, anchor)
    return F.when(s.isNotNull() & e.isNotNull(), k.cast("double") + frac)


def month_label(c: Column | str) -> Column:
    """Axis label such as 'Jul-21'."""
    return F.date_format(col_of(c), "MMM-yy")


def year_label(c: Column | str) -> Column:
    """Axis label such as '2021'."""
    return F.date_format(col_of(c), "yyyy")

"""Business measures shared by the marts and dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.text import col_of

# Result words that mark a lab result as out of range, matched case-insensitively anywhere.
ABNORMAL_WORDS = ("abnormal", "high", "low", "critical")


def payment_rate(billed: str | Column, paid: str | Column) -> Column:
    """Paid as a percent of billed, rounded half up to 2 places.

    0 when billed is null, zero or negative; null when billed is positive and paid is null.
    """
    billed, paid = col_of(billed), col_of(paid)
    exact = F.try_divide(paid.cast("decimal(18,2)") * F.lit(100), billed.cast("decimal(18,2)"))
    return (
        F.when(billed > 0, F.round(exact, 2).cast("decimal(18,2)"))
        .otherwise(F.lit(0).cast("decimal(18,2)"))
    )


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """Unrounded ``part / whole * 100`` as a double when whole > 0, else 0; null part stays null."""
    part, whole = col_of(part), col_of(whole)
    return F.when(whole > 0, part.cast("double") / whole.cast("double") * F.lit(100.0)).otherwise(F.lit(0.0))


def abnormal_flag(result: str | Column) -> Column:
    """True if the result mentions an out-of-range word, false if it is 'normal', else null."""
    low = F.lower(col_of(result))
    hit = None
    for word in ABNORMAL_WORDS:
        cond = low.contains(word)
        hit = cond if hit is None else (hit | cond)
    return F.when(hit, F.lit(True)).when(low == F.lit("normal"), F.lit(False))

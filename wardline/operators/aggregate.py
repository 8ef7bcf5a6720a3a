"""Aggregations that need more than a single ``groupBy``.

``exact_median`` finds the exact middle value(s) of a numeric column without
gathering the column in one place: approximate percentiles cut the values into
ordered ranges, range counts locate the range holding the wanted rank, and the
search repeats inside that range until few enough distinct values remain to be
read in order. Repeated values are counted, not listed, so one very common
value costs one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of distinct values read back to the Spark driver at the last step.
MAX_DISTINCT_READ = 100_000
RANGES_PER_STEP = 512


def _bucket(v: Column, bounds: list[float]) -> Column:
    """Number of bounds <= v, via a balanced comparison tree."""

    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(v < F.lit(bounds[mid]), tree(lo, mid)).otherwise(tree(mid + 1, hi))

    return tree(0, len(bounds))


def value_at_rank(values: DataFrame, rank: int, col: str = "v", max_steps: int = 8) -> float:
    """The value at 0-based ``rank`` in ascending order of a non-null numeric column."""
    lo: float | None = None  # inclusive lower bound of the current range
    hi: float | None = None  # exclusive upper bound
    for _ in range(max_steps):
        sub = values
        if lo is not None:
            sub = sub.where(F.col(col) >= F.lit(lo))
        if hi is not None:
            sub = sub.where(F.col(col) < F.lit(hi))
        per_value = sub.groupBy(col).count()
        if per_value.count() <= MAX_DISTINCT_READ:
            break
        qs = [i / RANGES_PER_STEP for i in range(1, RANGES_PER_STEP)]
        bounds = sorted(set(sub.agg(F.percentile_approx(col, qs, 100_000)).first()[0]))
        counts = dict(sub.select(_bucket(F.col(col), bounds).alias("b")).groupBy("b").count().collect())
        seen = 0
        for b in range(len(bounds) + 1):
            if seen + counts.get(b, 0) > rank:
                break
            seen += counts.get(b, 0)
        rank -= seen
        lo = bounds[b - 1] if b > 0 else lo
        hi = bounds[b] if b < len(bounds) else hi
    else:
        raise RuntimeError(f"{max_steps} steps don't narrow {col} down enough")
    seen = 0
    for row in per_value.orderBy(col).toLocalIterator():
        seen += row["count"]
        if seen > rank:
            return row[col]
    raise ValueError("rank beyond the number of values")


def exact_median(df: DataFrame, col: str) -> float | None:
    """Exact median of the non-null values (mean of the two middle values for an even count)."""
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    n = values.count()
    if n == 0:
        return None
    lower = value_at_rank(values, (n - 1) // 2)
    upper = lower if n % 2 == 1 else value_at_rank(values, n // 2)
    return (lower + upper) / 2.0


def share_of_total(grouped: DataFrame, count_col: str, out_col: str = "share_percent") -> DataFrame:
    """Each group's percent of the column total (over a grouped, small result)."""
    from pyspark.sql import Window

    return grouped.withColumn(out_col, F.col(count_col) * F.lit(100.0) / F.sum(count_col).over(Window.partitionBy()))


def distinct_count_by(df: DataFrame, group_cols: list[str] | str, value_cols: list[str], name: str) -> DataFrame:
    """Per group, the number of distinct value tuples (nulls equal each other).

    Deduplicates on (group, values) first, spread by all columns, then counts
    per group with map-side partial counts, so one huge group is never
    gathered into one task.
    """
    groups = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    return df.select(*groups, *value_cols).distinct().groupBy(*groups).agg(F.count(F.lit(1)).alias(name))

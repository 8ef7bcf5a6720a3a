"""Surrogate keys.

``dense_keys`` numbers rows 1..n in the order of one or more text columns
without funnelling the table through one task: a large table is written once,
dealt to tasks by ranges of its keys and sorted in each. A row's number is its
place in its range plus the rows of the ranges before it, and only these row
counts are summed up in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.hashing import row_digest
from wardline.functions.text import col_of
from wardline.session import staged

# Rows numbered by one task, on average; the number of tasks grows with the table.
ROWS_PER_BUCKET = 200_000


def sort_key(cols: Sequence[str | Column]) -> Column:
    """Order-preserving text encoding of several text columns, nulls first.

    Comparing two encodings as binary strings gives the same answer as
    comparing the tuples column by column, ascending with nulls first.
    """
    parts = []
    for c in cols:
        c = col_of(c).cast("string")
        escaped = F.replace(c, F.lit("\x00"), F.lit("\x00\x01"))
        parts.append(F.when(c.isNull(), F.lit("\x00")).otherwise(F.concat(F.lit("\x01"), escaped, F.lit("\x00\x00"))))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def dense_keys(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    key_col: str,
    start: int = 0,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    row_bound: int | None = None,
) -> DataFrame:
    """Add ``key_col`` = start + 1..n in the order of ``order_cols`` (ascending, nulls first).

    ``row_bound`` is an upper bound on the rows of ``df`` known to the caller
    (for example the row count of the files it was derived from); a bound
    within one bucket saves counting the table first.
    """
    if row_bound is None or row_bound > rows_per_bucket:
        df = staged(df, "unnumbered")
        row_bound = df.count()
    sorted_by = F.col("__sort_key")
    df = df.withColumn("__sort_key", sort_key(order_cols))
    if row_bound <= rows_per_bucket:
        place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(sorted_by))
        return df.withColumn(key_col, (F.lit(start) + place).cast("bigint")).drop("__sort_key")
    ranges = -(-row_bound // rows_per_bucket)
    # written again, as another reading of the same rows could deal them to other ranges
    df = staged(df.repartitionByRange(ranges, sorted_by).sortWithinPartitions(sorted_by).withColumn(
        "__place", F.monotonically_increasing_id()).drop("__sort_key"), "numbered")
    # the place holds the range in its upper bits and the row's place in it in the 33 lower ones
    own = F.shiftright("__place", 33).alias("__range")
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(own).count().select("__range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    numbered = df.withColumn("__range", own).join(F.broadcast(offsets), "__range")  # one row for each range
    place = F.col("__before") + F.col("__place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return numbered.withColumn(key_col, (F.lit(start) + place).cast("bigint")).drop("__range", "__before", "__place")


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest existing key, 0 for an empty table (the start for continuing keys)."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value or 0)


def hash_key(cols: Sequence[str | Column]) -> Column:
    """Order-free surrogate key: a digest of the natural key columns."""
    return row_digest(cols)

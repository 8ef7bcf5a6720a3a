"""Row selection: latest version per key, incremental marks, time windows, slices."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.text import col_of


def first_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each group under ``order``.

    Planned as a window with a group limit, so each map task forwards at most
    one row per group before the shuffle: a hot group cannot swamp one task.
    """
    rn = "__first_rn"
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def head_rows(df: DataFrame, n: int, run_col: str = "run_date", pos_col: str = "line_no") -> DataFrame:
    """The first ``n`` rows of each delivery in file order, numbered from 1 in ``position``.

    As in ``first_per_group``, map tasks forward no more than ``n`` rows per delivery.
    """
    w = Window.partitionBy(run_col).orderBy(F.col(pos_col).asc())
    return df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], run_col: str = "run_date", pos_col: str = "line_no"
) -> DataFrame:
    """The row from the latest delivery of each key, first in file order within it."""
    return first_per_group(df, key_cols, [F.col(run_col).desc(), F.col(pos_col).asc()])


def high_water_mark(source: DataFrame, target: DataFrame, ts_col: str) -> DataFrame:
    """Source rows strictly newer than the newest ``ts_col`` already in the target.

    An empty target has no mark, and then every source row passes.
    """
    mark = target.agg(F.max(ts_col)).first()[0]
    if mark is None:
        return source
    return source.where(F.col(ts_col) > F.lit(mark))


def trailing_days(df: DataFrame, date_col: str, as_of: dt.date, days: int) -> DataFrame:
    """Rows whose date is on or after ``as_of - days``; there is no upper bound."""
    return df.where(F.col(date_col) >= F.date_sub(F.lit(as_of), days))


def slice_rows(
    df: DataFrame,
    date_col: str | None = None,
    date_range: tuple[dt.date, dt.date] | None = None,
    **members: Sequence[str] | None,
) -> DataFrame:
    """Optional dashboard slices: an inclusive date range and value lists per column.

    A slice left as ``None`` filters nothing.
    """
    if date_range is not None and date_col is not None:
        lo, hi = date_range
        df = df.where(F.col(date_col).between(F.lit(lo), F.lit(hi)))
    for column, values in members.items():
        if values is not None:
            df = df.where(col_of(column).isin(*values))
    return df

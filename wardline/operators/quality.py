"""Data-quality checks as DataFrame jobs.

Row-level checks (not null, range, pattern, accepted values) are expressions:
a whole suite over one table, with a unique key if it has one, is evaluated in
a single pass and then unpivoted into one result row per check. Other checks
that need grouping (orphans, further unique columns) each cost one shuffle and
aggregate map-side before it.

Every result row has the same shape: table, check, column, element_count,
unexpected_count, unexpected_percent, success. Value checks ignore nulls, and
their percent is over non-null values; not-null checks count every row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import sql_name, sql_text

RESULT_SCHEMA = (
    "table_name string, check_name string, column_name string, element_count bigint, "
    "unexpected_count bigint, unexpected_percent double, success boolean"
)


@dataclass(frozen=True, eq=False)
class RowCheck:
    """A check decided row by row: which rows count, and which of them fail."""

    check_name: str
    column: str
    counted: Column
    failed: Column
    mostly: float = 1.0


def not_null(column: str) -> RowCheck:
    return RowCheck("not_null", column, F.expr("true"), F.expr(f"{sql_name(column)} IS NULL"))


def in_range(column: str, lo=None, hi=None, mostly: float = 1.0) -> RowCheck:
    c = F.col(column)
    outside = F.lit(False)
    if lo is not None:
        outside = outside | (c < F.lit(lo))
    if hi is not None:
        outside = outside | (c > F.lit(hi))
    return RowCheck("range", column, c.isNotNull(), outside, mostly)


def matches(column: str, pattern: str) -> RowCheck:
    c = sql_name(column)
    return RowCheck("regex", column, F.expr(f"{c} IS NOT NULL"), F.expr(f"NOT {c} RLIKE {sql_text(pattern)}"))


def accepted_values(column: str, values: Sequence[str]) -> RowCheck:
    c = F.col(column)
    return RowCheck("accepted_values", column, c.isNotNull(), ~c.isin(*values))


def predicate(name: str, failed: Column, column: str = "") -> RowCheck:
    """A user-written row predicate: rows where ``failed`` is true fail."""
    return RowCheck(name, column, F.lit(True), F.coalesce(failed, F.lit(False)))


def run_row_checks(
    df: DataFrame, table: str, checks: Sequence[RowCheck], group_cols: Sequence[str] = (), unique: str | None = None
) -> DataFrame:
    """Evaluate all checks in one pass; one result row per check (and group).

    With a ``unique`` column, rows are counted per value first, and one more result row tells how many
    rows share their value with another row (nulls ignored).
    """
    flags, counts, results = [], [], []
    for i, ch in enumerate(checks):
        flags += [ch.counted.alias(f"__c{i}"), ch.failed.alias(f"__f{i}")]
        counts += [(f"__e{i}", f"__c{i}"), (f"__u{i}", f"__c{i} AND __f{i}")]
        results.append((ch.check_name, ch.column, f"__e{i}", f"__u{i}", ch.mostly))
    rows = df.select(*group_cols, *([F.col(unique).alias("__value")] if unique else []), *flags)
    totals = [F.expr(f"count_if({condition}) AS {name}") for name, condition in counts]
    if unique:
        rows = rows.groupBy(*group_cols, "__value").agg(F.expr("count(1) AS __n"), *totals)
        present = "__value IS NOT NULL"
        totals = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name, _ in counts] + [
            F.expr(f"coalesce(sum(__n) FILTER (WHERE {present}), 0) AS __present"),
            F.expr(f"coalesce(sum(__n) FILTER (WHERE {present} AND __n > 1), 0) AS __repeated")]
        results.append(("unique", unique, "__present", "__repeated", 1.0))
    values = ", ".join(
        f"{sql_text(table)}, {sql_text(name)}, {sql_text(column)}, {counted}, {failed}, {float(mostly)!r}D"
        for name, column, counted, failed, mostly in results)
    out = rows.groupBy(*group_cols).agg(*totals).select(*group_cols, F.expr(
        f"stack({len(results)}, {values}) AS (table_name, check_name, column_name, element_count, unexpected_count, __mostly)"))
    return out.selectExpr(
        *map(sql_name, group_cols), "table_name", "check_name", "column_name", "element_count", "unexpected_count",
        "if(element_count > 0, unexpected_count * 100.0D / element_count, 0.0D) AS unexpected_percent",
        "if(element_count > 0, 1.0D - unexpected_count / element_count >= __mostly, true) AS success",
    )


def unique_check(df: DataFrame, table: str, column: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Repeated values of one column (nulls ignored): rows in repeated groups and the groups.

    Returns table_name, column_name, element_count, unexpected_rows,
    duplicate_groups, success (per group when ``group_cols`` are given).
    """
    per_value = df.where(F.col(column).isNotNull()).groupBy(*group_cols, column).agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy(*group_cols).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("element_count"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("unexpected_rows"),
        F.count_if(F.col("n") > 1).alias("duplicate_groups"),
    ).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*",
        (F.col("duplicate_groups") == 0).alias("success"),
    )


@dataclass(frozen=True)
class Relationship:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def orphan_count(child: DataFrame, parent: DataFrame, rel: Relationship) -> DataFrame:
    """Child rows whose non-null key appears in no parent row, as one result row."""
    keys = parent.select(F.col(rel.parent_column).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    orphans = (
        child.select(F.col(rel.child_column).alias("__k"))
        .where(F.col("__k").isNotNull())
        .join(keys, "__k", "left_anti")
    )
    return orphans.agg(F.count(F.lit(1)).alias("orphan_rows")).select(
        F.lit(rel.child_table).alias("child_table"),
        F.lit(rel.child_column).alias("child_column"),
        F.lit(rel.parent_table).alias("parent_table"),
        F.lit(rel.parent_column).alias("parent_column"),
        "orphan_rows",
        (F.col("orphan_rows") == 0).alias("success"),
    )


def failing_rows(df: DataFrame, checks: Sequence[RowCheck], keep: Sequence[str]) -> DataFrame:
    """One row per (row, failed check): the ``keep`` columns plus ``check_name``.

    A row failing nothing is absent; a row failing several checks appears once
    per failed check.
    """
    names = F.array_compact(
        F.array(*[F.when(F.coalesce(ch.failed, F.lit(False)), F.lit(ch.check_name)) for ch in checks])
    )
    return df.select(*keep, F.explode(names).alias("check_name"))


def store_failures(failures: DataFrame, path: str) -> None:
    """Write failing rows as Parquet, one folder per check name."""
    failures.write.mode("overwrite").partitionBy("check_name").parquet(path)


@dataclass(frozen=True, eq=False)
class Suite:
    """A named set of checks bound to one table."""

    name: str
    table: str
    row_checks: tuple[RowCheck, ...] = ()
    unique_columns: tuple[str, ...] = ()
    ordered_columns: tuple[str, ...] | None = None
    layer: str = "silver"
    extra: dict = field(default_factory=dict)


def run_suite(df: DataFrame, suite: Suite) -> DataFrame:
    """All checks of a suite on one table as result rows (schema in ``RESULT_SCHEMA``)."""
    spark = df.sparkSession
    parts = []
    if suite.ordered_columns is not None:
        ok = list(df.columns) == list(suite.ordered_columns)
        parts.append(
            spark.createDataFrame(
                [(suite.table, "column_order", "", 1, 0 if ok else 1, 0.0 if ok else 100.0, ok)], RESULT_SCHEMA
            )
        )
    present = [c for c in suite.row_checks if c.column in df.columns or c.column == ""]
    missing = [c for c in suite.row_checks if c not in present]
    if missing:
        parts.append(
            spark.createDataFrame(
                [(suite.table, f"{c.check_name}", c.column, 0, 1, 100.0, False) for c in missing], RESULT_SCHEMA
            )
        )
    if present or suite.unique_columns:
        parts.append(run_row_checks(df, suite.table, present, unique=next(iter(suite.unique_columns), None)))
    for col in suite.unique_columns[1:]:
        parts.append(run_row_checks(df, suite.table, (), unique=col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

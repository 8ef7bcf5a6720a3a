"""Spec-driven cleansing of raw text extracts.

Each operator takes and returns a DataFrame and touches only the columns it is
given; a column named by a spec but absent from the data is skipped. The whole
chain is narrow (no shuffle) except the deduplication step, so a table is
cleansed in one pass over its files plus one exchange on the key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.hashing import row_digest
from wardline.functions.parse import parse_decimal, parse_dmy_date, parse_integer
from wardline.functions.text import clean_text
from wardline.operators.select import first_per_group


@dataclass(frozen=True)
class TableSpec:
    """How to cleanse one extract.

    columns: source columns in extract order. keys: the declared business key.
    dates / integers / decimals: typed columns; every other column is text.
    fills: constant per column for values still missing after cleaning.
    """

    name: str
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    dates: tuple[str, ...] = ()
    integers: tuple[str, ...] = ()
    decimals: tuple[str, ...] = ()
    fills: Mapping[str, str] = field(default_factory=dict)

    @property
    def typed(self) -> tuple[str, ...]:
        return self.dates + self.integers + self.decimals

    @property
    def text(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.typed)


def _present(df: DataFrame, cols: Sequence[str]) -> list[str]:
    have = set(df.columns)
    return [c for c in cols if c in have]


def standardize_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Day-month-year text to dates; anything else becomes null."""
    return df.withColumns({c: parse_dmy_date(c) for c in _present(df, cols)})


def clean_strings(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing-value tokens to null, edge white space stripped."""
    return df.withColumns({c: clean_text(c) for c in _present(df, cols)})


def coerce_integers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Number text truncated toward zero to bigint; invalid becomes null."""
    return df.withColumns({c: parse_integer(c) for c in _present(df, cols)})


def coerce_decimals(df: DataFrame, cols: Sequence[str], scale: int = 2) -> DataFrame:
    """Number text rounded half up to ``scale`` places; invalid becomes null."""
    return df.withColumns({c: parse_decimal(c, scale) for c in _present(df, cols)})


def fill_missing(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a constant per column. A ``None`` value means keep the null."""
    todo = {c: v for c, v in fills.items() if v is not None and c in set(df.columns)}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in todo.items()})


def timestamps_to_dates(df: DataFrame, session_zone: str = "UTC") -> DataFrame:
    """Replace every timestamp column by its calendar date in UTC; other columns unchanged."""
    out = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            wall = F.convert_timezone(F.lit(session_zone), F.lit("UTC"), F.col(f.name).cast("timestamp_ntz"))
            out[f.name] = F.to_date(wall)
        elif isinstance(f.dataType, T.TimestampNTZType):
            out[f.name] = F.to_date(F.col(f.name))
    return df.withColumns(out)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of the columns is null."""
    return df.dropna(subset=_present(df, cols)) if _present(df, cols) else df


def null_like_key(c: str | Column) -> Column:
    """A cleaned key for grouping: null and the empty string are one null key."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit(""))


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    keep: str = "first",
    within: Sequence[str] = ("run_date",),
    order_col: str = "line_no",
) -> DataFrame:
    """Remove repeated keys within each delivery.

    keep='first' / 'last' keeps the lowest / highest ``order_col`` of each key;
    keep='none' drops every row of a key that occurs more than once. Keys are
    compared after cleaning, with null and empty text as one null key. No keys,
    or a key column absent from the data, leaves the table unchanged.
    """
    keys = list(keys)
    if not keys or any(k not in df.columns for k in keys):
        return df
    group = [c for c in within if c in df.columns]
    key_exprs = [null_like_key(k).alias(f"__k{i}") for i, k in enumerate(keys)]
    key_names = [f"__k{i}" for i in range(len(keys))]
    tagged = df.select("*", *key_exprs)
    if keep in ("first", "last"):
        order = F.col(order_col).asc() if keep == "first" else F.col(order_col).desc()
        out = first_per_group(tagged, group + key_names, [order])
    elif keep == "none":
        # Aggregate (partial per map task) instead of a window: a hot key is
        # collapsed before the shuffle and never lands in one task whole.
        cols = df.columns
        out = (
            tagged.groupBy(*group, *key_names)
            .agg(F.count(F.lit(1)).alias("__n"), F.any_value(F.struct(*cols)).alias("__row"))
            .where(F.col("__n") == 1)
            .select("__row.*")
        )
        return out
    else:
        raise ValueError(f"keep must be 'first', 'last' or 'none', not {keep!r}")
    return out.drop(*key_names)


def source_file_name(table: str, run_col: str = "run_date") -> Column:
    """``<yyyy-mm-dd>_<table>.csv`` for the row's delivery."""
    return F.concat(F.date_format(F.col(run_col), "yyyy-MM-dd"), F.lit(f"_{table}.csv"))


def audit_columns(
    df: DataFrame, hash_cols: Sequence[str], source_file: Column, load_timestamp: dt.datetime
) -> DataFrame:
    """Append load_timestamp (one value per load), source_file and record_hash."""
    return df.withColumns(
        {
            "source_file": source_file,
            "load_timestamp": F.lit(load_timestamp).cast("timestamp"),
            "record_hash": row_digest(_present(df, hash_cols)),
        }
    )


def type_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Dates, then text and numbers, as the spec types them (no fills, no dedup)."""
    typed = {c: parse_dmy_date for c in spec.dates} | {c: clean_text for c in spec.text}
    typed |= {c: parse_integer for c in spec.integers} | {c: parse_decimal for c in spec.decimals}
    return df.withColumns({c: typed[c](c) for c in _present(df, list(typed))})


def cleanse_table(
    df: DataFrame,
    spec: TableSpec,
    load_timestamp: dt.datetime,
    keep: str = "first",
    run_col: str = "run_date",
    order_col: str = "line_no",
) -> DataFrame:
    """Apply a spec in fixed order: dates, types, missing values, dedup, audit.

    Deduplication is per delivery (``run_col``), so the result holds one typed
    snapshot per run date.
    """
    df = type_columns(df, spec)
    df = fill_missing(df, spec.fills)
    df = deduplicate(df, spec.keys, keep=keep, within=(run_col,), order_col=order_col)
    cols = _present(df, spec.columns)
    df = df.select(*cols, run_col)
    return audit_columns(df, cols, source_file_name(spec.name, run_col), load_timestamp)


def cleanse_stats(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Per typed column: present values and how many of them failed to parse.

    One aggregate pass over the table, unpivoted into one row per column.
    """
    names = _present(raw, spec.typed)
    joined = raw.select(
        *[raw[c].alias(f"__raw_{c}") for c in names],
        *[_parsed(c, spec).alias(f"__typed_{c}") for c in names],
    )
    aggs = []
    for c in names:
        present = F.nullif(clean_text(f"__raw_{c}"), F.lit("")).isNotNull()
        aggs.append(F.count_if(present).alias(f"p_{c}"))
        aggs.append(F.count_if(present & F.col(f"__typed_{c}").isNull()).alias(f"f_{c}"))
    if not names:
        return raw.sparkSession.createDataFrame([], "column_name string, values_present bigint, parse_failures bigint")
    totals = joined.agg(*aggs)
    pairs = ", ".join(f"'{c}', p_{c}, f_{c}" for c in names)
    return totals.selectExpr(f"stack({len(names)}, {pairs}) as (column_name, values_present, parse_failures)")


def _parsed(c: str, spec: TableSpec) -> Column:
    if c in spec.dates:
        return parse_dmy_date(c)
    if c in spec.integers:
        return parse_integer(c)
    return parse_decimal(c)

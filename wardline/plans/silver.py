"""Cleaned views of the landed extracts, as the marts consume them.

``typed`` cleans and types every row (repeats included); ``latest`` keeps one
row per business key from the latest delivery, first in file order; and
``per_run`` is the silver snapshot rule: first row per key within each run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import clean_key, clean_text
from wardline.operators.cleanse import TableSpec, deduplicate, fill_missing, type_columns
from wardline.operators.select import latest_per_key


def typed(raw: DataFrame, spec: TableSpec, fills: bool = True) -> DataFrame:
    """Every row cleaned and typed by its spec; fills applied unless ``fills`` is false."""
    df = type_columns(raw, spec)
    return fill_missing(df, spec.fills) if fills else df


def with_keys(df: DataFrame, key_cols: Sequence[str], drop_null: bool = True) -> DataFrame:
    """Key columns as clean keys (null-like is null); rows with a null key dropped if asked."""
    df = df.withColumns({k: F.nullif(F.col(k), F.lit("")) for k in key_cols})
    if drop_null:
        for k in key_cols:
            df = df.where(F.col(k).isNotNull())
    return df


def latest(raw: DataFrame, spec: TableSpec, key_cols: Sequence[str] | None = None, fills: bool = True) -> DataFrame:
    """One row per non-null business key from its latest run, lowest line_no within it."""
    keys = list(key_cols or spec.keys)
    return latest_per_key(with_keys(typed(raw, spec, fills), keys), keys)


def per_run(raw: DataFrame, spec: TableSpec, fills: bool = True) -> DataFrame:
    """First row by line_no per (run_date, declared key); null-like keys form one key."""
    return deduplicate(typed(raw, spec, fills), spec.keys, keep="first")


def event_rows(raw: DataFrame, key_cols: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Event keys (cleaned text, nulls kept) plus extra raw columns, every row."""
    return raw.select(*[clean_text(k).alias(k) for k in key_cols], *extra, "run_date", "line_no")


def raw_key(c: str):
    """Stripped key text with null tokens and empty text as null."""
    return clean_key(c)

"""Keyed merges into published tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert_by_key(target: DataFrame | None, batch: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Batch rows replace target rows with the same key; other target rows stay.

    The batch must hold at most one row per key and the target's columns in the
    same order; a schema change is an error, not a silent widening.
    """
    if target is None:
        return batch
    if list(target.columns) != list(batch.columns):
        raise ValueError(f"batch columns {batch.columns} differ from target columns {target.columns}")
    keys = batch.select(*key_cols)
    return target.join(keys, list(key_cols), "left_anti").unionByName(batch)


def insert_missing(target: DataFrame, batch: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add batch rows whose key is not yet in the target; existing rows never change."""
    new = batch.join(target.select(*key_cols), list(key_cols), "left_anti")
    return target.unionByName(new.select(*target.columns))

"""Slowly changing dimensions.

Two ways to reach the same type-2 table:

* ``scd2_versions`` derives every version from a full history in one pass
  (window over each entity's snapshots), for rebuilds and back-fills;
* ``scd2_merge`` applies one new snapshot to an existing dimension, the daily
  incremental step: new entities open a version, changed ones close the
  current version and open another, unchanged and absent ones are untouched.

Both compare a digest of the tracked columns, so "changed" means any tracked
value differs, with null equal to null. Keys: versions opened by one snapshot
are numbered after all earlier keys, in business-key order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.hashing import row_digest
from wardline.operators.keys import dense_keys, max_key

STATE = "record_hash"


@dataclass(frozen=True)
class Scd2Columns:
    surrogate: str
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    current: str = "is_current"


def scd2_versions(
    records: DataFrame,
    key_cols: Sequence[str],
    tracked_cols: Sequence[str],
    date_col: str,
    cols: Scd2Columns,
    row_bound: int | None = None,
) -> DataFrame:
    """All versions from a history of at most one record per (entity, date).

    A record opens a version when its tracked values differ from the entity's
    previous record (or it has none). A version is valid from its record's date
    until the next version of the entity opens; the last one is current.
    """
    w = Window.partitionBy(*key_cols).orderBy(date_col)
    opened = (
        records.withColumn(STATE, row_digest(tracked_cols))
        .withColumn("__prev", F.lag(STATE).over(w))
        .where(F.col("__prev").isNull() | (F.col("__prev") != F.col(STATE)))
        .drop("__prev")
    )
    versions = (
        opened.withColumn(cols.valid_from, F.col(date_col))
        .withColumn(cols.valid_to, F.lead(date_col).over(w))
        .withColumn(cols.current, F.col(cols.valid_to).isNull())
    )
    return dense_keys(
        versions, [F.col(cols.valid_from).cast("string"), *key_cols], cols.surrogate, row_bound=row_bound
    )


@dataclass(frozen=True)
class MergeResult:
    dimension: DataFrame
    changes: DataFrame  # one row per incoming entity: key columns + change_type


def change_detection(current: DataFrame, incoming: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Label each incoming entity new, changed or unchanged against the current version.

    Both inputs carry ``record_hash``; ``current`` holds only current versions.
    """
    cur = current.select(*key_cols, F.col(STATE).alias("__cur_state"))
    return incoming.join(cur, list(key_cols), "left").withColumn(
        "change_type",
        F.when(F.col("__cur_state").isNull(), F.lit("new"))
        .when(F.col("__cur_state") != F.col(STATE), F.lit("changed"))
        .otherwise(F.lit("unchanged")),
    ).drop("__cur_state")


def scd2_merge(
    dimension: DataFrame | None,
    snapshot: DataFrame,
    snapshot_date: dt.date,
    key_cols: Sequence[str],
    tracked_cols: Sequence[str],
    cols: Scd2Columns,
    row_bound: int | None = None,
) -> MergeResult:
    """Apply one snapshot (one row per entity) to a type-2 dimension.

    Closed versions are never read, so they never change; entities missing from
    the snapshot keep their current version (there are no deletes).
    """
    incoming = snapshot.withColumn(STATE, row_digest(tracked_cols))
    out_cols = [cols.surrogate, *snapshot.columns, cols.valid_from, cols.valid_to, cols.current, STATE]
    if dimension is None:
        empty = incoming.limit(0).select(
            F.lit(None).cast("bigint").alias(cols.surrogate),
            *snapshot.columns,
            F.lit(None).cast("date").alias(cols.valid_from),
            F.lit(None).cast("date").alias(cols.valid_to),
            F.lit(None).cast("boolean").alias(cols.current),
            STATE,
        )
        dimension = empty
    current = dimension.where(F.col(cols.current))
    labelled = change_detection(current, incoming, key_cols)
    opens = labelled.where(F.col("change_type") != "unchanged").drop("change_type")
    opens = opens.select(
        *snapshot.columns,
        F.lit(snapshot_date).cast("date").alias(cols.valid_from),
        F.lit(None).cast("date").alias(cols.valid_to),
        F.lit(True).alias(cols.current),
        STATE,
    )
    opens = dense_keys(
        opens, list(key_cols), cols.surrogate, start=max_key(dimension, cols.surrogate), row_bound=row_bound
    )
    closing = (
        current.join(labelled.where(F.col("change_type") == "changed").select(*key_cols), list(key_cols), "left_semi")
        .select(cols.surrogate)
        .withColumn("__close", F.lit(True))
    )
    kept = dimension.join(closing, cols.surrogate, "left").select(
        *[c for c in out_cols if c not in (cols.valid_to, cols.current)],
        F.when(F.col("__close"), F.lit(snapshot_date).cast("date")).otherwise(F.col(cols.valid_to)).alias(cols.valid_to),
        F.when(F.col("__close"), F.lit(False)).otherwise(F.col(cols.current)).alias(cols.current),
    )
    merged = kept.select(*out_cols).unionByName(opens.select(*out_cols))
    return MergeResult(merged, labelled.select(*key_cols, "change_type"))


def type1_merge(
    existing: DataFrame | None,
    incoming: DataFrame,
    key_cols: Sequence[str],
    surrogate: str,
    row_bound: int | None = None,
    start: int | None = None,
) -> DataFrame:
    """Type-1 dimension: incoming rows overwrite attributes, keys are stable.

    Known entities keep their surrogate key, new ones continue after the
    maximum in business-key order, entities not delivered again stay as they were.
    A null in a key matches a null. ``start`` is the largest key given out so far,
    for an ``existing`` that is only a part of the table.
    """
    if existing is None:
        return dense_keys(incoming, list(key_cols), surrogate, row_bound=row_bound)
    def same(other: DataFrame) -> Column:
        return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(other[f"__{k}"]) for k in key_cols])

    known = existing.select(*[F.col(k).alias(f"__{k}") for k in key_cols], surrogate)
    delivered = incoming.select(*[F.col(k).alias(f"__{k}") for k in key_cols])
    cols = [surrogate, *incoming.columns]
    matched = incoming.join(known, same(known), "inner").select(*cols)
    new = incoming.join(known, same(known), "left_anti")
    start = max_key(existing, surrogate) if start is None else start
    new = dense_keys(new, list(key_cols), surrogate, start=start, row_bound=row_bound)
    untouched = existing.join(delivered, same(delivered), "left_anti")
    return matched.unionByName(new.select(*cols)).unionByName(untouched.select(*cols))


def scd2_from_history(records: DataFrame, key_cols: Sequence[str], date_col: str) -> DataFrame:
    """One version per history record: valid until the entity's next record.

    The expiry of the last record is 9999-12-31 and only it is current; records
    with unchanged values still give separate versions.
    """
    w = Window.partitionBy(*key_cols).orderBy(date_col)
    nxt = F.lead(date_col).over(w)
    return records.withColumn("effective_date", F.col(date_col)).withColumn(
        "expiry_date", F.coalesce(nxt, F.lit(dt.date(9999, 12, 31)))
    ).withColumn("is_current", nxt.isNull())

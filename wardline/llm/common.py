"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wardline.session import fresh_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back, which cuts its lineage."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def gathered(batches: Iterable[pa.RecordBatch], names: list[str]) -> dict[str, np.ndarray]:
    """The columns ``names`` of all batches of a partition as arrays; empty for no batch."""
    parts = list(batches)
    return {name: np.concatenate([part[name].to_numpy(zero_copy_only=False) for part in parts])
            if parts else np.empty(0, np.int64) for name in names}


def vector_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of vectors of one length as the rows of a matrix."""
    flat = (vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors).flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(vectors), len(flat) // max(len(vectors), 1))


def group_labels(left: np.ndarray, right: np.ndarray, many: int) -> np.ndarray:
    """For each of ``many`` numbered nodes the smallest that the links (left, right) reach."""
    label = np.arange(many)
    while True:
        low = np.minimum(label[left], label[right])
        after = label.copy()
        for side in (left, right):
            np.minimum.at(after, label[side], low)
            np.minimum.at(after, side, low)
        after = after[after]
        if np.array_equal(after, label):
            return label
        label = after


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect what the links (a, b) connect: each node with its group's smallest."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    label = group_labels(at[: len(a)], at[len(a):], len(nodes))
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def connected_components(links: DataFrame) -> DataFrame:
    """Groups of the graph with the links (a, b), both long: columns ``node`` and ``component``.

    ``component`` is the smallest node that links reach. Nodes without a link to another node are
    left out. Alternates large-star and small-star steps, so the number of passes grows with the
    logarithm of the longest chain, and no pass gathers a group in one task.
    """
    def star(edges: DataFrame) -> DataFrame:
        return edges.where("a <> b").distinct()

    def digest(edges: DataFrame):
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    edges = saved(star(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    before = digest(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = saved(both.groupBy("a").agg(F.min("b").alias("low")), "low")
        large = saved(star(
            both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        ), "large")
        low = saved(large.groupBy("a").agg(F.min("b").alias("low")), "low")
        edges = saved(star(
            large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .union(low)
        ), "links")
        now = digest(edges)
        if now == before:
            break
        before = now
    lows = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(lows)


def smallest_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component_id`` for nodes (node, smallest) under the links (a, b).

    ``smallest`` is the smallest id of the rows that a node stands for, and ``component_id`` the
    smallest among all nodes that links reach; nulls are passed over.
    """
    groups = saved(connected_components(links), "groups")
    member = nodes.join(groups, "node", "left").select("node", "smallest", F.coalesce("component", "node").alias("group"))
    ids = saved(member.groupBy("group").agg(F.min("smallest").alias("component_id")), "ids")
    return saved(member.join(ids, "group").select("node", "component_id"), "components")


def label_sample(rows: DataFrame, label: str, text: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of each value of ``label``, spread evenly over different texts.

    Texts are dealt to ``per_label`` slots by their hash and each slot keeps one row, so copies of
    a text fill one slot. The choice depends on the rows only, not on their order. Rows without a
    label or text are left out.
    """
    dealt = rows.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(
        F.col(label).alias("label"), F.col(text).alias("text"), F.xxhash64(text).alias("pick"))
    slots = dealt.groupBy("label", F.pmod("pick", F.lit(per_label)).alias("slot")).agg(F.min("pick").alias("pick"))
    kept = saved(slots.select("label", "pick"), "slots")
    return dealt.join(F.broadcast(kept), ["label", "pick"], "left_semi").groupBy("label", "pick").agg(
        F.first("text").alias("text")).select("label", "text")

"""Hard negatives for contrastive training, found by the threshold algorithm.

For every dimension the candidates are listed in the order of that component. An anchor reads the lists
of its positive components from the top and those of its negative components from the bottom, and scores
each row that it meets by the whole inner product. What no list has shown yet can't score above the sum of
the products with the last components read: once this threshold is strictly below the last place of
every window of scores, the search is over.

Candidates are dealt to shards and anchors to blocks, both of bounded size. Each block searches each
shard in a task of its own, and only the first few rows of each shard go on.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from wardline.llm.common import saved, vector_rows

SHARD_ROWS = 8_192
BLOCK_ANCHORS = 2_048


class SortedLists:
    """The rows of a matrix, listed by each of their components."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.order = rows, np.argsort(rows, axis=0, kind="stable")

    def search(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray,
               many: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window ``low`` to ``high``, the first ``many`` allowed rows with a score in it, and the scores.

        Higher scores come first, and of equal ones the row that comes first in the matrix.
        """
        size, depth = len(self.rows), 16
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        seen, scores = np.zeros(size, bool), np.zeros(size)
        while True:
            met, threshold = np.ones(size, bool), -np.inf
            if depth < size:
                tops, bottoms = self.order[size - depth:, up], self.order[:depth, down]
                met[:] = False
                met[tops] = met[bottoms] = True
                threshold = self.rows[tops[0], up] @ anchor[up] + self.rows[bottoms[-1], down] @ anchor[down]
            new = np.flatnonzero(met & ~seen)
            scores[new] = self.rows[new] @ anchor
            seen |= met
            ranked = np.flatnonzero(seen & allowed)
            ranked = ranked[np.argsort(-scores[ranked], kind="stable")]
            falling = -scores[ranked]
            first = np.searchsorted(falling, -high, "left")
            last = np.minimum(np.searchsorted(falling, -low, "right"), first + many)
            worst = np.where(last - first == many, -np.append(falling, 0)[last - 1], low)
            if (threshold < worst).all() or depth >= size:
                return [(ranked[a:b], scores[ranked[a:b]]) for a, b in zip(first, last)]
            depth *= 4


def _searched(rows: DataFrame, anchors: DataFrame, same_label: bool, many: int, low_percent: int) -> DataFrame:
    """The first rows of each shard for each anchor and window: anchor_id, positive_id, positive_score, vec_id, score.

    ``anchors`` has ``positives``, an array of (id, score) whose scores set the windows; null for one
    window without bounds.
    """
    shards, blocks = (max(1, -(-df.count() // size)) for df, size in ((rows, SHARD_ROWS), (anchors, BLOCK_ANCHORS)))

    def dealt(df: DataFrame, own: str, own_many: int, other: str, other_many: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_many))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_many - 1)))).select(
            F.size("vector").alias("length"), F.col("shard").cast("int"), F.col("block").cast("int"),
            "vec_id", "label", "vector", "positives")

    nothing = F.lit(None).cast("array<struct<id:bigint,score:bigint>>")
    asked = dealt(rows.withColumn("positives", nothing), "shard", shards, "block", blocks).withColumn("asks", F.lit(False))
    asking = dealt(anchors, "block", blocks, "shard", shards).withColumn("asks", F.lit(True))

    def meet(table: pa.Table) -> pa.Table:
        found = []
        table = table.sort_by("vec_id")
        asks = table["asks"].to_numpy()
        ids, labels, vectors = table["vec_id"].to_numpy(), table["label"].to_numpy(), vector_rows(table["vector"])
        # whole numbers in doubles are exact here, and their products are fast
        exact = float(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1] < 2**53
        vectors = vectors.astype(np.float64 if exact else np.int64)
        lists = SortedLists(vectors[~asks])
        for k, positives in zip(np.flatnonzero(asks), table["positives"].filter(table["asks"]).to_pylist()):
            allowed = (labels[~asks] == labels[k]) == same_label
            allowed &= ids[~asks] != ids[k]
            high = np.array([p["score"] for p in positives] if positives else [math.inf], np.float64)
            low = np.ceil(high * low_percent / 100) if positives else -high
            for own, (places, scores) in zip(positives or [{"id": None, "score": None}], lists.search(vectors[k], allowed, low, high, many)):
                found += [(ids[k], own["id"], own["score"], ids[~asks][place], int(score)) for place, score in zip(places, scores)]
        columns = zip(*found) if found else [[]] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    return asked.union(asking).groupBy("length", "shard", "block").applyInArrow(
        meet, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80) -> DataFrame:
    """The hardest negatives of each anchor and positive: rows of another label that score almost as high.

    ``rows`` has ``vec_id`` (long), ``label`` and ``vector`` (array of long); scores are inner products,
    which must fit in 64 bits. An anchor's positives are its ``positives`` highest other rows of the same
    label. For each, the ``negatives`` highest rows of other labels are returned that score at most as
    high as the positive and at least ``low_percent`` percent as high. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score. Rows with a null
    in vec_id, label or vector take no part, rows with the same vec_id count as the least of them, and
    vectors of different lengths never meet. Other columns are ignored.
    """
    whole = F.forall("vector", lambda x: x.isNotNull()) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    rows = saved(rows.where(whole).select(
        F.col("vec_id").cast("long"), F.struct(F.xxhash64("label").alias("label"), F.col("vector").cast("array<long>").alias("vector"), is_anchor.alias("asks"))
        .alias("own")).groupBy("vec_id").agg(F.min("own").alias("own")).select("vec_id", "own.*"), "vectors")
    anchors, rows = rows.where("asks").drop("asks"), rows.drop("asks")

    def first(found: DataFrame, many: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= many)

    nothing = F.lit(None).cast("array<struct<id:bigint,score:bigint>>")
    nearest = first(_searched(rows, anchors.withColumn("positives", nothing), True, positives, low_percent), positives, "anchor_id")
    nearest = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives"))
    found = _searched(rows, saved(anchors.join(nearest, "vec_id"), "positives"), False, negatives, low_percent)
    return first(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

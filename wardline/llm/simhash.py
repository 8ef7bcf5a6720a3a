"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits, each the majority over the hashes of a text's word shingles. Two texts
link when at most ``radius`` bits differ. If the bits are cut into ``radius + 2`` ranges, linked
fingerprints agree in two ranges at least, so a BK-tree for each pair of values of each pair of ranges
finds every link. Two ranges have so many values that few fingerprints share them, even in a large
corpus. A tree grows with the corpus, so it is built in the task that its values are shuffled to
instead of being broadcast from the driver. Values that many fingerprints share are cut into
shards, and each shard's tree meets the queries of every other shard in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from wardline.llm.common import gathered, saved, smallest_ids, spanning_links

SHINGLE_WORDS = 4
RADIUS = 4
TREE_ROWS = 2_000
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text as an unsigned number; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 14):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED)
                           for s, e in zip(starts[at: at + (1 << 14)], ends[at: at + (1 << 14)])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprint_column(text, shingle_words: int = SHINGLE_WORDS):
    """Column with the fingerprint of ``text``, its 64 bits held in a signed long."""
    @arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return of(text)


def tree_links(bucket: np.ndarray, bits: np.ndarray, in_tree: np.ndarray, asks: np.ndarray, radius: int):
    """Pairs of different fingerprints of one bucket with at most ``radius`` different bits.

    Builds one BK-tree for each bucket from the rows ``in_tree``, all level by level: the first row
    of a group becomes a node, and the others go on to its child for their distance to it. The rows
    that ``asks`` marks then descend, following only children within ``radius`` of their distance.
    """
    signed, bits = bits, bits.view(np.uint64)  # the number of ones in a signed number is that of its absolute value
    rows = np.flatnonzero(in_tree)
    buckets, first, group = np.unique(bucket[rows], return_index=True, return_inverse=True)
    roots = rows[first]
    node = roots[group]
    edges, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while (left := rows != node).any():
        rows, node = rows[left], node[left]
        edge = node * 65 + np.bitwise_count(bits[rows] ^ bits[node])
        found, first, group = np.unique(edge, return_index=True, return_inverse=True)
        edges.append(found)
        children.append(rows[first])
        node = rows[first][group]
    edge, child = np.concatenate(edges), np.concatenate(children)
    order = np.argsort(edge)
    edge, child = edge[order], child[order]

    queries = np.flatnonzero(asks)
    queries = queries[np.isin(bucket[queries], buckets)]
    for at in range(0, len(queries), 5_000):
        query = queries[at: at + 5_000]
        node = roots[np.searchsorted(buckets, bucket[query])]
        while len(query):
            distance = np.bitwise_count(bits[query] ^ bits[node]).astype(np.int64)
            near = (distance <= radius) & (distance > 0)
            if near.any():
                yield signed[query[near]], signed[node[near]]
            low = np.searchsorted(edge, node * 65 + np.maximum(distance - radius, 0))
            many = np.searchsorted(edge, node * 65 + np.minimum(distance + radius, 64), "right") - low
            query = np.repeat(query, many)
            node = child[np.repeat(low - np.cumsum(many) + many, many) + np.arange(len(query))]


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, tree_rows: int = TREE_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits; ``prints`` has distinct ``bits``."""
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    pairs = [a | b for a, b in combinations(masks, 2)]
    values = F.array(*[F.col("bits").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")) for mask in pairs])
    dealt = prints.select("bits", F.posexplode(values).alias("range", "value"))
    crowded = saved(
        dealt.groupBy("range", "value").count().where(F.col("count") > tree_rows)
        .select("range", "value", F.ceil(F.col("count") / tree_rows).cast("int").alias("shards")), "crowded")
    shards = F.coalesce("shards", F.lit(1))
    shard = F.pmod(F.xxhash64("bits"), shards).cast("int")
    meets = (
        dealt.join(crowded, ["range", "value"], "left")
        .select("bits", "range", "value", shard.alias("own"), F.explode(F.sequence(F.lit(0), shards - 1)).alias("other"))
        .select("bits", (F.col("own") <= F.col("other")).alias("in_tree"), (F.col("own") >= F.col("other")).alias("asks"),
                F.xxhash64("range", "value", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = gathered(batches, ["bucket", "bits", "in_tree", "asks"])
        a = b = np.empty(0, np.int64)
        for more in tree_links(*rows.values(), radius):
            a, b = spanning_links(np.concatenate([a, more[0]]), np.concatenate([b, more[1]]))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return meets.repartition("bucket").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, row_key, bits, component_id.

    ``component_id`` is the smallest doc_id that links reach, null where none has an id. Texts that
    are null or hold no word have fingerprint 0 and link like any other. Rows that repeat stay.
    ``row_key`` is a hash of doc_id and text that finds the row again.
    """
    rows = saved(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
                             fingerprint_column(F.col("text"), shingle_words).alias("bits")), "fingerprints")
    prints = saved(rows.groupBy("bits").agg(F.min("doc_id").alias("smallest")), "prints")
    named = smallest_ids(prints.withColumnRenamed("bits", "node"), fingerprint_links(prints, radius))
    return rows.join(named.withColumnRenamed("node", "bits"), "bits").select("doc_id", "row_key", "bits", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    Among rows that share this id, one row stays. Groups without any id keep one row, too.
    """
    rows = near_duplicates(docs, shingle_words, radius)
    group = F.coalesce("component_id", "bits")
    best = rows.groupBy(group.alias("group"), F.col("component_id").isNull().alias("unnamed")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key")).alias("best"))
    times = rows.groupBy("row_key").count()
    kept = saved(best.select("best.row_key").distinct().join(times, "row_key"), "kept")
    keyed = docs.withColumn("__row_key", F.xxhash64("doc_id", "text"))

    def of(keys: DataFrame) -> DataFrame:
        # the keys grow with the documents, so both sides are dealt by key at any size
        return keyed.join(keys.select(F.col("row_key").alias("__row_key")).hint("merge"), "__row_key", "left_semi")

    once = of(kept.where("count = 1"))
    repeated = of(kept.where("count > 1")).dropDuplicates(["__row_key"])
    return once.union(repeated).select(*docs.columns)


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: doc_id, fingerprint, component_id."""
    rows = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return rows.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")

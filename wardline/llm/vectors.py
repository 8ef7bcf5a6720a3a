"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Each vector has a home in the cell of its nearest centre and visits the cells whose centres are
almost as near. Products are taken between the homes and all vectors of a cell. Of two linked vectors
with different homes at least one is near enough to the border to visit the other, which finds the
link for both. Equal vectors are compared once, and crowded cells are cut into blocks that meet in
tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wardline.llm.common import gathered, group_labels, saved, smallest_ids, spanning_links

COSINE = 0.9
#: The centres are fitted on at most so many vectors.
FITTED_VECTORS = 20_000
VECTORS_PER_CELL = 4_000
MOST_CELLS = 1_024
#: Links across a border are found unless they point straight over it, by more than so many standard
#: deviations of a random direction. The square root of the number of dimensions leaves no exception,
#: but makes vectors visit more cells.
DEVIATIONS = 4.0
BLOCK_ROWS = 2_000


def is_comparable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.maximum(np.abs(rows).max(1, keepdims=True), 1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(rows: np.ndarray, cells: int, passes: int = 15) -> np.ndarray:
    """Centres of spherical k-means: unit vectors, each the direction of the sum of its rows."""
    centres = rows[np.random.default_rng(0).choice(len(rows), min(cells, len(rows)), replace=False)]
    for _ in range(passes):
        home = (rows @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def cells_of(rows: np.ndarray, centres: np.ndarray, cosine: float, deviations: float) -> tuple[np.ndarray, np.ndarray]:
    """For unit rows: the home cell of each, and whether it is in each cell at all.

    Two linked vectors lie at most ``sqrt(2 - 2 * cosine)`` apart. If the border between their homes
    runs between them, one of them is within half of that.
    """
    near = rows @ centres.T
    home = near.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))[home]
    reach = np.sqrt(2 - 2 * cosine) / 2 * min(1.0, deviations / np.sqrt(rows.shape[1]))
    inside = near[np.arange(len(rows)), home][:, None] - near <= reach * apart + 1e-9
    inside[np.arange(len(rows)), home] = True
    return home, inside


def connecting_links(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of a few links that connect what all links of a matrix connect."""
    rows, columns = np.flatnonzero(close.any(1)), np.flatnonzero(close.any(0))
    a = np.concatenate([rows, close[:, columns].argmax(0)])
    b = np.concatenate([close[rows].argmax(1), columns])
    label = group_labels(a, b + len(close), sum(close.shape))
    more_a, more_b = np.nonzero(close & (label[: len(close), None] != label[len(close):]))
    return np.concatenate([a, more_a]), np.concatenate([b, more_b])


def link_block(homes: dict[str, np.ndarray], others: dict[str, np.ndarray], cosine: float) -> tuple[np.ndarray, ...]:
    """Links of the vectors at home in a cell to others in it.

    Both sides have ``rows``, ``node``, ``copies``, ``home`` and ``visits`` (whether in each cell).
    Returns how many links each home and each other has, copies counted, and links that connect them.
    A link counts for the other one here only if it isn't found in the other one's home, too.
    """
    close = (homes["rows"] @ others["rows"].T >= cosine) & (homes["node"][:, None] != others["node"])
    only_here = close & ~homes["visits"][:, others["home"]]
    a, b = connecting_links(close)
    # whole numbers in doubles are exact here, and their products are fast
    return ((close @ others["copies"].astype(np.float64)).astype(np.int64),
            (homes["copies"].astype(np.float64) @ only_here).astype(np.int64),
            *spanning_links(homes["node"][a], others["node"][b]))


def vector_links(vectors: DataFrame, cosine: float = COSINE, deviations: float = DEVIATIONS) -> DataFrame:
    """Links between distinct vectors (node, vector, copies), all of one length.

    Rows with ``b`` null count: ``a`` has ``links`` links more, copies of its neighbours included. The
    other rows are links (a, b) that connect what links connect.
    """
    spark = vectors.sparkSession
    count = vectors.count()
    taken = vectors.orderBy("node").limit(FITTED_VECTORS).select("vector").collect()
    cells = min(MOST_CELLS, -(-count // VECTORS_PER_CELL))
    centres = fit_centres(unit_rows(np.array([row.vector for row in taken], np.float64)), cells) if taken else np.empty((0, 0))
    shared = spark.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            rows = unit_rows(flat.reshape(batch.num_rows, -1))
            home, inside = cells_of(rows, shared.value, cosine, deviations)
            row, cell = np.nonzero(inside)
            visits = pa.array([bits.tobytes() for bits in np.packbits(inside, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["node"].take(pa.array(row)), pa.array(cell.astype(np.int32)), pa.array(home[row].astype(np.int32)),
                 visits.take(pa.array(row))], ["node", "cell", "home", "visits"])

    places = saved(vectors.select("node", "vector").mapInArrow(
        assign, "node long, cell int, home int, visits binary").withColumn("at_home", F.expr("cell = home")), "cells")
    sizes = saved(places.groupBy("cell").agg(
        F.ceil(F.sum(F.col("at_home").cast("int")) / BLOCK_ROWS).cast("int").alias("home_blocks"),
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")), "sizes")

    def block(many: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.greatest(F.col(many), F.lit(1))).cast("int")

    placed = places.join(F.broadcast(sizes), "cell").join(vectors, "node")  # no more sizes than cells
    homes = placed.where("at_home").select(
        "cell", block("home_blocks").alias("i"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"),
        F.lit(True).alias("asks"), "node", "vector", "copies", "home", "visits")
    others = placed.where("home_blocks > 0").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("home_blocks") - 1)).alias("i"), block("blocks").alias("j"),
        F.lit(False).alias("asks"), "node", "vector", "copies", "home", "visits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        column = gathered(parts, ["meeting", "asks", "node", "copies", "home"])
        if not len(column["node"]):
            return
        flat = np.concatenate([part["vector"].flatten().to_numpy(zero_copy_only=False) for part in parts])
        flat = flat.reshape(len(column["node"]), -1)
        bits = np.frombuffer(b"".join(value for part in parts for value in part["visits"].to_pylist()), np.uint8)
        bits = bits.reshape(len(flat), -1)

        def side(own: np.ndarray) -> dict[str, np.ndarray]:
            return {"rows": unit_rows(flat[own].astype(np.float64)), "visits": np.unpackbits(bits[own], axis=1).astype(bool),
                    **{name: column[name][own] for name in ("node", "copies", "home")}}

        order = np.argsort(column["meeting"], kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(column["meeting"][order])) + 1):
            asks = column["asks"][own].astype(bool)
            homes, others = side(own[asks]), side(own[~asks])
            if not (len(homes["node"]) and len(others["node"])):
                continue
            counts, other_counts, a, b = link_block(homes, others, cosine)
            nodes, links = np.concatenate([homes["node"], others["node"]]), np.concatenate([counts, other_counts])
            nodes, links = nodes[links > 0], links[links > 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([nodes, a])),
                 pa.array(np.concatenate([np.zeros(len(nodes), np.int64), b]), mask=np.arange(len(nodes) + len(b)) < len(nodes)),
                 pa.array(np.concatenate([links, np.zeros(len(b), np.int64)]))], ["a", "b", "links"])

    meetings = homes.union(others).select(F.xxhash64("cell", "i", "j").alias("meeting"), "asks", "node", "vector", "copies", "home", "visits")
    return meetings.repartition("meeting").mapInArrow(compare, "a long, b long, links long")


def near_duplicate_vectors(rows: DataFrame, cosine: float = COSINE, deviations: float = DEVIATIONS) -> DataFrame:
    """One row for each row of ``rows`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    ``n_links`` counts the other rows within the threshold, ``component_id`` is the smallest vec_id
    that links reach, and ``kept`` marks the row with that id. Vectors that are null or zero or hold
    null or non-finite numbers link with nothing, and vectors of different lengths never link. There is
    a search of its own for each length.
    """
    vector = F.col("embedding")
    keyed = rows.select("vec_id", vector.alias("vector"), is_comparable(vector).alias("valid"))
    keyed = keyed.select("vec_id", F.when(F.col("valid"), F.xxhash64("vector")).alias("node"), "vector")
    vectors = saved(keyed.where("node is not null").groupBy("node", "vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("smallest")), "vectors")
    lengths = sorted(row[0] for row in vectors.select(F.size("vector")).distinct().collect()) or [0]
    found = saved(reduce(DataFrame.union, [
        vector_links(vectors.where(F.size("vector") == length).select("node", "vector", "copies"), cosine, deviations)
        for length in lengths]), "found")
    ids = smallest_ids(vectors.select("node", "smallest"), found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = saved(vectors.select("node", "copies").join(ids, "node").join(counts, "node", "left"), "known")
    return keyed.select("vec_id", "node").join(known, "node", "left").select(
        "vec_id",
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.when(F.col("copies").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def vector_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))

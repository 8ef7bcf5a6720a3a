"""Mixing of sources to target weights by Poisson replication.

Each document is repeated a random number of times whose mean is its source's repetition rate. The
number comes from inverting the Poisson distribution at a value hashed from the document, so a rerun
draws the same corpus, and sources can be drawn anew without counting on an order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wardline.llm.common import saved

SEED = 17
#: Weights are the sources' shares of the characters to this power: below 1, small sources gain.
SHARE_POWER = 0.5


def poisson_steps(mean: Column) -> Column:
    """Array of the Poisson probabilities of at most 0, 1, 2... events, until no more than rounding is left."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("steps"))

    def add(done: Column, k: Column) -> Column:
        log = done["log"] + F.log(mean) - F.log(k)
        total = done["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(done["steps"], F.array(total)).alias("steps"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda done: done["steps"]))


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, size: float = 1.0) -> DataFrame:
    """Repetition rate of each source: source, rate.

    ``weights`` has a row (source, weight) for each wanted source; others are left out. By default the
    weights are the sources' shares of all characters to the power ``SHARE_POWER``. ``size`` is the
    length of the mixed corpus as a multiple of the present one. A null source is a source like any
    other, and one without any text gets rate 0.
    """
    found = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("double")).alias("chars"))
    found = saved(found, "sources")
    if weights is None:
        found = found.withColumn("weight", F.pow("chars", F.lit(SHARE_POWER)))
    else:
        wanted = weights.select(F.col("source").alias("wanted"), F.col("weight").cast("double").alias("weight"))
        found = found.join(wanted, F.col("source").eqNullSafe(F.col("wanted"))).drop("wanted")
    found = found.where("chars > 0 and weight > 0")
    sums = found.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weights"))
    return found.join(F.broadcast(sums)).select(
        "source", (size * F.col("weight") / F.col("all_weights") * F.col("all_chars") / F.col("chars")).alias("rate"))


def mix(docs: DataFrame, rates: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` (doc_id, text, source) with each row repeated by its source's rate, in random order.

    Rows of sources without a rate are left out. Rows that are equal in doc_id and text are repeated
    equally often. All columns are kept.
    """
    steps = saved(rates.select(F.col("source").alias("of"), poisson_steps(F.col("rate")).alias("steps")), "rates")
    chance = (F.pmod(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), F.lit(1 << 53)) + 0.5) / float(1 << 53)
    copies = F.size(F.filter("steps", lambda step: step <= F.col("chance")))
    return (
        docs.select(F.struct("*").alias("row"))
        .join(steps, F.col("row.source").eqNullSafe(F.col("of")))
        .select("row", "steps", chance.alias("chance"))
        .select("row", copies.alias("copies")).where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .orderBy(F.xxhash64(F.lit(seed + 1), "copy", "row.doc_id", "row.text"))
        .select("row.*")
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents with small sources repeated and large ones thinned out, in random order."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix(docs, repetition_rates(docs))

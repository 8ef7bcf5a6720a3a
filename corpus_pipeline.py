"""A training corpus from raw documents: known languages, no near-duplicates, no benchmark items, mixed and packed.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
tables, and returns the documents that go on; the last returns packed token rows. ``run`` writes and
rereads the documents between stages, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wardline.llm import decontaminate, language, mixture, packing, simhash
from wardline.llm.common import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any language: null texts and texts without a letter."""
    model = language.fit(docs)
    if not model.within:  # nothing is labelled, so languages can't be told apart
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.identify(docs, model)["lang_pred"] != language.UNKNOWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    items = decontaminate.items_of(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(F.size(decontaminate.leaks(docs, items)) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and thins out documents until the sources have their target weights."""
    return mixture.mix(docs, mixture.repetition_rates(docs))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into rows of token ids."""
    return packing.pack(docs, packing.read_ranks())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("token packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

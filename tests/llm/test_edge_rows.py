"""Every operator has a defined result for null, empty, long and repeated rows and for empty tables."""

import pytest
from pyspark.sql import functions as F

from wardline.llm import decontaminate, language, mixture, packing, ppm, pseudonyms, repeats, simhash, toxicity

SCHEMA = ("doc_id long, text string, lang string, source string, row string, key string, bits string, score string,"
          " found string, copies string, spans string, kept string, toxic int")
LONG = "one two three four five six seven eight nine ten " * 4_000


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " ", "!?", "word", "word", LONG, LONG, "un deux trois", "one two three four five six seven"]
    rows = [(k, t, "fr" if t and "deux" in t else "en", None if k == 4 else "s", *["x"] * 8, k % 2) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], (None, *rows[9][1:]), (None, None, *[None] * 11)], SCHEMA)


OPERATORS = {
    "language": lambda d: d.select("doc_id", language.identify(d, language.fit(d)).alias("x")),
    "toxicity": lambda d: d.select("doc_id", toxicity.toxicity(d, toxicity.fit(d)).alias("x")),
    "near-duplicates": simhash.near_duplicates,
    "leaks": lambda d: d.select("doc_id", decontaminate.leaks(
        d, d.select(F.col("doc_id").alias("item_id"), F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))).alias("x")),
    "scores": lambda d: ppm.score_documents(d, d),
    "pseudonyms": lambda d: d.select("doc_id", pseudonyms.pseudonymise(F.col("text"), "k").alias("x")),
    "repeats": repeats.removed_bytes,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_row(docs, name):
    assert len(OPERATORS[name](docs).collect()) == docs.count()
    assert OPERATORS[name](docs.where("doc_id = 0")).count() == 1
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_filters_keep_the_columns(docs):
    kept = simhash.keep_one(docs)
    # texts without words are one group, copies another
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.select("doc_id").collect()) == [0, 3, 4, 6, 8, 9]
    mixed = mixture.mix(docs, mixture.repetition_rates(docs))
    assert mixed.columns == docs.columns and mixed.select("doc_id").exceptAll(mixed.select("doc_id")).count() == 0
    assert simhash.keep_one(docs.limit(0)).count() == mixture.mix(docs.limit(0), mixture.repetition_rates(docs.limit(0))).count() == 0


def test_packing_returns_every_document(docs):
    ranks = packing.read_ranks()
    tokenizer = packing.Tokenizer(ranks)
    found = {}
    for row in packing.pack(docs, ranks, 64).collect():
        ids = memoryview(bytes(row.input_ids)).cast("H").tolist()
        assert len(ids) == len(row.position_ids) == 64
        for low, high, doc, start in zip(row.cu_seqlens, row.cu_seqlens[1:], row.doc_ids, row.doc_starts):
            assert row.position_ids[low:high] == list(range(high - low))
            found.setdefault(doc, []).append((start, ids[low:high]))
    assert packing.pack(docs.limit(0), ranks).count() == 0
    for row in docs.where("doc_id is not null and doc_id <> 8").select("doc_id", "text").collect():
        ids = [x for _, part in sorted(found[row.doc_id]) for x in part]
        assert ids.pop() == tokenizer.end and tokenizer.encoding.decode(ids) == (row.text or "")

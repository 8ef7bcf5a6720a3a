"""Removal of passages that an earlier document has, against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from wardline.llm import passages

LONG = " ".join(f"w{k}" for k in range(30_000))


def made_up_words(rng, many):
    return [f"{rng.choice('bcdfgh')}{rng.choice('aeiou')}{rng.randint(0, 40)}" for _ in range(many)]


def kept_words(rows):
    """For (doc_id, text) with different ids: the words that no window of a smaller document covers."""
    words = {k: (text or "").encode().split() for k, text in rows}
    first = {}
    for k in sorted(words):
        for i in range(len(words[k]) - 49):
            first.setdefault(tuple(words[k][i:i + 50]), k)
    kept = {}
    for k, own in words.items():
        gone = {j for i in range(len(own) - 49) if first[tuple(own[i:i + 50])] < k for j in range(i, i + 50)}
        kept[k] = b" ".join(word for j, word in enumerate(own) if j not in gone).decode()
    return kept


@pytest.mark.parametrize("group_rows", [2_000, 6, 0])
def test_passages_match_brute_force(spark, monkeypatch, group_rows):
    monkeypatch.setattr(passages, "GROUP_ROWS", group_rows)  # small groups are split by prefixes, down to whole windows
    rng = random.Random(3)
    passage = made_up_words(rng, 120)
    rows = []
    for k in range(40):
        own = passage[rng.randint(0, 40):rng.randint(70, 120)]
        rows.append((k * 3 - 20, " ".join(made_up_words(rng, rng.randint(0, 70)) + own + made_up_words(rng, 30))))
    rows += [(200, rows[7][1]), (201, " \t".join(passage)), (202, " ".join(passage[:49])), (203, None), (204, " \n"),
             (205, "é x " * 80), (206, "é x " * 60), (207, "a b " * 70), (208, LONG), (209, LONG + " z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.kept for r in passages.without_repeats(docs).collect()}
    assert got == kept_words(rows)


def test_columns_repeated_rows_and_missing_ids(spark):
    text = " ".join(map(str, range(60)))
    rows = [(5, text, "a"), (5, text, "a"), (None, text, "b"), (None, text, "c"), (4, "short", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").withColumn("N_Words", F.lit(1)).withColumn("start", F.lit("x"))
    out = passages.without_repeats(docs)
    assert out.columns == ["doc_id", "start", "kept", "n_words", "n_removed"]
    # rows with one id keep their words; a missing id is larger than all others
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in out.collect()) == [(0, 60, 60), (0, 60, 60), (4, 1, 0), (5, 60, 0), (5, 60, 0)]
    assert passages.without_repeats(docs.limit(0)).count() == 0

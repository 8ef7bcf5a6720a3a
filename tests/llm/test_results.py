"""Results of the corpus operators against brute force, known values and held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.llm import common, decontaminate, language, mixture, packing, ppm, pseudonyms, repeats, simhash, toxicity, vectors


def made_up_text(rng, words, syllables="ba ce di fo gu ha ke li mo nu"):
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 4))) for _ in range(words))


def groups(nodes, links):
    """Smallest node that links reach, for each node."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(1, 60)] + [(100, k) for k in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    got = {r.node: r.component for r in common.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups({x for link in links for x in link}, links)


def test_fingerprint_is_the_majority_of_the_shingle_hashes(spark):
    words = "The cat  sat\non THE mat Éa".split()
    low = "the cat sat on the mat Éa".split()
    shingles = [" ".join(low[k:k + 4]) for k in range(4)]
    hashes = [r[0] % (1 << 64) for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(" ".join(words)) == want and simhash.fingerprint(" \n") == 0


def test_fingerprint_links_match_all_pairs(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(40)]
    bits = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(12)} | {0}
    signed = sorted(b - (1 << 64) if b >> 63 else b for b in bits)
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4]
    for tree_rows in (2_000, 7):
        links = simhash.fingerprint_links(spark.createDataFrame([(b,) for b in signed], "bits long"), 4, tree_rows)
        assert groups(signed, [tuple(r) for r in links.collect()]) == groups(signed, near)


@pytest.mark.parametrize("per_cell", [4_000, 25])
def test_vector_links_match_all_pairs(spark, monkeypatch, per_cell):
    monkeypatch.setattr(vectors, "VECTORS_PER_CELL", per_cell)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", per_cell)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    rows = [base[k % 60] + rng.normal(size=16) * rng.choice([0, .1, .3]) for k in range(400)]
    data = [(k, [float(x) for x in row]) for k, row in enumerate(rows)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (904, [None] + [1.0] * 15)]
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(
        spark.createDataFrame(data + odd, "vec_id long, embedding array<double>"), deviations=4.0).collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert all(got[k].n_links == near[k].sum() - 1 for k in range(400))
    low = groups(range(400), [(int(a), int(b)) for a, b in zip(*np.nonzero(near)) if a < b])
    assert all(got[k].component_id == low[k] and got[k].kept == (low[k] == k) for k in range(400))
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k, _ in odd)


def test_vectors_of_every_length_are_linked(spark):
    rows = [(k, [1.0, 0.0, 0.0]) for k in range(4)] + [(k, [0.6, 0.8]) for k in (10, 11)] + [(12, [0.8, -0.6]), (13, [2.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {**{k: (3, 0) for k in range(4)}, 10: (1, 10), 11: (1, 10), 12: (0, 12), 13: (0, 13)}
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_long_runs_of_white_space_are_tokenised():
    tokenizer = packing.Tokenizer(packing.read_ranks())
    for text in ("a" + " " * 150_000 + "b c", " " * 120_000, "x\n" + "\t \n" * 50_000 + "!", "\x1c" * 3 + " " * 100_001 + "\x1c"):
        assert tokenizer.encode(text)[:-1].tolist() == tokenizer.encoding.encode_ordinary(text)
    long = "a" + " " * 1_500_000 + "b"
    assert tokenizer.encoding.decode(tokenizer.encode(long)[:-1].tolist()) == long


def test_repeated_windows_match_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    passage = made_up_text(rng, 90)
    texts = [made_up_text(rng, 60) + passage[rng.randint(0, 80):rng.randint(250, 400)] + made_up_text(rng, 20) for _ in range(25)]
    texts += [texts[0], "é" * 300, "ab" * 250, passage, passage[:199], None, made_up_text(rng, 80)]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[k:k + 200] for b in raw for k in range(len(b) - 199))
    want = {}
    for k, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for s in range(len(b) - 199):
            if seen[b[s:s + 200]] > 1:
                gone[s:s + 200] = True
        want[k] = (int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), bytes(np.frombuffer(b, np.uint8)[~gone]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for most in (20_000, 3):  # the second counts windows instead of sorting them
        monkeypatch.setattr(repeats, "SORTED_SEGMENTS", most)
        got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.removed_bytes(docs).collect()}
        assert got == want


def test_probabilities_of_all_next_bytes_sum_to_one():
    texts = [b"abracadabra", b"abba", b"cab"]
    counts = Counter()
    for text in texts:
        for path in ppm.paths([text], 3).tolist():
            for length in range(4):
                counts[length, path & ((1 << 8 * (length + 1)) - 1)] += 1
    length, path = np.array(list(counts)).T
    trie = ppm.Trie(length, path.astype(np.uint64), np.array(list(counts.values())), 3)
    for before in (b"abr", b"xab", b"zzz"):
        base = int.from_bytes(before, "big") << 8
        assert math.isclose(sum(10 ** trie.score(np.array([base | b], np.uint64)) for b in range(256)), 1, rel_tol=1e-6)


def test_word_model_and_rare_words(spark, monkeypatch):
    monkeypatch.setattr(ppm, "MOST_WORDS", 1)
    rows = spark.createDataFrame([(0, "A b  a"), (1, "b c"), (2, "z"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in ppm.score_documents(rows, rows.where("doc_id < 2")).collect()}
    counts = {"a": 2, "b": 2, "c": 1, "": 2}
    for k, words in enumerate((["a", "b", "a", ""], ["b", "c", ""], ["z", ""], [""])):
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(words), sum(w in counts for w in words), 7)
        assert math.isclose(got[k].base_score, sum(math.log10((counts.get(w, 0) + 1) / (7 + 4 + 1)) for w in words))


@pytest.mark.parametrize("most", [3_000_000, 40, 0])
def test_scores_come_from_the_whole_trie(spark, monkeypatch, most):
    monkeypatch.setattr(ppm, "MOST_PATHS", most)
    rng = random.Random(6)
    texts = [made_up_text(rng, 40) for _ in range(12)] + ["été zzz", ""]
    counts = Counter()
    for text in texts[:8]:
        for path in ppm.paths(ppm.words_of(text)).tolist():
            for length in range(ppm.ORDER + 1):
                counts[length, path & ((1 << 8 * (length + 1)) - 1)] += 1
    length, path = np.array(list(counts)).T
    trie = ppm.Trie(length, path.astype(np.uint64), np.array(list(counts.values())))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in ppm.score_documents(rows, rows.where("doc_id < 8")).collect()}
    assert all(math.isclose(got[k], trie.score(ppm.paths(ppm.words_of(text)))) for k, text in enumerate(texts))


def test_pseudonyms_keep_format_and_links(spark):
    # made up for the test: none of these values belongs to anyone
    texts = ["card 4111111111111111.", "4111-1111-1111-1111", "4111111111111112", "born 2020-02-29", "from 10.0.0.255", "a.b1@x.org"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    card, dashed, invalid, date, address, mail = [r[0] for r in rows.select(pseudonyms.pseudonymise(F.col("t"), "secret")).collect()]
    assert card[5:-1] == dashed.replace("-", "") != "4111111111111111" and invalid == texts[2]
    assert sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(card[-2:4:-1])) % 10 == 0
    assert date != texts[3] and spark.sql(f"select date'{date[5:]}'").count() == 1
    assert address != texts[4] and all(int(x) < 256 for x in address[5:].split("."))
    assert mail.endswith("@x.org") and mail[1] == "." and mail != texts[5]
    n = 189 * 773
    assert spark.range(n).select(pseudonyms.permute_number(F.col("id"), 189, 773, "k")).distinct().count() == n


def test_pseudonyms_of_dates_and_numbers_are_permutations(spark):
    days = spark.range(146_097).select(F.expr("date_add(date'1800-01-01', cast(id as int))").alias("day"))
    month_first = days.where("day(day) > 12").select(F.date_format("day", "MM/dd/yyyy").alias("t"))
    dates = month_first.union(days.select(F.date_format("day", "dd/MM/yyyy").alias("t")))
    new = dates.select(pseudonyms.pseudonymise(F.col("t"), "secret").alias("t"))
    assert new.exceptAll(dates).isEmpty() and new.count() == dates.count()
    # made up for the test: counted numbers, given to nobody on purpose
    numbers = spark.range(20_000).selectExpr(
        "format_string('%03d-%02d-%04d', cast(id % 665 + 1 as int), cast(id % 99 + 1 as int), cast(id % 9999 + 1 as int)) as t")
    new = numbers.select(pseudonyms.pseudonymise(F.col("t"), "secret").alias("n")).distinct()
    assert new.count() == numbers.distinct().count()
    assert new.where(~F.col("n").rlike(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}$")).isEmpty()


def test_telephone_numbers_stay_linked_across_notations(spark):
    # made up for the test, from the range kept for fiction
    texts = ["+1 212 555 0123", "+12125550123", "(212) 555-0123", "+44 20 7946 0123", "+442079460123"]
    new = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(
        pseudonyms.pseudonymise(F.col("t"), "secret")).collect()]
    digits = ["".join(c for c in t if c.isdigit()) for t in new]
    assert digits[0] == digits[1] == "1" + digits[2] != "12125550123"
    assert digits[3] == digits[4] != "442079460123" and digits[3].startswith("44")


def test_poisson_copies_follow_the_rates(spark):
    docs = spark.range(6_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"),
                                     F.when(F.col("id") < 4_000, "big").otherwise("small").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    got = mixture.mix(docs, mixture.repetition_rates(docs, weights))
    counts = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    assert abs(counts["big"] - 3_000) < 250 and abs(counts["small"] - 3_000) < 250
    times = Counter(r["count"] for r in got.where("source = 'small'").groupBy("doc_id").count().collect())
    assert abs(times[1] / 2_000 - 1.5 * math.exp(-1.5)) < 0.05


def test_leaks_are_found_and_clean_texts_left(spark):
    rng = random.Random(2)
    items = [(k, made_up_text(rng, 30), made_up_text(rng, 6)) for k in range(60)]
    docs = [(k, f"{made_up_text(rng, 200)} {q.upper()}, {a} {made_up_text(rng, 200)}") for k, q, a in items[:20]]
    docs += [(100 + k, f"{made_up_text(rng, 50)} {q} {made_up_text(rng, 50)}") for k, q, _ in items[:5]]  # no answer
    docs += [(200 + k, made_up_text(rng, 300)) for k in range(20)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = table.select("doc_id", F.explode(decontaminate.leaks(
        table, spark.createDataFrame(items, "item_id long, question string, answer string"))).alias("x")).collect()
    assert sorted((r.doc_id, r.x.item_id) for r in found) == [(k, k) for k in range(20)]


def test_best_fit_fills_rows():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 101, 2_000)
    rows = packing.best_fit(lengths, 100)
    assert sorted(p for row in rows for p in row) == list(range(2_000))
    assert max(lengths[row].sum() for row in rows) <= 100 and len(rows) <= 1.02 * lengths.sum() / 100 + 1


def test_languages_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    kinds = {"en": "the er on th in", "de": "der ung sch ein ge", "fr": "eau le ou que re", "es": "os la ado ue ar"}
    rows = [(k, made_up_text(rng, 30, kinds[lang]), lang) for k, lang in enumerate(list(kinds) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    test = docs.where("doc_id >= 160")
    got = test.select("lang", language.identify(test, language.fit(docs.where("doc_id < 160"))).alias("x")).collect()
    assert sum(r.lang == r.x.lang_pred for r in got) >= 0.95 * len(got)

    # made up for the test: "blorfy" plays the insult
    labelled = [(made_up_text(rng, 40) + (" blorfy " if k % 2 else " ") + made_up_text(rng, 9), k % 2) for k in range(300)]
    lexicon = toxicity.fit(spark.createDataFrame(labelled, "text string, toxic int"))
    assert all(lexicon.score(f"ba ce {w} di") >= 0.5 for w in ("blorfy", "BLORFY!", "bl0rfy", "b l o r f y", "blooorfy", "b.l.o.r.f.y"))
    assert all(lexicon.score(f"ba ce {w} di") >= 0.5 for w in (
        "b l o r f y!", "b l o r f y.", '"b l o r f y"', "(b l o r f y)", "b  l  o  r  f  y", "blo rfy", "bl 0r fy,", "b. l. o. r. f. y."))
    assert all(lexicon.score(made_up_text(rng, 50)) < 0.5 for _ in range(20))


def test_rare_insults_are_learnt_from_all_labelled_texts(spark):
    rng = random.Random(5)
    # made up for the test: "blorfy" plays an insult that few of many toxic texts have
    labelled = [(made_up_text(rng, 4) + (" blorfy" if k % 300 == 1 else ""), k % 2) for k in range(18_000)]
    lexicon = toxicity.fit(spark.createDataFrame(labelled, "text string, toxic int"))
    assert lexicon.score("ba ce bl0rfy di") >= 0.5 > lexicon.score("ba ce di")


def test_uses_of_words_and_labels_take_little_room(spark, monkeypatch):
    # made up for the test: "blorfy" plays an insult
    texts = spark.createDataFrame([(k, "you blorfy man you blorfy man") for k in range(50)], "doc_id long, text string").coalesce(1)
    labels = spark.createDataFrame([(k, k % 2) for k in range(0, 50, 5)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "SENT_LABELS", 4)
    labelled = toxicity.labelled_texts(texts, labels)
    assert sorted(r.toxic for r in labelled.collect()) == [0] * 5 + [1] * 5
    assert "SortMergeJoin" not in labelled._jdf.queryExecution().toString()
    restorer = toxicity.Restorer(toxicity.CharacterModel(Counter({"  y": 1, " yo": 1})))
    uses = toxicity.word_uses(labelled.coalesce(1), spark.sparkContext.broadcast(restorer)).collect()
    # "you" stands first and after "man", in toxic texts and in others
    assert {r.word: len(set(r.uses)) for r in uses} == {"you": 4, "blorfy": 2, "man": 2}
    assert len(uses) == 3 and all(len(r.uses) == len(set(r.uses)) for r in uses)

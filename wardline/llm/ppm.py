"""Code lengths of documents under prediction by partial matching.

A trie of byte contexts is counted over the whole training corpus. A byte is predicted by the longest
context that the trie knows; if the byte never followed it, an escape leads to the context that is one
byte shorter, where the bytes already ruled out are excluded. Each different byte seen after a context
gives half a count to its escape.

The counts grow with the corpus and stay in Spark. What is broadcast is bounded: the scores of the
``MOST_PATHS`` commonest byte paths (a byte with its longest context) and, for the word model that
scores are compared with, the counts of the ``MOST_WORDS`` commonest words. All other paths and words
are joined. Their paths are scored by the whole trie, in parts that hold all contexts with the same
``PART_BYTES`` last bytes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from wardline.llm.common import gathered, saved

ORDER = 5
MOST_PATHS = 3_000_000
#: Contexts of fewer bytes are few, whatever the corpus, and known to every part of the trie.
PART_BYTES = 3
MOST_WORDS = 1_000_000
#: White space, which never stands inside a word, marks both ends of a text.
END = b"\n"
END_WORD = np.int64(-1)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return (text or "").encode().lower().split()


def paths(words: list[bytes], order: int = ORDER) -> np.ndarray:
    """For each byte of a text and its end: the byte and the ``order`` before it in one number."""
    raw = np.frombuffer(END * order + b" ".join(words) + END, np.uint8).astype(np.uint64)
    found = raw[order:].copy()
    for k in range(1, order + 1):
        found |= raw[order - k: len(raw) - k] << np.uint64(8 * k)
    return found


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64).view(np.int64)


class Table:
    """Positions of distinct 64-bit keys, looked up for whole arrays."""

    def __init__(self, keys: np.ndarray):
        self.shift = np.uint64(64 - max(int(len(keys)).bit_length(), 1))
        slot = self._slot(keys)
        self.order = np.argsort(slot, kind="stable")
        self.keys = keys[self.order]
        self.first = np.searchsorted(slot[self.order], np.arange((1 << int(64 - self.shift)) + 1)).astype(np.int32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key among those that the table was made of, or -1."""
        slot = self._slot(keys)
        at, end = self.first[slot], self.first[slot + 1]
        found = np.full(len(keys), -1)
        left = np.flatnonzero(at < end)
        while len(left):
            here = at[left]
            same = self.keys[here] == keys[left]
            found[left[same]] = self.order[here[same]]
            left = left[~same]
            at[left] += 1
            left = left[at[left] < end[left]]
        return found


class Trie:
    """Base-10 log probabilities from edges: context length, context and byte in one number, count."""

    def __init__(self, length: np.ndarray, path: np.ndarray, times: np.ndarray, order: int = ORDER):
        self.order = order
        length, times = length.astype(np.uint64), times.astype(np.float64)
        self.edges = Table(self._key(length, path))
        context, of = np.unique(self._key(length, path >> np.uint64(8)), return_inverse=True)
        self.contexts = Table(context)
        total, kinds = np.bincount(of, times), np.bincount(of).astype(np.float64)
        self.times = np.log10(times - 0.5)
        self.direct = self.times - np.log10(total)[of]
        self.escape = np.log10(kinds / 2) - np.log10(total)
        # what is left of the context that is one byte shorter, without the bytes that this one knows
        shorter = length > 0
        parent_length = length[shorter] - np.uint64(1)
        parent_path = path[shorter] & ((np.uint64(1) << (np.uint64(8) * length[shorter])) - np.uint64(1))
        parent_edge = self.edges.find(self._key(parent_length, parent_path))
        excluded = np.bincount(of[shorter], times[parent_edge], minlength=len(context))
        parent = np.zeros(len(context), np.int64)
        parent[of[shorter]] = of[parent_edge]
        rest_total, rest_kinds = total[parent] - excluded, kinds[parent] - kinds
        self.rest = np.log10(np.maximum(rest_total, 1.0))
        self.rest_escape = np.where(rest_kinds > 0, np.log10(np.maximum(rest_kinds, 1) / 2) - self.rest, 0.0)
        known = int((length == 0).sum())
        self.unseen = -np.log10(max(256 - known, 1))

    @staticmethod
    def _key(length: np.ndarray, path: np.ndarray) -> np.ndarray:
        return (length << np.uint64(56)) | path

    def scores(self, path: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each of the ``paths`` of a text."""
        total, left, last = np.zeros(len(path)), np.arange(len(path)), np.full(len(path), -1)
        for length in range(self.order, -1, -1):
            level = np.uint64(length)
            own = path[left] & np.uint64((1 << 8 * (length + 1)) - 1)
            edge = self.edges.find(self._key(level, own))
            first, late = (edge >= 0) & (last < 0), (edge >= 0) & (last >= 0)
            total[left[first]] += self.direct[edge[first]]
            total[left[late]] += self.times[edge[late]] - self.rest[last[late]]
            left, own, last = left[edge < 0], own[edge < 0], last[edge < 0]
            if not len(left):
                return total
            context = self.contexts.find(self._key(level, own >> np.uint64(8)))
            first, late = (last < 0) & (context >= 0), last >= 0
            total[left[first]] += self.escape[context[first]]
            total[left[late]] += self.rest_escape[last[late]]
            last = context
        total[left] += self.unseen
        return total

    def score(self, path: np.ndarray) -> float:
        """Log probability of a text from its ``paths``."""
        return float(self.scores(path).sum())


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)


def count_corpus(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """Counts over the whole column ``text``: of words (kind 0, key a hash) and byte paths (kind 1)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(kind: int, keys: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(times)],
                                              ["kind", "key", "times"])

        words: Counter = Counter()
        parts, waiting, held, docs = [], [], 0, 0
        for batch in batches:
            for text in batch.column(0):
                own = words_of(text.as_py())
                words.update(own)
                waiting.append(paths(own, order))
                held, docs = held + len(waiting[-1]), docs + 1
                if held > 4_000_000:
                    parts.append(np.unique(np.concatenate(waiting), return_counts=True))
                    waiting, held = [], 0
                    if sum(len(keys) for keys, _ in parts) > 4_000_000:
                        parts = [_summed(parts)]
                if len(words) > 1_000_000:
                    yield rows(0, word_hashes(list(words)), np.array(list(words.values()), np.int64))
                    words.clear()
        if docs:
            parts.append(np.unique(np.concatenate([*waiting, np.empty(0, np.uint64)]), return_counts=True))
            yield rows(0, np.append(word_hashes(list(words)), END_WORD), np.array([*words.values(), docs], np.int64))
            keys, times = _summed(parts)
            yield rows(1, keys.view(np.int64), times)

    return texts.select("text").mapInArrow(count, "kind int, key long, times long").groupBy("kind", "key").agg(
        F.sum("times").alias("times"))


def commonest(counts: DataFrame, most: int) -> Column:
    """Condition for the rows with the largest ``times``, as many as powers of two allow within ``most``."""
    power = F.floor(F.log2("times"))
    taken, least = 0, 64
    for row in sorted(counts.groupBy(power.alias("power")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > most:
            break
        least = row["power"]
    return F.col("times") >= F.lit(1 << least if least < 63 else (1 << 63) - 1)


def common_scores(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The commonest byte paths of ``counts`` (key, times), at most ``most``, and their log probabilities."""
    total = F.sum("times").over(Window.partitionBy(F.shiftrightunsigned("key", 8)))
    common = counts.withColumn("score", F.log10(F.col("times") - 0.5) - F.log10(total)).where(
        commonest(counts, most)).select("key", "score").toArrow()
    return common["key"].to_numpy().view(np.uint64), common["score"].to_numpy()


def path_scores(counts: DataFrame, wanted: DataFrame, order: int = ORDER) -> DataFrame:
    """Log probabilities (key, score) of the distinct byte paths ``wanted`` (key) under the trie of all ``counts``.

    Each task builds the trie of the contexts whose last ``PART_BYTES`` bytes were dealt to it.
    """
    def edges(keys: np.ndarray, times: np.ndarray, lengths: range) -> list[np.ndarray]:
        """Context lengths, paths and counts of the edges that the counted paths have at ``lengths``."""
        found = [_summed([(keys & np.uint64((1 << 8 * (length + 1)) - 1), times)]) for length in lengths]
        return [np.repeat(np.array(lengths), [len(path) for path, _ in found]), *map(np.concatenate, zip(*found))]

    short = counts.groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * PART_BYTES) - 1)).alias("key")).agg(
        F.sum("times").alias("times")).toArrow()
    shared = counts.sparkSession.sparkContext.broadcast(
        edges(short["key"].to_numpy().view(np.uint64), short["times"].to_numpy(), range(PART_BYTES)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = gathered(batches, ["key", "times"])
        keys, times = column["key"].view(np.uint64), column["times"]
        asked = times == 0
        if asked.any():
            long = edges(keys[~asked], times[~asked], range(PART_BYTES, order + 1))
            trie = Trie(*[np.concatenate(both) for both in zip(shared.value, long)], order)
            yield pa.RecordBatch.from_arrays([pa.array(column["key"][asked]), pa.array(trie.scores(keys[asked]))], ["key", "score"])

    part = F.shiftrightunsigned("key", 8).bitwiseAND(F.lit((1 << 8 * PART_BYTES) - 1))
    return counts.select("key", "times").union(wanted.select("key", F.lit(0).cast("long"))).repartition(part).mapInArrow(
        score, "key long, score double")


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of all rows of ``docs`` (doc_id, text) under models of the texts of ``training``.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those in the training texts), ``train_tokens``,
    ``base_score`` (a word model with add-one smoothing) and ``score`` (prediction by partial matching),
    both base-10 logarithms of the text's probability. Null texts count as empty.
    """
    spark = docs.sparkSession
    counts = saved(count_corpus(training), "counts")
    words = counts.where("kind = 0").select("key", "times")
    sums = words.agg(F.coalesce(F.sum("times"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    common = commonest(words, MOST_WORDS)
    known = words.where(common).toArrow()
    table = Table(known["key"].to_numpy().view(np.uint64))
    seen = counts.where("kind = 1").select("key", "times")
    keys, logs = common_scores(seen, MOST_PATHS)
    model = spark.sparkContext.broadcast((Table(keys), logs, table, np.log10(known["times"].to_numpy() + 1.0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_paths, path_logs, table, logs = model.value
        for batch in batches:
            rows = []
            for text in batch.column(1):
                own = words_of(text.as_py())
                hashes = np.append(word_hashes(own), END_WORD)
                at = table.find(hashes.view(np.uint64))
                path = paths(own)
                of = common_paths.find(path)
                rows.append((len(hashes), int((at >= 0).sum()), float(logs[at[at >= 0]].sum()), float(path_logs[of[of >= 0]].sum()),
                             hashes[at < 0], path[of < 0].view(np.int64)))
            tokens, found, total, scores, rare, rare_paths = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens, pa.int64()), pa.array(found, pa.int64()), pa.array(total, pa.float64()),
                 pa.array(scores, pa.float64()), pa.array(rare, pa.list_(pa.int64())), pa.array(rare_paths, pa.list_(pa.int64()))],
                ["row", "n_tokens", "found", "total", "score", "rare", "rare_paths"])

    # the number of a row holds from here on, as it is written with its scores
    numbered = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").select(
        F.struct("row", "doc_id").alias("row"), "text").mapInArrow(
            score, f"row struct<row:long,doc_id:{docs.schema['doc_id'].dataType.simpleString()}>, n_tokens long, found long, total double,"
                   " score double, rare array<long>, rare_paths array<long>"), "scores")
    rare = numbered.select("row.row", F.explode("rare").alias("key")).join(words.where(~common), "key").select(
        "row", F.lit(1).alias("found"), F.log10(F.col("times") + 1.0).alias("total"), F.lit(0.0).alias("score"))
    rare_paths = numbered.select("row.row", F.explode("rare_paths").alias("key"))
    scored = saved(path_scores(seen, rare_paths.select("key").distinct()), "paths")
    more = rare.union(rare_paths.join(scored, "key").select("row", F.lit(0), F.lit(0.0), "score")).groupBy("row").agg(
        *[F.sum(name).alias(f"more_{name}") for name in ("found", "total", "score")])
    each = float(np.log10(sums["tokens"] + sums["words"] + 1))

    def whole(name: str) -> Column:
        return F.col(name) + F.coalesce(f"more_{name}", F.lit(0))

    return numbered.select("row.*", "n_tokens", "found", "total", "score").join(saved(more, "more"), "row", "left").select(
        "doc_id", "n_tokens", whole("found").alias("n_known"), F.lit(sums["tokens"]).cast("long").alias("train_tokens"),
        (whole("total") - F.col("n_tokens") * each).alias("base_score"), whole("score").alias("score"))


def code_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents, learnt from the six sevenths that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_documents(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Benchmark items that leaked into training documents.

The items form an inverted index with BM25 weights, cut into blocks of items. Every passage of every
document is a query. The highest weight that a block holds for each word bounds what its items can
score, so blocks that can't reach the threshold are skipped, and the items of the others are scored
in full. Items above the threshold are then compared word for word: a leak needs the question and
the answer to stand in the passage.

Weights are divided by the item's score for its own text, so that the threshold means the same for
short and long items. A passage is twice as long as the longest item, and half of it overlaps the
next one, so that each leak lies whole in one passage.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import repeat
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

SHINGLE_WORDS = 5
OVERLAP = 0.8
#: Share of an item's score for its own text that a passage must reach.
THRESHOLD = 0.7
BLOCK_ITEMS = 8
#: A word in more blocks than this is bounded by one weight for all of them.
COMMON_BLOCKS = 256
#: Items of one index. More items are searched by more indexes, each broadcast on its own.
INDEX_ITEMS = 20_000
K1, B = 1.2, 0.75

#: ASCII letters in lower case, and a blank for each ASCII character that is no letter or digit.
_FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

LEAK = "item_id long, score double, question_overlap double, answer_overlap double, first_word int"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(_FOLDED).split()


def shingles(words: list[bytes], width: int = SHINGLE_WORDS) -> set[bytes]:
    """Runs of ``width`` words; the whole list if it is shorter."""
    width = min(width, len(words))
    return {b" ".join(words[k: k + width]) for k in range(len(words) - width + 1)} if words else set()


class ItemIndex:
    """Inverted index of items (item_id, question, answer) with the highest weight of each block."""

    def __init__(self, items: list[tuple[int, str | None, str | None]], threshold: float = THRESHOLD):
        parts = [(item, words_of(question), words_of(answer)) for item, question, answer in items]
        self.items = [part for part in parts if len(part[1]) + len(part[2]) >= SHINGLE_WORDS]
        self.threshold = threshold
        counts = [Counter(question + answer) for _, question, answer in self.items]
        lengths = [sum(count.values()) for count in counts]
        self.longest = max(lengths, default=1)
        holders = Counter(word for count in counts for word in count)
        self.vocabulary = {word: k for k, word in enumerate(holders)}
        self.postings: dict[int, dict[int, list[tuple[int, float]]]] = defaultdict(lambda: defaultdict(list))
        mean = sum(lengths) / max(len(lengths), 1)
        for item, (count, length) in enumerate(zip(counts, lengths)):
            weight = {
                word: log(1 + (len(counts) - holders[word] + 0.5) / (holders[word] + 0.5))
                * times * (K1 + 1) / (times + K1 * (1 - B + B * length / mean))
                for word, times in count.items()}
            own = sum(weight.values())
            for word, value in weight.items():
                self.postings[item // BLOCK_ITEMS][self.vocabulary[word]].append((item, value / own))
        self.postings = {block: dict(words) for block, words in self.postings.items()}
        self._bound_blocks()

    def _bound_blocks(self) -> None:
        """Highest weights: one for all blocks for words that many blocks hold, else one for each block."""
        highest = [(word, block, max(value for _, value in found))
                   for block, words in self.postings.items() for word, found in words.items()]
        spread = Counter(word for word, *_ in highest)
        common = {word for word, blocks in spread.items() if blocks > COMMON_BLOCKS}
        self.common = np.zeros(len(self.vocabulary) + 1)
        for word, _, value in highest:
            if word in common:
                self.common[word] = max(self.common[word], value)
        rare = sorted(x for x in highest if x[0] not in common)
        self.block = np.array([block for _, block, _ in rare], np.int64)
        self.value = np.array([value for *_, value in rare], np.float64)
        self.first = np.searchsorted([word for word, *_ in rare], np.arange(len(self.vocabulary) + 2))

    def _candidates(self, ids: np.ndarray, stride: int) -> list[tuple[int, int]]:
        """Passages and blocks whose bound reaches the threshold."""
        passages = max(1, -(-len(ids) // stride) - 1)
        known = np.flatnonzero(ids < len(self.vocabulary))
        at, size = known // stride, len(self.vocabulary)
        # a word lies in the passage that begins with its stride and in the one before, and counts once in each
        seen = np.unique(np.concatenate([at, at - 1]) * size + np.tile(ids[known], 2))
        at, word = seen // size, seen % size
        inside = (at >= 0) & (at < passages)
        at, word = at[inside], word[inside]
        common = np.bincount(at, self.common[word], minlength=passages)
        low, many = self.first[word], self.first[word + 1] - self.first[word]
        posting = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        bound = np.repeat(common, len(self.postings)) + np.bincount(
            np.repeat(at, many) * len(self.postings) + self.block[posting], self.value[posting],
            minlength=passages * len(self.postings))
        found = np.flatnonzero(bound >= self.threshold)
        return list(zip((found // len(self.postings)).tolist(), (found % len(self.postings)).tolist()))

    def search(self, text: str | None) -> list[dict]:
        """The leaked items of a whole text, each with its best passage."""
        words = words_of(text)
        if not words or not self.items:
            return []
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(len(self.vocabulary))), np.int64, len(words))
        best: dict[int, dict] = {}
        for passage, block in self._candidates(ids, self.longest):
            start = passage * self.longest
            inside = set(ids[start: start + 2 * self.longest].tolist())
            scores: dict[int, float] = defaultdict(float)
            for word, found in self.postings[block].items():
                if word in inside:
                    for item, value in found:
                        scores[item] += value
            there = None
            for item, score in scores.items():
                if score < self.threshold or score <= best.get(item, {"score": 0})["score"]:
                    continue
                there = there or shingles(words[start: start + 2 * self.longest])
                line = b" %s " % b" ".join(words[start: start + 2 * self.longest])
                item_id, *parts = self.items[item]
                shares = []
                for part in parts:
                    own = shingles(part)
                    whole = len(part) < SHINGLE_WORDS and b" %s " % b" ".join(part) in line
                    shares.append(1.0 if whole or not part else len(own & there) / len(own))
                if min(shares) >= OVERLAP:
                    best[item] = {"item_id": item_id, "score": score, "question_overlap": shares[0],
                                  "answer_overlap": shares[1], "first_word": start}
        return list(best.values())


def leaks(docs: DataFrame, items: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> Column:
    """Column with the array of items that leaked into the whole ``text``; empty where none did.

    ``items`` has item_id, question and answer. A missing answer needs no match. Items of fewer than
    five words are no evidence and aren't searched; null and empty texts hold no leak. Repeated items
    are each reported.
    """
    spark = docs.sparkSession
    parts = max(1, -(-items.count() // INDEX_ITEMS))
    part = F.pmod(F.xxhash64("item_id", "question"), F.lit(parts))
    found = []
    for k in range(parts):
        rows = items.where(part == k).select("item_id", "question", "answer").collect()
        shared = spark.sparkContext.broadcast(ItemIndex(sorted(map(tuple, rows), key=str), threshold))
        found.append(_search_column(shared)(docs[text]))
    return F.concat(*found)


def _search_column(shared):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()),
                               ("answer_overlap", pa.float64()), ("first_word", pa.int32())]))

    @arrow_udf(f"array<struct<{LEAK.replace(' ', ':').replace(',:', ',')}>>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.search(t.as_py()) for t in texts], kind)

    return search


def items_of(benchmark: DataFrame) -> DataFrame:
    """Items with their last sentence as the answer; those of one sentence have none."""
    pattern = r"(?s)^(.*?[.?!])\s+([^.?!]+[.?!]*)\s*$"
    answer = F.regexp_extract("text", pattern, 2)
    return benchmark.select(
        "item_id", F.when(answer == "", F.col("text")).otherwise(F.regexp_extract("text", pattern, 1)).alias("question"),
        answer.alias("answer"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each benchmark item found in a document: doc_id, item_id, score, overlaps and place."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    items = items_of(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.select("doc_id", F.explode(leaks(docs, items)).alias("leak")).select("doc_id", "leak.*")

"""Removal of passages that an earlier document already has, by suffix trees over words.

Only the suffixes that can take part in a repeat are sorted, and never all in one place:

1. Each window of ``WINDOW`` words has an anchor, the run of ``ANCHOR`` words in it with the lowest hash.
   Neighbouring windows share anchors, so a text is cut into a few segments. A segment whose anchor is in
   no other document holds no repeat.
2. The different segments that are left are dealt to groups by their anchor. Where more of them share an
   anchor than one task should hold, their suffixes are dealt by the words that they start with instead,
   and the more of them start alike, the longer is the prefix that splits them.
3. Each group has a suffix tree of its own. Suffixes that pass through one node at a depth of ``WINDOW``
   words start with the same window, and the node knows the smallest document below it.

Copies of a segment meet as one leaf, however many documents share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from wardline.llm.common import saved

WINDOW = 50
ANCHOR = 16
#: Different segments or suffixes that one tree holds.
GROUP_ROWS = 2_000
#: Words of the prefixes that split larger groups, tried in turn.
PREFIXES = (4, 12, 25)
#: Bytes of texts that are hashed at once.
CHUNK = 1 << 20

_BASE = 0xD1342543DE82EF95
_BYTES = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _powers(base: int, many: int) -> np.ndarray:
    found = np.full(many, base, np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E6C63D0676A9A99)
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word: a run of bytes other than blanks, tabs and line breaks."""
    found, at = [], 0
    while at < len(text):
        end = at + CHUNK
        while end < len(text) and not _IS_SPACE[text[end]]:
            end += 1
        raw = np.frombuffer(text, np.uint8, min(end, len(text)) - at, at)
        letter = ~_IS_SPACE[raw]
        edge = np.flatnonzero(np.diff(letter, prepend=False, append=False))
        lengths = edge[1::2] - edge[::2]
        if len(lengths):
            first = np.cumsum(lengths) - lengths
            place = np.arange(lengths.sum()) - np.repeat(first, lengths)
            found.append(_mixed(np.add.reduceat(_BYTES[raw[letter]] * _powers(_BASE, lengths.max())[place], first)))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def segments(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cuts the windows of hashed words where their anchor changes: first window, windows, hash of the
    anchor, and hash of all words of the segment."""
    up, down = _powers(_BASE, len(words)), _powers(pow(_BASE, -1, 1 << 64), len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up)])
    grams = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(words) - ANCHOR + 1])
    order = np.argsort(grams, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    # the least of each run of so many ranks, from the least up to and from the borders of blocks
    many, windows = WINDOW - ANCHOR + 1, len(words) - WINDOW + 1
    blocks = np.pad(rank, (0, -len(rank) % many), constant_values=len(rank)).reshape(-1, many)
    ahead = np.minimum.accumulate(blocks, 1).ravel()[many - 1:][:windows]
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()[:windows]
    anchor = order[np.minimum(ahead, behind)]
    start = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
    count = np.diff(np.append(start, windows))
    return start, count, grams[anchor[start]], _mixed((sums[start + count + WINDOW - 1] - sums[start]) * down[start])


def tree_nodes(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """The node ``depth`` words below the root of the suffix tree that the suffix from each start passes.

    Paths are named by doubling: a path twice as long is a pair of paths. Suffixes pass one node exactly
    if their first ``depth`` words are equal.
    """
    names, length = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while length < depth:
        step = min(length, depth - length)
        pairs = names[: len(names) - step] * len(words) + names[step:]
        names, length = np.unique(pairs, return_inverse=True)[1].astype(np.int64), length + step
    return names[starts]


def repeated_runs(texts: list[bytes], smallest: np.ndarray) -> tuple[np.ndarray, ...]:
    """For texts and the smallest document that has each: text, first window, windows and the smallest
    document that has these windows, for each run of windows for which that is the same."""
    words = word_hashes(b" ".join(texts))
    lengths = np.array([text.count(b" ") + 1 for text in texts])
    counts = lengths - WINDOW + 1
    text = np.repeat(np.arange(len(texts)), counts)
    window = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    node = tree_nodes(words, (np.cumsum(lengths) - lengths)[text] + window, WINDOW)
    low = np.full(node.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(low, node, smallest[text])
    low = low[node]
    first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(low, prepend=low[0]) != 0))
    return text[first], window[first], np.diff(np.append(first, len(text))), low[first]


def _grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trees of the groups of a partition, which come one after the other; the last group waits for more rows."""
    def grown(table: pa.Table) -> pa.RecordBatch:
        smallest = table["smallest"].to_numpy()
        text, first, windows, low = repeated_runs(table["text"].to_pylist(), smallest)
        wanted = (low < smallest[text]) | table["shared"].to_numpy()[text]
        text, first, windows, low = text[wanted], first[wanted], windows[wanted], low[wanted]
        return pa.RecordBatch.from_arrays(
            [pa.array(table["anchor"].to_numpy()[text]), pa.array(table["whole"].to_numpy()[text]),
             pa.array((table["first"].to_numpy()[text] + first).astype(np.int32)), pa.array(windows.astype(np.int32)), pa.array(low)],
            ["anchor", "whole", "first", "windows", "low"])

    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([waiting, table]) if waiting else table
        group = table["group"].to_numpy()
        ready = int((group != group[-1]).sum()) if len(group) else 0
        if ready:
            yield grown(table[:ready])
        waiting = table[ready:]
    if waiting:
        yield grown(waiting)


def _split_by_prefix(crowded: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The suffixes of segments that are too many for one tree, in groups by prefix, and those that stay too many."""
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                words = [text.split() for text in part["text"].to_pylist()]
                row = np.repeat(np.arange(len(words)), [len(own) - WINDOW + 1 for own in words])
                first = [k for own in words for k in range(len(own) - WINDOW + 1)]
                text = [b" ".join(own[k: k + WINDOW]) for own in words for k in range(len(own) - WINDOW + 1)]
                yield pa.RecordBatch.from_arrays(
                    [*(part[c].take(pa.array(row)) for c in ("anchor", "whole", "smallest", "shared")),
                     pa.array(first, pa.int32()), pa.array(text, pa.binary())],
                    ["anchor", "whole", "smallest", "shared", "first", "text"])

    left = saved(crowded.mapInArrow(suffixes, "anchor long, whole long, smallest long, shared boolean, first int, text binary"), "suffixes")
    groups = []
    for words in PREFIXES:
        keyed = left.withColumn("group", F.xxhash64(F.substring_index(F.decode("text", "UTF-8"), " ", words)))
        large = saved(keyed.groupBy("group").count().where(F.col("count") > GROUP_ROWS).select("group"), "large")
        groups.append(keyed.join(large, "group", "left_anti"))
        left = saved(keyed.join(large, "group", "left_semi").drop("group"), "suffixes")
    return groups, left


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Windows of each text that a smaller document has: ``doc``, ``key`` and ``spans``, an array of
    (first window, windows). ``docs`` has doc, key and text (binary); texts without such windows are left out."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = [], []
            for k, text in enumerate(batch["text"]):
                words = word_hashes(text.as_py())
                if len(words) >= WINDOW:
                    parts.append(segments(words))
                    rows += [k] * len(parts[-1][0])
            if parts:
                start, windows, anchor, whole = (np.concatenate(column) for column in zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].take(pa.array(rows)), batch["key"].take(pa.array(rows)), pa.array(start.astype(np.int32)),
                     pa.array(windows.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                    ["doc", "key", "start", "windows", "anchor", "whole"])

    pieces = saved(docs.mapInArrow(cut, "doc long, key long, start int, windows int, anchor long, whole long"), "pieces")
    # written first, as Spark splits a crowded anchor only in a join that reads both sides as they are
    shared = saved(pieces.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
                   .where("low < high").select("anchor"), "anchors")
    marks = saved(pieces.join(shared, "anchor", "left_semi"), "marks")
    kinds = marks.groupBy("anchor", "whole").agg(
        F.min(F.struct("doc", "key", "start", "windows")).alias("at"), F.max("doc").alias("high"))
    wanted = kinds.groupBy("at.doc", "at.key").agg(F.collect_list(F.struct(
        "anchor", "whole", (F.col("high") > F.col("at.doc")).alias("shared"), "at.start", "at.windows")).alias("own"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, own in zip(batch["doc"], batch["text"], batch["own"]):
                words, own = text.as_py().split(), own.values
                texts = [b" ".join(words[a: a + b + WINDOW - 1])
                         for a, b in zip(own.field("start").to_pylist(), own.field("windows").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [own.field("anchor"), own.field("whole"), pa.array([doc.as_py()] * len(texts), pa.int64()),
                     own.field("shared"), pa.array([0] * len(texts), pa.int32()), pa.array(texts, pa.binary())],
                    ["anchor", "whole", "smallest", "shared", "first", "text"])

    # one text for each different segment, taken from the smallest document that has it
    texts = saved(docs.join(wanted, ["doc", "key"]).select("doc", "text", "own").mapInArrow(
        extract, "anchor long, whole long, smallest long, shared boolean, first int, text binary"), "segments")
    crowded = saved(texts.groupBy("anchor").count().where(F.col("count") > GROUP_ROWS).select("anchor"), "crowded")
    split, alike = _split_by_prefix(texts.join(crowded, "anchor", "left_semi"))
    groups = texts.join(crowded, "anchor", "left_anti").withColumn("group", F.col("anchor"))
    for part in split:
        groups = groups.unionByName(part)
    found = groups.repartition("group").sortWithinPartitions("group").mapInArrow(
        _grow_trees, "anchor long, whole long, first int, windows int, low long")
    # where too many suffixes share even the longest prefix, each whole window is a prefix: a tree of one node
    nodes = alike.groupBy("text").agg(F.min("smallest").alias("low"))
    found = saved(found.union(alike.join(nodes, "text").where("shared or low < smallest").select(
        "anchor", "whole", "first", F.lit(1).alias("windows"), "low")), "found")
    return marks.select("doc", "key", "start", "anchor", "whole").join(found, ["anchor", "whole"]).where("low < doc").groupBy(
        "doc", "key").agg(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("start"), "windows")).alias("spans"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without the words that a window covers which a smaller doc_id has, too.

    The other columns are kept and followed by ``kept`` (the remaining words, joined by blanks),
    ``n_words`` and ``n_removed``; columns of ``docs`` with these names are replaced. Windows are judged on
    the texts as they came. A null text has no words, and texts shorter than a window stay whole. Rows with
    the same doc_id never take words from each other, and a null doc_id counts as larger than all others.
    """
    added = ["kept", "n_words", "n_removed"]

    @arrow_udf("kept string, n_words long, n_removed long")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, spans):
            words = text.as_py().split()
            kept, end = [], 0
            for start, windows in sorted((x["start"], x["windows"]) for x in own.as_py() or []):
                kept += words[end:start]
                end = max(end, start + windows + WINDOW - 1)
            kept += words[end:]
            rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        columns = zip(*rows) if rows else [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.int64(), pa.int64()))], added)

    others = [c for c in docs.columns if c.lower() not in (*added, "text")]
    keyed = docs.select(
        F.struct(*others).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.xxhash64("text").alias("key"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    spans = saved(repeated_spans(keyed.select("doc", "key", "text")), "spans")
    return keyed.join(spans, ["doc", "key"], "left").select("row", remove("text", "spans").alias("found")).select("row.*", "found.*")


def first_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document stand in a smaller one already, and the SHA-256 of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

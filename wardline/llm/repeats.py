"""Removal of byte strings that occur more than once in a corpus, by a depth-limited radix sort.

Each window of ``WINDOW`` bytes is a suffix that is ordered through its first ``WINDOW`` bytes only,
so that equal groups are exactly the repeated strings. The passes go from coarse to fine digits:

1. The first digit of a window is its anchor, the run of ``ANCHOR`` bytes in it with the lowest hash.
   Neighbouring windows share anchors, so a text is cut into a few segments of windows instead of one
   row for each byte. A segment whose anchor occurs nowhere else is unique, and one whose anchor has
   the same text around it everywhere is repeated as a whole.
2. Only the different texts of the other segments are sorted on, eight bytes a pass, and windows that
   are alone in their group leave after each pass.

Texts that many documents share meet as counts or as one copy. An anchor with very many different
surroundings isn't sorted in one task; its windows are counted by their hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from wardline.llm.common import saved

WINDOW = 200
ANCHOR = 48
#: Different segments of one anchor that one task sorts.
SORTED_SEGMENTS = 20_000
#: Bytes of a text that are cut at once.
CHUNK = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int) -> np.ndarray:
    found = np.full(CHUNK + WINDOW, base, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def segments(raw: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Cuts the windows of a text where their anchor changes: start, windows, place of the anchor in
    the first window, hash of the anchor, and hash of all bytes of the segment."""
    many = WINDOW - ANCHOR + 1
    for at in range(0, len(raw) - WINDOW + 1, CHUNK):
        part = raw[at: at + CHUNK + WINDOW - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * _UP[: len(part)], out=sums[1:])
        grams = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * _DOWN[: len(part) - ANCHOR + 1])
        # the lowest hash of each run of grams, with its place in the lower bits: the first one wins a tie
        ranked = (grams & ~np.uint64(0xFFFFF)) | np.arange(len(grams), dtype=np.uint64)
        windows = len(part) - WINDOW + 1
        blocks = np.pad(ranked, (0, -len(ranked) % many), constant_values=np.uint64((1 << 64) - 1)).reshape(-1, many)
        ahead = np.minimum.accumulate(blocks, 1).ravel()[many - 1:][:windows]
        behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()[:windows]
        anchor = (np.minimum(ahead, behind) & np.uint64(0xFFFFF)).astype(np.int64)
        start = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
        count = np.diff(np.append(start, windows))
        whole = _mixed((sums[start + count + WINDOW - 1] - sums[start]) * _DOWN[start])
        yield start + at, count, anchor[start] - start, grams[anchor[start]], whole


def repeated_windows(anchor: np.ndarray, place: np.ndarray, texts: list[bytes]) -> list[np.ndarray]:
    """For each segment text, the windows that occur in another one, too, with the anchor at one place."""
    raw = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    ends = np.cumsum([len(text) for text in texts])
    counts = np.array([len(text) - WINDOW + 1 for text in texts])
    segment = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = (ends - [len(text) for text in texts])[segment] + number
    # a group has one anchor at one distance from the start of the window
    group = np.unique(anchor, return_inverse=True)[1][segment] * (2 * WINDOW) + place[segment] - number + WINDOW
    left = np.arange(len(begin))
    for digit in range(0, WINDOW, 8):
        word = np.zeros(len(left), np.uint64)
        for k in range(8):
            word = (word << np.uint64(8)) | raw[begin[left] + digit + k]
        order = np.lexsort((word, group))
        left, group, word = left[order], group[order], word[order]
        fresh = np.ones(len(left) + 1, bool)
        fresh[1:-1] = (group[1:] != group[:-1]) | (word[1:] != word[:-1])
        shared = ~(fresh[:-1] & fresh[1:])
        left, group = left[shared], np.cumsum(fresh[:-1])[shared]
    found = np.zeros(len(begin), bool)
    found[left] = True
    return [np.flatnonzero(own) for own in np.split(found, np.cumsum(counts)[:-1])]


def runs(numbers: np.ndarray) -> list[tuple[int, int]]:
    """Runs of successive numbers as (first, how many)."""
    if not len(numbers):
        return []
    first = np.flatnonzero(np.diff(numbers, prepend=numbers[0] - 2) != 1)
    return list(zip(numbers[first].tolist(), np.diff(np.append(first, len(numbers))).tolist()))


def _sort_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))]
    table.sort(key=lambda row: row[0])
    at = 0
    while at < len(table):
        end = min(at + 4_000, len(table))
        while end < len(table) and table[end][0] == table[end - 1][0]:
            end += 1
        anchor, whole, place, texts = zip(*table[at:end])
        found = [(a, w, first, count) for a, w, own in zip(anchor, whole, repeated_windows(np.array(anchor), np.array(place), texts))
                 for first, count in runs(own)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*found), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], ["anchor", "whole", "first", "windows"])
        at = end


def _count_windows(texts: DataFrame) -> DataFrame:
    """The same result as sorting, for anchors with too many segments, from counts of window hashes."""
    number = F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - WINDOW)).alias("first")
    windows = texts.select("anchor", "whole", "bytes", number).select(
        "anchor", "whole", "first", F.md5(F.substring("bytes", F.col("first") + 1, F.lit(WINDOW))).alias("window"))
    shared = windows.groupBy("window").count().where("count > 1").select("window")
    return windows.join(shared, "window").select("anchor", "whole", "first", F.lit(1).alias("windows"))


def repeated_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Repeated windows of each different text: ``key`` (its MD5), ``packed`` (the text, compressed) and
    ``spans``, an array of (first window, windows), null where nothing is repeated. One row per row of
    ``docs``, whose other columns are kept in the struct ``row``."""
    @arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([zstandard.compress((t.as_py() or "").encode(), 3) for t in texts], pa.binary())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, parts = [], []
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part in segments(np.frombuffer((value.as_py() or "").encode(), np.uint8)):
                    keys += [key] * len(part[0])
                    parts.append(part)
            if parts:
                start, count, place, anchor, whole = (np.concatenate(column) for column in zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.binary()), pa.array(start.astype(np.int64)), pa.array(count.astype(np.int32)),
                     pa.array(place.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                    ["key", "start", "windows", "place", "anchor", "whole"])

    key = F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))
    pieces = docs.select(key.alias("key"), text).mapInArrow(
        cut, "key binary, start long, windows int, place int, anchor long, whole long")
    shared = saved(
        pieces.groupBy("anchor").agg(F.count("*").alias("times"), F.min("whole").alias("low"), F.max("whole").alias("high"))
        .where("times > 1").select("anchor", (F.col("low") == F.col("high")).alias("alike")), "anchors")
    marks = saved(pieces.join(shared, "anchor").select("key", "start", "windows", "place", "anchor", "whole", "alike"), "marks")

    keyed = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("row"), key.alias("key"), packed(text).alias("packed"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                raw = zstandard.decompress(value)
                rows += [(x["anchor"], x["whole"], x["place"], raw[x["start"]: x["start"] + x["windows"] + WINDOW - 1]) for x in own]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary()))], ["anchor", "whole", "place", "bytes"])

    # one text for each different segment, taken from one document that has it
    kinds = saved(marks.where("not alike").groupBy("anchor", "whole").agg(
        F.count("*").alias("times"), F.min(F.struct("key", "start", "windows", "place")).alias("at"))
        .select("anchor", "whole", "times", "at.*"), "kinds")
    wanted = kinds.groupBy("key").agg(F.collect_list(F.struct("anchor", "whole", "place", "start", "windows")).alias("own"))
    texts = saved(keyed.select("key", "packed").join(wanted, "key").select("packed", "own").mapInArrow(
        extract, "anchor long, whole long, place int, bytes binary").dropDuplicates(["anchor", "whole"]), "segments")
    crowded = saved(texts.groupBy("anchor").count().where(F.col("count") > SORTED_SEGMENTS).select("anchor"), "crowded")
    sorted_texts = texts.join(crowded, "anchor", "left_anti").select("anchor", "whole", "place", "bytes").repartition("anchor")
    found = sorted_texts.mapInArrow(_sort_segments, "anchor long, whole long, first int, windows int").union(
        _count_windows(texts.join(crowded, "anchor", "left_semi"))).union(
        kinds.where("times > 1").select("anchor", "whole", F.lit(0).alias("first"), "windows"))

    spans = marks.where("alike").select("key", "start", "windows").union(
        marks.where("not alike").select("key", "start", "anchor", "whole").join(saved(found, "found"), ["anchor", "whole"])
        .select("key", (F.col("start") + F.col("first")).alias("start"), "windows"))
    # copies of a text bring the same spans
    spans = saved(spans.distinct().groupBy("key").agg(F.collect_list(F.struct("start", "windows")).alias("spans")), "spans")
    return keyed.join(spans, "key", "left")


def removed_bytes(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each byte removed that a repeated window covers.

    The other columns of ``docs`` are kept and followed by ``kept`` (binary), ``n_bytes``,
    ``n_removed`` and ``n_spans``. Matches never cross documents; windows are judged on the texts as
    they came. A null text is empty, texts shorter than a window stay, and copies of a longer text go
    altogether. Columns of ``docs`` with the name of an added one are replaced.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]

    @arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def remove(packed: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for value, own in zip(packed, spans):
            raw = zstandard.decompress(value.as_py())
            kept, end, removed, count = [], 0, 0, 0
            for start, windows in sorted((x["start"], x["windows"]) for x in own.as_py() or []):
                if start > end or not count:
                    kept.append(raw[end:start])
                    count += 1
                    end = start
                after = max(end, start + windows + WINDOW - 1)
                removed, end = removed + after - end, after
            rows.append((b"".join([*kept, raw[end:]]), len(raw), removed, count))
        return pa.StructArray.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 4, (pa.binary(), *[pa.int64()] * 3))],
            added)

    return repeated_spans(docs.drop(*added), text).select("row", remove("packed", "spans").alias("found")).select("row.*", "found.*")


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is repeated, and the SHA-256 of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return removed_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Token ids packed into rows of one length, ready to train on.

Documents are tokenised whole, closed by an end-of-text id, and cut into pieces of the row length
where they are longer. Each task packs the pieces of its own documents by best fit, longest first,
so nothing is shuffled and no document is truncated.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

#: Runs of white space that the split pattern can't take in one go.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{100000,}")
ROW_LENGTH = 2_048
#: Tokens that a task holds before it packs them.
POOL_TOKENS = 4_000_000
RANKS_FILE = "byte_bpe_50k.tiktoken"

#: Split pattern that belongs to the byte-level rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizer:
    """Byte-level BPE from the content of a rank file."""

    def __init__(self, ranks: bytes, split: str = SPLIT):
        self.made_from = ranks, split
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.end = len(table)
        self.encoding = tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=table, special_tokens={})

    def __reduce__(self):
        return Tokenizer, self.made_from

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text and the end-of-text id; only the latter for a null or empty text."""
        text, ids, at = text or "", [], 0
        for run in LONG_SPACE.finditer(text):
            # such a run is one piece, but for its last sign, which goes with the word after it
            end = run.end() - (run.end() < len(text))
            ids += self.encoding.encode_ordinary(text[at: run.start()]) + self.encoding._encode_single_piece(text[run.start(): end])
            at = end
        return np.array(ids + self.encoding.encode_ordinary(text[at:]) + [self.end], np.uint32)


class Capacities:
    """Open rows by free places, under a segment tree that finds the fullest row with enough of them."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.open = [False] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _mark(self, free: int) -> None:
        node = free + self.leaves
        self.open[node] = bool(self.rows[free])
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        if len(self.rows[free]) == 1:
            self._mark(free)

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns the free places and number of the best row for ``need`` places."""
        node = need + self.leaves
        while not self.open[node]:
            while node % 2 and node > 1:
                node //= 2
            if node <= 1:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        free = node - self.leaves
        row = self.rows[free].pop()
        if not self.rows[free]:
            self._mark(free)
        return free, row


def best_fit(lengths: np.ndarray, row_length: int) -> list[list[int]]:
    """Pieces of each row, by number, when each goes to the fullest row that it fits, longest first."""
    rows: list[list[int]] = []
    free = Capacities(row_length)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        left, row = free.take(need) or (row_length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if left > need:
            free.add(left - need, row)
    return rows


def pack(docs: DataFrame, ranks: bytes, row_length: int = ROW_LENGTH) -> DataFrame:
    """Rows of ``row_length`` token ids that hold all documents (doc_id, text) whole.

    - ``input_ids``: little-endian unsigned ids, two bytes each, or four if the vocabulary needs them;
      filled up with the end-of-text id.
    - ``position_ids``: position of each id in its segment, 0 where a segment begins and in the filling.
    - ``cu_seqlens``: 0 and the ends of the segments.
    - ``doc_ids``, ``doc_starts``: the document of each segment, and the place of its first id in it.

    Null and empty texts give a segment of the end-of-text id only. Repeated documents are packed as
    often as they occur; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Tokenizer(ranks))

    def rows(pieces: list[tuple[int | None, int, np.ndarray]], end: int) -> Iterator[pa.RecordBatch]:
        kind = "<u2" if end < 1 << 16 else "<u4"
        packed = best_fit(np.array([len(ids) for *_, ids in pieces]), row_length)
        for at in range(0, len(packed), 1_000):
            part = packed[at: at + 1_000]
            ids = np.full((len(part), row_length), end, kind)
            positions = np.zeros((len(part), row_length), np.int32)
            ends = []
            for k, own in enumerate(part):
                ends.append([0])
                for piece in own:
                    low, high = ends[-1][-1], ends[-1][-1] + len(pieces[piece][2])
                    ids[k, low:high] = pieces[piece][2]
                    positions[k, low:high] = np.arange(high - low)
                    ends[-1].append(high)
            yield pa.RecordBatch.from_arrays([
                pa.array([row.tobytes() for row in ids], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * row_length), pa.array(positions.ravel())),
                pa.array(ends, pa.list_(pa.int32())),
                pa.array([[pieces[piece][0] for piece in own] for own in part], pa.list_(pa.int64())),
                pa.array([[pieces[piece][1] for piece in own] for own in part], pa.list_(pa.int64())),
            ], ["input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_starts"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, pieces, held = shared.value, [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py())
                pieces += [(doc_id, at, ids[at: at + row_length]) for at in range(0, len(ids), row_length)]
                held += len(ids)
                if held >= POOL_TOKENS:
                    yield from rows(pieces, tokenizer.end)
                    pieces, held = [], 0
        yield from rows(pieces, tokenizer.end)

    return docs.select("doc_id", "text").mapInArrow(
        fill, "input_ids binary, position_ids array<int>, cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>")


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """Content of a rank file in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_ranks())

"""Packed training rows: token ids of several documents per fixed-length row.

Each task packs what it reads, a pool of documents at a time, by best-fit
decreasing: the longest piece first, into the open row with the smallest gap
that holds it. A segment tree over gap sizes finds that gap. Documents longer
than a row are cut into pieces and lose nothing. Next to the ids stand the
cumulative lengths of the pieces, for attention within a document, and position
ids that start again with each piece.

A null or empty text has only its end token. Repeated rows are packed each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from vellum.llm.batches import map_batches
from vellum.llm.tokens import tokenizer_at

CAPACITY = 4096
END_ID = 1
PAD_ID = 0
POOL_TOKENS = 1 << 23
ROWS_AT_ONCE = 256


class GapTree:
    """Which gap sizes are open, as a segment tree over 0..capacity."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.width)

    def add(self, gap: int, n: int) -> None:
        """Open (n = 1) or close (n = -1) a gap of this size."""
        at = gap + self.width
        while at:
            self.open[at] += n
            at //= 2

    def smallest(self, need: int) -> int | None:
        """The smallest open gap of at least ``need``."""
        at = need + self.width
        while not self.open[at]:
            while at & 1:  # a right child: nothing further right below this parent
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.width:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        return at - self.width


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of the pieces in each row, by best-fit decreasing."""
    rows: list[list[int]] = []
    tree, by_gap = GapTree(capacity), defaultdict(list)
    for piece in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        gap = tree.smallest(lengths[piece])
        if gap is None:
            gap, row = capacity, len(rows)
            rows.append([])
        else:
            row = by_gap[gap].pop()
            tree.add(gap, -1)
        rows[row].append(piece)
        if gap > lengths[piece]:
            by_gap[gap - lengths[piece]].append(row)
            tree.add(gap - lengths[piece], 1)
    return rows


def packed_rows(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, end: int = END_ID, pad: int = PAD_ID) -> DataFrame:
    """One row per packed sequence.

    ``input_ids`` and ``position_ids`` are ``capacity`` little-endian unsigned 32-bit
    numbers each, as bytes that ``numpy.frombuffer`` reads without a copy, the rest
    filled with ``pad`` and 0; ``cumulative_lengths`` starts with 0 and ends with the
    number of tokens; ``ids`` and ``starts`` say which document each piece comes
    from and how many of its tokens come before the piece.
    """
    last, counting = np.array([end], "<u4").tobytes(), np.arange(capacity, dtype="<u4")
    names = ["sequence_id", "input_ids", "position_ids", "cumulative_lengths", "ids", "starts"]

    def write(pool: list[tuple[object, int, bytes]], first: int, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        rows = best_fit([len(p[2]) // 4 for p in pool], capacity)
        for at in range(0, len(rows), ROWS_AT_ONCE):
            part = rows[at : at + ROWS_AT_ONCE]
            ids, places = np.full((len(part), capacity), pad, "<u4"), np.zeros((len(part), capacity), "<u4")
            ends = []
            for k, pieces in enumerate(part):
                ends.append(np.cumsum([0, *(len(pool[p][2]) // 4 for p in pieces)]).tolist())
                ids[k, : ends[-1][-1]] = np.frombuffer(b"".join([pool[p][2] for p in pieces]), "<u4")
                for a, b in zip(ends[-1], ends[-1][1:]):
                    places[k, a:b] = counting[: b - a]
            columns = [
                pa.array(np.arange(len(part)) + (first + at)),
                pa.array([row.tobytes() for row in ids], pa.binary()),
                pa.array([row.tobytes() for row in places], pa.binary()),
                pa.array(ends, pa.list_(pa.int32())),
                pa.array([[pool[p][0] for p in pieces] for pieces in part], pa.list_(kind)),
                pa.array([[pool[p][1] for p in pieces] for pieces in part], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, pool, tokens, kind = TaskContext.get().partitionId() << 33, [], 0, pa.null()
        for batch in batches:
            kind = batch.column(0).type
            for doc, ids in zip(batch.column(0).to_pylist(), tokenizer_at(tokenizer).encode(batch.column(1))):
                ids += last
                pool += [(doc, at // 4, ids[at : at + 4 * capacity]) for at in range(0, len(ids), 4 * capacity)]
                tokens += len(ids) // 4
                if tokens >= POOL_TOKENS:
                    yield from write(pool, first, kind)
                    first, pool, tokens = first + len(pool), [], 0
        yield from write(pool, first, kind)

    kind = documents.schema[key].dataType.simpleString()
    fields = f"sequence_id bigint, input_ids binary, position_ids binary, cumulative_lengths array<int>, ids array<{kind}>, starts array<bigint>"
    return map_batches(documents.select(key, text), run, fields)

"""Best-fit packing of a whole corpus into training sequences of fixed capacity.

Documents become pieces of at most ``capacity`` tokens. Packing then runs in
supersteps, one for each piece length from the longest down: all pieces of that
length look for their successor among the gaps, the smallest gap that still
holds them; ranks settle who gets which, the r-th piece taking the r-th such
gap; the gaps shrink, and the next superstep follows. That is best-fit
decreasing over the corpus.

Pieces of one length, and sequences with one gap, are interchangeable. The
sweep therefore works on runs of them, of which there are only so many as the
capacity allows, whatever the number of documents. Ranking the pieces and
placing them by their ranks is distributed; a length that many pieces share is
ranked in parts.

A null or empty text has only its end token. Repeated rows are packed each.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.batches import map_batches
from vellum.llm.tokens import tokenizer_at
from vellum.session import cut_lineage

CAPACITY = 4096
END_ID = 1
RANKED_TOGETHER = 1000


def pieces_of(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, end: int = END_ID) -> DataFrame:
    """(id, piece, start, length, ids_crc32) of each piece; only documents over ``capacity`` tokens have several."""
    last = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, number, starts, lengths, sums = [], [], [], [], []
            for row, ids in enumerate(tokenizer_at(tokenizer).encode(batch.column(1))):
                ids += last
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append(row)
                    number.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(number, pa.int32()), *(pa.array(c, pa.int64()) for c in (starts, lengths, sums))],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    kind = documents.schema[key].dataType.simpleString()
    return map_batches(documents.select(key, text), cut, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def match(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over ``counts`` pieces of each length.

    Rows (length, first rank, first sequence, offset): from that rank on, the
    pieces of this length take one sequence after the other, at this offset.
    """
    runs, opened = [], 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap size: runs (first sequence, how many)
    sizes: list[int] = []

    def release(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
            else:
                gap, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            # A gap that takes a piece stays the smallest sufficient one for as long as it holds another.
            each = min(gap // length, left)
            used = min(n, left // each)
            for k in range(each):
                runs.append((length, rank, first, capacity - gap + k * length))
                rank += used
            left -= used * each
            release(gap - each * length, first, used)
            if gap < capacity:
                release(gap, first + used, n - used)
            elif used < n:  # the last new sequence takes what is left
                runs += [(length, rank + k, first + used, k * length) for k in range(left)]
                release(gap - left * length, first + used, 1)
                left = 0
    return np.array(runs, np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``."""
    columns = pieces.columns
    pieces = cut_lineage(pieces.withColumn("row", F.monotonically_increasing_id()))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = match(counts, capacity)
    parts = pieces.sparkSession.createDataFrame([(n, -(-c // RANKED_TOGETHER)) for n, c in counts.items()], "length bigint, parts bigint")
    dealt = pieces.join(F.broadcast(parts), "length").withColumn("part", F.pmod(F.xxhash64("row"), "parts"))
    ahead = dealt.groupBy("length", "part").count().withColumn("ahead", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("row"))
    ranked = dealt.withColumn("within", within).join(ahead.drop("count"), ["length", "part"])
    shared = pieces.sparkSession.sparkContext.broadcast(runs)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        keys = (runs[:, 0] << 44) + runs[:, 1]
        order = np.argsort(keys)
        for batch in batches:
            length, rank = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            run = order[np.searchsorted(keys[order], (length << 44) + rank, "right") - 1]
            found = [runs[run, 2] + rank - runs[run, 1], runs[run, 3]]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], *map(pa.array, found)], [*columns, "sequence_id", "offset"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name in columns]
    chosen = ranked.select(F.col("length").alias("at_length"), (F.col("ahead") + F.col("within") - 1).alias("rank"), *(F.col(f"`{c}`") for c in columns))
    return chosen.mapInArrow(place, ", ".join([*fields, "sequence_id bigint, offset bigint"]))

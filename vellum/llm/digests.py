"""Document fingerprints from improbable features.

Every window of ``WINDOW`` bytes of a text has an entropy. How often each
entropy occurs in the corpus says how telling a window is: the rarer, the
better. Within each neighbourhood of ``WINDOW`` consecutive windows the rarest
one (the leftmost of equals) gains a point, and windows with ``LEAST_POINTS``
are the text's features. They are hashed into a chain of Bloom filters, a new
one after every ``PER_FILTER`` features. Two fingerprints are compared by the
overlap of their filters' bits, set against the overlap that chance would give.

A text of fewer than ``SHORT`` bytes has too few neighbourhoods to choose from;
all its runs of ``SHORT_WINDOW`` bytes are features instead. Up to twice that
length a text has both kinds, so that it can be like shorter and longer ones. A null or empty
text has an empty fingerprint, which is like another empty one and unlike all
others.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.batches import map_batches, texts_of

WINDOW = 64
LEAST_POINTS = 16
LEVELS = 1000
WEAKEST_ENTROPY = 0.1  # of the highest possible; below it a window is little but repeats
PER_FILTER = 160
FILTER_BYTES = 256
HASHES = 5
SHORT = 4 * WINDOW
SHORT_WINDOW = 8
BYTES_AT_ONCE = 1 << 17

_STEPS = np.arange(WINDOW + 1)
_LOGS = np.round(_STEPS * np.log2(np.maximum(_STEPS, 1)) * 1024).astype(np.int64)
_GAIN = np.diff(_LOGS)  # of one more equal byte in the window


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of each window of ``data``, from 0 to ``LEVELS``.

    A window's sum of n * log(n) changes only by the byte that enters and the
    byte that leaves, which need the number of their equals among the
    neighbours before and after them.
    """
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for d in range(1, WINDOW):
        same = data[d:] == data[:-d]
        before[d:] += same
        after[:-d] += same
    total = np.cumsum(_GAIN[before])
    total[WINDOW:] -= np.cumsum(_GAIN[after[:-WINDOW]])
    return LEVELS - total[WINDOW - 1 :] * LEVELS // _LOGS[-1]


def groups(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that are handled together: about ``BYTES_AT_ONCE``, or one longer text."""
    first = size = 0
    for k, t in enumerate(texts):
        if k > first and size + len(t) > BYTES_AT_ONCE:
            yield first, k
            first, size = k, 0
        size += len(t)
    if texts:
        yield first, len(texts)


def rarity_ranks(documents: DataFrame, text: str = "text") -> np.ndarray:
    """For each entropy level its rank by how seldom it occurs in all texts, 0 for the rarest."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            texts = [t.encode() for t in texts_of(batch.column(0))]
            for a, b in groups(texts):
                data = np.frombuffer(b"".join(texts[a:b]), np.uint8)
                if len(data) >= WINDOW:
                    inside = np.ones(len(data), bool)
                    for end in np.cumsum([len(t) for t in texts[a:b]]):
                        inside[max(0, end - WINDOW + 1) : end] = False
                    seen += np.bincount(entropy_levels(data)[inside[: len(data) - WINDOW + 1]], minlength=LEVELS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS + 1), pa.int64()), pa.array(seen)], ["level", "n"])

    rows = map_batches(documents.select(text), count, "level bigint, n bigint").groupBy("level").agg(F.sum("n").alias("n")).collect()
    seen = np.zeros(LEVELS + 1)
    for r in rows:
        seen[r["level"]] = r["n"]
    seen[: int(LEVELS * WEAKEST_ENTROPY)] = np.inf
    ranks = np.empty(LEVELS + 1, np.int64)
    ranks[np.lexsort((-np.arange(LEVELS + 1), seen))] = np.arange(LEVELS + 1)
    return ranks


def _spread(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of bytes."""
    mixed = np.zeros(len(words), np.uint64)
    for column in np.ascontiguousarray(words).view("<u8").T:
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _rare_features(texts: list[bytes], ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of the chosen windows, in their order; texts have ``SHORT`` bytes at least."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    order = (ranks[entropy_levels(data)] << 40) + np.arange(len(data) - WINDOW + 1)
    winner = order
    for step in (1, 2, 4, 8, 16, 32):
        winner = np.minimum(winner[:-step], winner[step:])
    inside = np.ones(len(data), bool)
    inside[(ends[:, None] - np.arange(1, 2 * WINDOW - 1)).ravel()] = False
    places = winner[inside[: len(winner)]] & ((1 << 40) - 1)
    edges = np.flatnonzero(np.diff(places, prepend=-1, append=-1))
    chosen = places[edges[:-1]][np.diff(edges) >= LEAST_POINTS]
    missing = np.setdiff1d(np.arange(len(texts)), np.searchsorted(ends, chosen, "right"))
    rarest = [int(order[starts[k] : ends[k] - WINDOW + 1].min()) & ((1 << 40) - 1) for k in missing]
    chosen = np.sort(np.concatenate([chosen, np.array(rarest, np.int64)]))
    return np.searchsorted(ends, chosen, "right"), _spread(np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen])


def _all_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of each run of ``SHORT_WINDOW`` bytes; texts aren't empty."""
    padded = [t.ljust(SHORT_WINDOW, b"\0") for t in texts]
    runs = [np.lib.stride_tricks.sliding_window_view(np.frombuffer(t, np.uint8), SHORT_WINDOW) for t in padded]
    return np.repeat(np.arange(len(texts)), [len(r) for r in runs]), _spread(np.concatenate(runs))


def _features(texts: list[bytes], ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of the features of all texts, by text."""
    sizes = np.array([len(t) for t in texts])
    long, short = np.flatnonzero(sizes >= SHORT), np.flatnonzero((sizes > 0) & (sizes < 2 * SHORT))
    owners, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for some, found in ((short, _all_features), (long, lambda t: _rare_features(t, ranks))):
        if len(some):
            owner, mixed = found([texts[k] for k in some])
            owners.append(some[owner])
            hashes.append(mixed)
    owner, mixed = np.concatenate(owners), np.concatenate(hashes)
    order = np.argsort(owner, kind="stable")
    return owner[order], mixed[order]


def fingerprints(texts: list[str], ranks: np.ndarray) -> list[bytes]:
    """Of each text: its filters, each a byte with its number of features and ``FILTER_BYTES`` of bits."""
    encoded, out = [t.encode() for t in texts], []
    for a, b in groups(encoded):
        owner, hashes = _features(encoded[a:b], ranks)
        sizes = np.bincount(owner, minlength=b - a)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        filters = -(-sizes // PER_FILTER)
        row = np.repeat(np.cumsum(filters) - filters, sizes) + place // PER_FILTER
        table = np.zeros((filters.sum(), 1 + FILTER_BYTES), np.uint8)
        table[:, 0] = np.bincount(row, minlength=len(table))
        for k in range(HASHES):
            bit = (hashes >> np.uint64(11 * k)).astype(np.int64) % (8 * FILTER_BYTES)
            np.bitwise_or.at(table, (row, 1 + bit // 8), (1 << bit % 8).astype(np.uint8))
        cuts = np.cumsum(filters)
        out += [table[e - n : e].tobytes() for e, n in zip(cuts, filters)]
    return out


def likeness(one: bytes, other: bytes) -> float:
    """From 0 (no more alike than chance) to 1: each filter of the shorter fingerprint against its best match in the longer."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    short, long = (np.frombuffer(f, np.uint8).reshape(-1, 1 + FILTER_BYTES) for f in sorted((one, other), key=lambda f: (len(f), f[-1 - FILTER_BYTES], f)))
    total, set_bits = 0.0, np.bitwise_count(long[:, 1:]).sum(axis=1, dtype=np.int64)
    for row in short:
        bits = int(np.bitwise_count(row[1:]).sum(dtype=np.int64))
        both = np.bitwise_count(long[:, 1:] & row[1:]).sum(axis=1, dtype=np.int64)
        chance = bits * set_bits / (8 * FILTER_BYTES)
        total += row[0] * max(0.0, float(((both - chance) / (np.minimum(bits, set_bits) - chance)).max()))
    return min(1.0, total / float(short[:, 0].sum(dtype=np.int64)))


def as_text(fingerprint: bytes) -> str:
    return base64.b64encode(fingerprint).decode()

"""Benchmark decontamination: find benchmark passages inside training documents.

A benchmark item is cut into windows of ``WINDOW`` consecutive words (an item
of fewer words is one window). A set of those windows goes to every task, which
hashes each window of its documents, looks the hash up, and confirms a hit on
the words themselves. The set travels in blocks of at most ``BLOCK_WINDOWS``
windows, one pass over the documents per block, so a broadcast has the same
bound for any benchmark.

Words are runs of digits, a-z and non-ASCII characters after lower-casing A-Z.
A null or empty text has no words. An item without words has no window. Items
that repeat an id count once; a null item id is matched but not listed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.batches import free_name, map_batches, texts_of
from vellum.session import cut_lineage

WINDOW = 13
BLOCK_WINDOWS = 250_000
HITS = "struct<n_words:bigint,spans:array<struct<first:bigint,last:bigint>>,items:array<string>>"
HITS_TYPE = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), ("items", pa.list_(pa.string()))])

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[bytes]:
    return _WORD.findall(text.encode().lower())


def item_windows(benchmark: DataFrame, item: str, text: str, size: int = WINDOW) -> DataFrame:
    """Distinct (window, item) rows: the space-joined words of each window and its item id as text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, body in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                words = words_of(body)
                found = {b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else ()
                yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in found], pa.string()), pa.array([key] * len(found), pa.string())], ["window", "item"])

    return map_batches(benchmark.select(F.col(item).cast("string"), F.col(text)), cut, "window string, item string").distinct()


class WindowSet:
    """One block of benchmark windows, searchable by a rolling hash."""

    def __init__(self, items_of: dict[bytes, list[str | None]]):
        self.items_of = items_of
        self.lengths = sorted({w.count(b" ") + 1 for w in items_of})
        self.seen = np.zeros(1 << 22, bool)
        for words in (w.split(b" ") for w in items_of):
            self.seen[self._slots(self._hashes(words), len(words))] = True

    @staticmethod
    def _hashes(words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)

    @staticmethod
    def _slots(hashes: np.ndarray, length: int) -> np.ndarray:
        """A slot of ``seen`` for each window of ``length`` words."""
        total = hashes[: len(hashes) - length + 1].copy()
        for k in range(1, length):
            total *= _MIX
            total += hashes[k : len(hashes) - length + 1 + k]
        return (total * _MIX) >> np.uint64(42)

    def search(self, documents: list[list[bytes]]) -> dict[int, list[tuple[int, int, list[str | None]]]]:
        """For documents that hold a window: (first word, last word, item ids) of each occurrence."""
        ends = np.cumsum([len(d) for d in documents])
        hashes = self._hashes([w for d in documents for w in d])
        found = defaultdict(list)
        for length in self.lengths:
            if len(hashes) < length:
                continue
            for at in np.flatnonzero(self.seen[self._slots(hashes, length)]).tolist():
                doc = int(np.searchsorted(ends, at, "right"))
                first = at - int(ends[doc]) + len(documents[doc])
                items = self.items_of.get(b" ".join(documents[doc][first : first + length]))
                if items is not None and first + length <= len(documents[doc]):
                    found[doc].append((first, first + length - 1, items))
        return found


def _join_spans(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    joined: list[dict[str, int]] = []
    for first, last in sorted(spans):
        if joined and first <= joined[-1]["last"] + 1:
            joined[-1]["last"] = max(last, joined[-1]["last"])
        else:
            joined.append({"first": first, "last": last})
    return joined


def mark_hits(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", keep: list[str] | None = None, name: str = "hits") -> DataFrame:
    """Add a column of benchmark hits to the columns ``keep`` (default: all) of ``documents``.

    It holds the number of words, the runs of words that lie inside an occurring
    window (first and last word, from 0) and the ids of the items they come from.
    """
    spark = documents.sparkSession
    keep = documents.columns if keep is None else keep
    windows = cut_lineage(item_windows(benchmark, item, item_text))
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    marked, before = documents, None
    for block in range(blocks):
        items_of = defaultdict(list)
        part = windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(blocks)) == block)
        for row in part.toLocalIterator():
            items_of[row["window"].encode()].append(row["item"])
        shared = spark.sparkContext.broadcast(dict(items_of))
        last = block == blocks - 1
        columns = keep if last else documents.columns
        source, before = before, name if last else free_name(documents, "hits_so_far")
        marked = _mark(marked, text, columns, source, before, shared)
        if not last:
            marked = cut_lineage(marked)
    return marked


def _mark(documents: DataFrame, text: str, columns: list[str], source: str | None, name: str, shared) -> DataFrame:
    """One pass: what ``source`` holds already, joined with the hits of this block."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WindowSet(shared.value)
        for batch in batches:
            split = [words_of(t) for t in texts_of(batch.column(0))]
            hits = [{"n_words": len(words), "spans": [], "items": []} for words in split]
            if source:
                hits = batch.column(batch.num_columns - 1).to_pylist()
            for doc, found in known.search(split).items():
                spans = [(s["first"], s["last"]) for s in hits[doc]["spans"]]
                hits[doc]["spans"] = _join_spans(spans + [(a, b) for a, b, _ in found])
                hits[doc]["items"] = sorted({i for *_, items in found for i in items if i is not None} | set(hits[doc]["items"]))
            yield pa.RecordBatch.from_arrays([*batch.columns[1 : 1 + len(columns)], pa.array(hits, HITS_TYPE)], [*columns, name])

    fields = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in columns]
    chosen = [F.col(f"`{text}`").alias("scanned"), *(F.col(f"`{c}`") for c in columns), *([F.col(source)] if source else [])]
    return map_batches(documents.select(*chosen), scan, ", ".join([*fields, f"`{name}` {HITS}"]))


def hit_words(hits: str) -> Column:
    """How many words of the document lie inside benchmark windows."""
    return F.aggregate(F.col(f"{hits}.spans"), F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def is_contaminated(hits: str) -> Column:
    """Whether at least one word in twenty comes from a benchmark."""
    return (hit_words(hits) > 0) & (20 * hit_words(hits) >= F.col(f"{hits}.n_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **names: str) -> DataFrame:
    """The documents of which less than a twentieth comes from a benchmark, unchanged."""
    hits = free_name(documents, "hits")
    return mark_hits(documents, benchmark, name=hits, **names).where(~is_contaminated(hits)).drop(hits)


def cut_spans(documents: DataFrame, benchmark: DataFrame, text: str = "text", **names: str) -> DataFrame:
    """All documents, with the benchmark passages cut out of their texts (characters between their first and last word)."""
    hits = free_name(documents, "hits")
    word = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")

    @F.pandas_udf("string")
    def without(texts, spans):
        out = []
        for body, runs in zip(texts, spans):
            if runs is not None and len(runs):
                places = [m.span() for m in word.finditer(body)]
                for run in reversed(list(runs)):
                    body = body[: places[run["first"]][0]] + body[places[run["last"]][1] :]
            out.append(body)
        return texts.__class__(out)

    marked = mark_hits(documents, benchmark, text=text, name=hits, **names)
    return marked.withColumn(text, without(F.col(text), F.col(f"{hits}.spans"))).select(*documents.columns)

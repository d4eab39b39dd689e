"""SimHash near-duplicates: documents whose fingerprints differ in a few bits.

A fingerprint has a bit for each of the 64 positions of the shingles' XXH64
hashes: set when more than half of a document's shingles set it. Fingerprints
within ``max_bits`` of each other are linked, and linked ones form a component.

Two fingerprints that differ in at most ``max_bits`` places agree in at least
one of ``max_bits + 1`` bit bands, so each band value is a shard, and within a
shard a BK-tree (children keyed by their Hamming distance to the parent) finds
the neighbours, following only the edges that the radius allows. Only distinct
fingerprints travel, and a shard reports at most one link per fingerprint: a
spanning forest, which keeps components whole without listing pairs.

A null, empty or blank text has fingerprint zero and is linked like any other.
Rows with a null id get a fingerprint, and a null component only if all rows
linked to them have null ids as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.batches import free_name, map_batches, texts_of
from vellum.operators.graph import connected_components
from vellum.session import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
LEAF = 64
ROWS_AT_ONCE = 2048


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text as a signed integer."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for w in words:
        at += len(w) + 1
        ends.append(at)
    starts = [0, *(e + 1 for e in ends)]
    size = min(size, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :])], np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[k : k + (1 << 15)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of every document."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, size) for t in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    kind = documents.schema[key].dataType.simpleString()
    return map_batches(documents.select(key, text), digest, f"id {kind}, fingerprint bigint")


class Links:
    """Union-find over positions 0..n-1, joined by whole arrays of pairs."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, at: np.ndarray) -> np.ndarray:
        up = self.parent[at]
        while (self.parent[up] != up).any():
            up = self.parent[up]
        self.parent[at] = up
        return up

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root(a), self.root(b)
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.parent, np.maximum(x, y), np.minimum(x, y))


class BKTree:
    """Points under one pivot, split by their distance to it; small sets stay as flat leaves."""

    def __init__(self, prints: np.ndarray, members: np.ndarray):
        self.members, self.children = members, {}
        if len(members) > LEAF:
            self.pivot = members[0]
            away = np.bitwise_count(prints[members[1:]] ^ prints[self.pivot])
            order = np.argsort(away, kind="stable")
            cuts = np.flatnonzero(np.diff(away[order])) + 1
            for part in np.split(order, cuts):
                self.children[int(away[part[0]])] = (part + 1, None)
            self.children = {d: BKTree(prints, members[at]) for d, (at, _) in self.children.items()}

    def link(self, prints: np.ndarray, queries: np.ndarray, radius: int, links: Links) -> None:
        """Join each query with the members within ``radius``; sets that are one component already are skipped."""
        known = links.root(np.concatenate([queries, self.members]))
        if (known == known[0]).all():
            return
        if not self.children:
            for k in range(0, len(queries), ROWS_AT_ONCE):
                part = queries[k : k + ROWS_AT_ONCE]
                i, j = np.nonzero(np.bitwise_count(prints[part][:, None] ^ prints[self.members][None, :]) <= radius)
                links.join(part[i], self.members[j])
            return
        away = np.bitwise_count(prints[queries] ^ prints[self.pivot]).astype(int)
        near = queries[away <= radius]
        links.join(near, np.full(len(near), self.pivot))
        for distance, child in self.children.items():
            inside = queries[np.abs(away - distance) <= radius]
            if len(inside):
                child.link(prints, inside, radius, links)


def shard_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between distinct fingerprints of one shard: (member, its root) positions."""
    everyone = np.arange(len(prints))
    links = Links(len(prints))
    BKTree(prints, everyone).link(prints, everyone, radius, links)
    roots = links.root(everyone)
    inner = np.flatnonzero(roots != everyone)
    return inner, roots[inner]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) between the ids that stand for distinct fingerprints (columns id, fingerprint)."""
    edges = np.linspace(0, 64, max_bits + 2).astype(int).tolist()
    bands = [F.struct(F.lit(n).alias("band"), F.shiftrightunsigned("fingerprint", a).bitwiseAND((1 << b - a) - 1).alias("value")) for n, (a, b) in enumerate(zip(edges, edges[1:]))]
    shards = prints.select("id", "fingerprint", F.inline(F.array(*bands))).repartition("band", "value").sortWithinPartitions("band", "value")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            rest = columns if rest is None else [np.concatenate(p) for p in zip(rest, columns)]
            cuts = np.flatnonzero((np.diff(rest[2]) != 0) | (np.diff(rest[3]) != 0)) + 1
            if len(cuts):
                yield from linked(rest, [0, *cuts.tolist()])
                rest = [c[cuts[-1] :] for c in rest]
        if rest is not None:
            yield from linked(rest, [0, len(rest[0])])

    def linked(columns: list[np.ndarray], cuts: list[int]) -> Iterator[pa.RecordBatch]:
        found = []
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                member, root = shard_links(columns[1][a:b].view(np.uint64), max_bits)
                if len(member):
                    found.append((columns[0][a:b][member], columns[0][a:b][root]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["src", "dst"])

    return shards.mapInArrow(search, "src bigint, dst bigint").distinct()


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component): the smallest id that a chain of links reaches, the own one included."""
    prints = cut_lineage(fingerprints(documents, key, text, size))
    group = _groups(prints, max_bits)
    named = prints.groupBy("fingerprint").agg(F.min("id").alias("first")).join(group, "fingerprint")
    smallest = named.groupBy("group").agg(F.min("first").alias("component"))
    return prints.join(named.join(smallest, "group").select("fingerprint", "component"), "fingerprint").select("id", "fingerprint", "component")


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, group) of the distinct fingerprints; those that links connect share a group."""
    distinct = prints.select("fingerprint", F.col("fingerprint").alias("id")).distinct()
    links = cut_lineage(near_links(distinct, max_bits))
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    linked = connected_components(ends, links).select(F.col("id").alias("fingerprint"), "component")
    return distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("group"))


def keep_one(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near-duplicates, unchanged: the one with the smallest id.

    Rows that share an id are told apart by their texts; rows without an id come last.
    """
    row, mark, other = (free_name(documents, name) for name in ("text_hash", "dropped_id", "dropped_text_hash"))
    hashed = documents.withColumn(row, F.xxhash64(text))
    prints = cut_lineage(fingerprints(hashed.select(F.struct(F.col(f"`{key}`").alias("id"), F.col(row).alias("text_hash")).alias("row"), F.col(text).alias("text")), "row", "text", size))
    rows = prints.select("id.*", "fingerprint").groupBy("id", "text_hash", "fingerprint").count().join(_groups(prints, max_bits), "fingerprint")
    place = F.struct(F.col("id").isNull(), "id", "text_hash")
    first = rows.groupBy("group").agg(F.min(place).alias("kept"))
    marked = cut_lineage(rows.join(first, "group").select("id", "text_hash", "count", (place == F.col("kept")).alias("stays")))
    same = F.col(f"`{key}`").eqNullSafe(F.col(mark)) & (F.col(row) == F.col(other))
    named = lambda some: some.select(F.col("id").alias(mark), F.col("text_hash").alias(other))
    kept = hashed.join(named(marked.where("not stays")), same, "left_anti")
    repeated = named(marked.where("stays and count > 1"))
    if not repeated.isEmpty():
        kept = kept.join(repeated, same, "left_anti").union(kept.join(repeated, same, "left_semi").dropDuplicates([key, row]))
    return kept.drop(row)

"""Ranked search of documents by the words of short items, exact for any corpus size.

An item's words weigh by their rarity; a document scores by how often it holds
them and how long it is. Only whole numbers are summed, so results don't depend
on the order of work. A first pass counts how many documents hold each word.
In a second one every task indexes the documents it reads, a shard at a time:
documents of equal length norm form a stratum, and the postings of a word lie by
frequency within each stratum, so that an impact is computed once per norm and
frequency. The largest impacts bound what a stratum's documents can score; an
item visits strata from the highest bound down and stops below its k-th score.

Words are runs of digits, a-z and non-ASCII characters after lower-casing A-Z.
Null and empty texts have none: such documents are never found, such items find
nothing. Rows that repeat a document are ranked each; an item that repeats both
id and text is searched once. Equal scores go by ascending document id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.batches import map_batches, texts_of
from vellum.session import cut_lineage, fresh_dir

BLOCK_WORDS = 1 << 18
SHARD_POSTINGS = 1 << 21
LENGTH_SHARE = 90  # per cent of the norm that follows a document's length
_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


@dataclass
class Block:
    """Some items by number, each as the numbers of its words; at most ``BLOCK_WORDS`` words unless one item has more."""

    numbers: dict[bytes, int] = field(default_factory=dict)
    items: list[tuple[int, np.ndarray]] = field(default_factory=list)


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_WORDS).split()


def blocks_of(items: DataFrame, text: str) -> Iterator[Block]:
    block = Block()
    for row in items.toLocalIterator():
        words = set(words_of(row[text] or ""))
        if block.items and len(block.numbers) + len(words) > BLOCK_WORDS:
            yield block
            block = Block()
        block.items.append((row["item"], np.array(sorted(block.numbers.setdefault(w, len(block.numbers)) for w in words), np.int64)))
    if block.numbers:
        yield block


def postings(texts: list[str], numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and for each (text, known word): the text, the word's number and how often it occurs."""
    split = [words_of(t) for t in texts]
    lengths = np.array([len(words) for words in split], np.int64)
    found = np.fromiter(map(numbers.get, chain.from_iterable(split), repeat(-1)), np.int64, lengths.sum())
    pairs = (np.repeat(np.arange(len(texts)), lengths) * len(numbers) + found)[found >= 0]
    pairs, times = np.unique(pairs, return_counts=True)
    return lengths, pairs // len(numbers), pairs % len(numbers), times


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for ``size`` numbers, one range after the other."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


class Shard:
    """An index over some documents, given their norms and (document, word, frequency) of each posting."""

    def __init__(self, norms: np.ndarray, doc: np.ndarray, word: np.ndarray, times: np.ndarray, words: int):
        norm, stratum = np.unique(norms, return_inverse=True)
        order = np.lexsort((-times, stratum[doc], word))
        self.doc, word, times = doc[order], word[order], times[order]
        at = stratum[self.doc]
        most = times.max(initial=0) + 1
        kinds, kind = np.unique(at * most + times, return_inverse=True)
        often = kinds % most
        self.impact = (10**9 * often // (1000 * often + 8 * norm[kinds // most]))[kind]
        self.first = np.flatnonzero(np.diff(word * len(norm) + at, prepend=-1))
        self.size = np.diff(self.first, append=len(word))
        self.stratum, self.strata, self.docs = at[self.first], len(norm), len(norms)
        self.of_word = np.searchsorted(word[self.first], np.arange(words + 1))

    def search(self, words: np.ndarray, weights: np.ndarray, place: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents and their scores; ``place`` orders documents of equal score."""
        size = self.of_word[words + 1] - self.of_word[words]
        runs, weight = _ranges(self.of_word[words], size), np.repeat(weights, size)
        bound = np.bincount(self.stratum[runs], weight * self.impact[self.first[runs]], self.strata)
        order = np.argsort(-bound, kind="stable")
        turn = np.empty(self.strata, np.int64)
        turn[order] = np.arange(self.strata)
        turn, at, step = turn[self.stratum[runs]], 0, 4
        best, score = np.empty(0, np.int64), np.empty(0)
        while at < self.strata and bound[order[at]] > 0 and (len(best) < k or bound[order[at]] >= score[-1]):
            now = (turn >= at) & (turn < at + step)
            some = runs[now]
            rows = _ranges(self.first[some], self.size[some])
            # Sums stay below 2^53, where doubles are exact.
            total = np.bincount(self.doc[rows], np.repeat(weight[now], self.size[some]) * self.impact[rows], self.docs)
            seen = np.flatnonzero(total)
            best, score = np.concatenate([best, seen]), np.concatenate([score, total[seen]])
            if len(score) > k:
                enough = score >= np.partition(score, -k)[-k]
                best, score = best[enough], score[enough]
            first = np.lexsort((place[best], -score))[:k]
            best, score = best[first], score[first]
            at, step = at + step, 2 * step
        return best, score.astype(np.int64)


def search(documents: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item_id, rank, id, score) of the ``k`` best documents with a score above 0 for each item."""
    spark, kind = documents.sparkSession, documents.schema[key].dataType.simpleString()
    numbered = cut_lineage(items.select(F.col(item_key).alias("item_id"), F.col(item_text).alias("words")).distinct().withColumn("item", F.monotonically_increasing_id()))
    folder = fresh_dir(spark, "ranked")
    spark.createDataFrame([], f"item bigint, id {kind}, score bigint").write.parquet(folder)
    for block in blocks_of(numbered, "words"):
        _best_in_shards(documents.select(key, text), block, k, kind).write.mode("append").parquet(folder)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    best = spark.read.parquet(folder).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(numbered.drop("words"), "item").select("item_id", "rank", "id", "score")


def _best_in_shards(documents: DataFrame, block: Block, k: int, kind: str) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(block)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value.numbers
        total = np.zeros(len(numbers) + 2, np.int64)  # documents with each word, documents with any word, all words
        for batch in batches:
            lengths, _, word, _ = postings(texts_of(batch.column(1)), numbers)
            total[:-2] += np.bincount(word, minlength=len(numbers))
            total[-2:] += np.count_nonzero(lengths), lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    counted = dict(map(tuple, map_batches(documents, count, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect()))
    words, n, length = len(block.numbers), counted.get(len(block.numbers), 0), counted.get(len(block.numbers) + 1, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * counted.get(w, 0) + 1))) for w in range(words)], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, parts, held = [], [], 0
        for batch in batches:
            keys.append(batch.column(0))
            parts.append(postings(texts_of(batch.column(1)), shared.value.numbers))
            held += len(parts[-1][1])
            if held >= SHARD_POSTINGS:
                yield best(pa.concat_arrays(keys), parts)
                keys, parts, held = [], [], 0
        if held:
            yield best(pa.concat_arrays(keys), parts)

    def best(keys: pa.Array, parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        lengths, doc, word, times = (np.concatenate(p) for p in zip(*parts))
        starts = np.cumsum([0, *(len(p[0]) for p in parts[:-1])])
        doc += np.repeat(starts, [len(p[1]) for p in parts])
        shard = Shard(100 - LENGTH_SHARE + LENGTH_SHARE * lengths * n // length, doc, word, times, words)
        place = np.empty(len(keys), np.int64)
        place[pc.sort_indices(keys, null_placement="at_start").to_numpy()] = np.arange(len(keys))
        found = [(item, *shard.search(own, weights[own], place, k)) for item, own in shared.value.items]
        item = np.repeat(np.array([i for i, *_ in found], np.int64), [len(d) for _, d, _ in found])
        docs, scores = (np.concatenate([f[c] for f in found]) for c in (1, 2))
        return pa.RecordBatch.from_arrays([pa.array(item), keys.take(pa.array(docs)), pa.array(scores)], ["item", "id", "score"])

    return map_batches(documents, rank, f"item bigint, id {kind}, score bigint")

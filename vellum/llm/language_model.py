"""Scoring documents with a language model learned from the corpus.

Words are counted over all training documents. The ``COMMON_WORDS`` most
frequent ones go to every task; the counts of rarer words reach a document by a
join. A gated recurrent model (see ``recurrent``) then reads every training
document: each task trains a copy on its own, and the copies are averaged by
the number of words they have read, first after an eighth of the documents, so
that the copies start the rest from common ground.

Words are blank-separated, with A-Z lower-cased, and each text ends with an end
token, all that a null or empty text has. Repeated rows count and score each.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm import recurrent
from vellum.llm.batches import map_batches, texts_of
from vellum.session import fresh_dir

END = b""
COMMON_WORDS = 1 << 17
COUNTED_AT_ONCE = 400_000
POOL_WORDS = 3_000_000
FIRST_SHARE = 8


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all documents; the end token is the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            texts = texts_of(batch.column(0))
            for t in texts:
                seen.update(t.encode().lower().split())
            seen[b""] += len(texts)
            if len(seen) > COUNTED_AT_ONCE:
                yield table(seen)
                seen.clear()
        yield table(seen)

    def table(seen: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()).cast(pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    return map_batches(documents.select(text), count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


@dataclass
class Vocabulary:
    """What every task knows about words: the common ones by rank, their counts, totals, and the tail classes' sizes."""

    ranks: dict[bytes, int]
    counts: np.ndarray
    total: int
    distinct: int
    tail: np.ndarray  # words read and distinct words of each tail class

    def __post_init__(self) -> None:
        # By code: a common word's rank, or for rarer words their tail class after all ranks.
        classes = [recurrent.HEAD + recurrent.tail_class(w) for w in list(self.ranks)[recurrent.HEAD :]]
        head = range(min(len(self.ranks), recurrent.HEAD))
        self.ids = np.array([*head, *classes, *range(recurrent.HEAD, recurrent.HEAD + recurrent.TAIL_CLASSES)], np.int32)
        self.logs = np.concatenate([np.log10(self.counts + 1.0), np.zeros(recurrent.TAIL_CLASSES)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Length of each text in words, the codes of all its words, and its words that aren't common."""
        split = [[*t.encode().lower().split(), END] for t in texts]
        lengths = np.array([len(words) for words in split], np.int64)
        codes = np.fromiter(map(self.ranks.get, chain.from_iterable(split), repeat(-1)), np.int32, lengths.sum())
        known = codes >= 0
        rare = list(compress(chain.from_iterable(split), (~known).tolist()))
        codes[~known] = [len(self.ranks) + recurrent.tail_class(w) for w in rare]
        ends = np.concatenate([[0], np.cumsum(~known)])[np.cumsum([0, *lengths])]
        return lengths, codes, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare, pa.binary()).cast(pa.string()))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The vocabulary behind a table of word counts."""
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    words, sizes = [w.encode() for w in common["word"].to_pylist()], common["n"].to_numpy()
    group = F.crc32(F.substring("word", -2, 2).cast("binary")) % recurrent.TAIL_CLASSES
    tail = np.zeros((recurrent.TAIL_CLASSES, 2))
    for r in counts.groupBy(group.cast("int").alias("group")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        tail[r["group"]] = r["n"], r["words"]
    total, distinct = map(int, tail.sum(axis=0))
    for word, n in zip(words[: recurrent.HEAD], sizes.tolist()):
        tail[recurrent.tail_class(word)] -= n, 1
    return Vocabulary(dict(zip(words, range(len(words)))), sizes, total, distinct, tail)


def train(documents: DataFrame, words: Vocabulary, key: str = "doc_id", text: str = "text") -> recurrent.Weights:
    """Weights learned from all ``documents``."""
    sc = documents.sparkSession.sparkContext
    shared = sc.broadcast(words)
    flat = recurrent.flatten(recurrent.initial(words.counts[: recurrent.HEAD].astype(float), words.tail[:, 0]))
    first = F.coalesce(F.pmod(F.xxhash64(F.col(key)), F.lit(FIRST_SHARE)) == 0, F.lit(False))
    for part in (documents.where(first), documents.where(~first)):
        begun = sc.broadcast(flat)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            w = recurrent.unflatten(begun.value.copy())
            memory = {name: np.zeros(shape, np.float32) for name, shape in recurrent.SHAPES.items()}
            read, pool, size = 0, [], 0
            for batch in batches:
                lengths, codes, _ = shared.value.encode(texts_of(batch.column(0)))
                starts = np.zeros(len(codes), bool)
                starts[np.cumsum(lengths) - lengths] = True
                pool.append((shared.value.ids[codes], starts))
                size += len(codes)
                if size >= POOL_WORDS:
                    recurrent.learn(w, *map(np.concatenate, zip(*pool)), memory)
                    read, pool, size = read + size, [], 0
            if pool:
                recurrent.learn(w, *map(np.concatenate, zip(*pool)), memory)
            if read + size:
                yield pa.RecordBatch.from_arrays([pa.array([(recurrent.flatten(w) * np.float64(read + size)).tobytes()], pa.binary()), pa.array([read + size])], ["weights", "words"])

        copies = map_batches(part.select(text), learn, "weights binary, words bigint").rdd.map(lambda r: (np.frombuffer(r["weights"]), r["words"]))
        total, read = copies.treeAggregate((np.zeros(len(flat)), 0), _add, _add)
        if read:
            flat = (total / read).astype(np.float32)
    return recurrent.unflatten(flat)


def _add(a: tuple[np.ndarray, int], b: tuple[np.ndarray, int]) -> tuple[np.ndarray, int]:
    return a[0] + b[0], a[1] + b[1]


def score(documents: DataFrame, counts: DataFrame, words: Vocabulary, weights: recurrent.Weights, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) of every document.

    ``base_score`` is its log10 probability by word frequencies alone (add-one
    smoothing, one share for all unseen words), ``score`` that by the model.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((words, weights))
    names = ["id", "n_tokens", "n_known", "frequencies", "score", "rare"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append((batch.column(0), *shared.value[0].encode(texts_of(batch.column(1)))))
            size += len(held[-1][2])
            if size >= POOL_WORDS:
                yield table(held)
                held, size = [], 0
        if held:
            yield table(held)

    def table(held: list[tuple[pa.Array, np.ndarray, np.ndarray, pa.ListArray]]) -> pa.RecordBatch:
        (known, w), (keys, lengths, codes, rare) = shared.value, zip(*held)
        lengths, codes, rare = np.concatenate(lengths), np.concatenate(codes), pa.concat_arrays(rare)
        ids, logs, starts = known.ids[codes], known.logs[codes], np.cumsum(lengths) - lengths
        # The model gives a tail word's class; its share of the class is its share of the class's words.
        sizes = np.concatenate([np.zeros(recurrent.HEAD), np.log10(known.tail.sum(axis=1) + 1)])
        inner = np.where(ids < recurrent.HEAD, 0, logs - sizes[ids])
        chances = recurrent.score(w, np.split(ids, starts[1:])) / math.log(10)
        columns = [
            pa.concat_arrays(keys),
            pa.array(lengths),
            pa.array(lengths - np.diff(rare.offsets.to_numpy())),
            pa.array(np.add.reduceat(logs, starts)),
            pa.array(chances + np.add.reduceat(inner, starts)),
            rare,
        ]
        return pa.RecordBatch.from_arrays(columns, names)

    kind = documents.schema[key].dataType.simpleString()
    fields = f"id {kind}, n_tokens bigint, n_known bigint, frequencies double, score double, rare array<string>"
    found = stored(map_batches(documents.select(key, text), read, fields).withColumn("row", F.monotonically_increasing_id()), "scored")
    per_row = found.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    share = math.log10(words.total + words.distinct + 1)
    return found.drop("rare").join(per_row, "row", "left").select(
        "id",
        "n_tokens",
        (F.col("n_known") + more).alias("n_known"),
        (F.col("frequencies") + logs - F.col("n_tokens") * share).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back."""
    folder = fresh_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)

"""Language identification: multinomial logistic regression on character n-grams.

A text becomes the relative frequencies of its 1- to ``LONGEST``-character
n-grams (letters lower-cased, everything else one blank), hashed to ``BUCKETS``
features and weighted by inverse document frequency, counted over all training
documents. The weights are learned by follow-the-regularised-leader with an
elastic-net penalty, on at most ``SAMPLE_ROWS`` labelled documents shared out
evenly between the languages. A temperature fitted on a fifth of that sample,
which the weights never saw, turns scores into probabilities.

A text that is null or holds no letter gets ``und`` with score 0. Labels that
are null or empty teach nothing. Without any labelled text all get ``und``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.batches import free_name, map_batches, texts_of

UNKNOWN = "und"
BUCKETS = 1 << 16
LONGEST = 3
SAMPLE_ROWS = 4000
SCALE = 20.0
POSITIONS_AT_ONCE = 1 << 19
EPOCHS = 3
STEP, SMOOTH, L1, L2 = 0.5, 1.0, 1e-3, 1e-3


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 32 if it is no letter."""
    table = np.full(sys.maxunicode + 1, 32, np.uint32)
    for c in range(sys.maxunicode + 1):
        if (ch := chr(c)).isalpha():
            table[c] = ord(ch.lower()[0])
    return table


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature of each n-gram as (positions x lengths), the first position of each text, and whether it has a letter.

    Texts are set apart by blanks, so a text's n-grams don't depend on its neighbours.
    """
    gap = " " * LONGEST
    padded = _letters()[np.frombuffer((gap[1:] + gap.join(texts) + gap).encode("utf-32-le", "replace"), np.uint32)]
    codes = padded[: len(padded) - LONGEST + 1]
    starts = np.cumsum([0, *(len(t) + LONGEST for t in texts)])[:-1]
    rolled, columns = np.zeros(len(codes), np.uint32), []
    for n in range(LONGEST):
        rolled = rolled * np.uint32(0x01000193) + padded[n : n + len(codes)] + np.uint32(n + 1)
        columns.append((rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1))
    lettered = np.add.reduceat(codes != 32, starts, dtype=np.int64) > 0 if texts else np.zeros(0, bool)
    return np.stack(columns, axis=1), starts, lettered


@dataclass
class LanguageModel:
    """Weights per feature and language (document frequencies folded in), and the fitted temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        if not texts or not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        features, starts, lettered = grams(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(features), POSITIONS_AT_ONCE):
            part = features[at : at + POSITIONS_AT_ONCE]
            first, last = np.searchsorted(starts, [at, at + len(part) - 1], "right")
            inner = np.append(0, starts[first:last] - at)
            for column in part.T:
                sums[first - 1 : last] += np.add.reduceat(self.weights[column], inner, axis=0)
        sizes = np.diff(np.append(starts, len(features)))[:, None] * LONGEST
        chances = softmax((sums / sizes + self.bias) / self.temperature)
        best = chances.argmax(axis=1)
        names = [self.languages[b] if has else UNKNOWN for b, has in zip(best, lettered)]
        return names, np.where(lettered, chances.max(axis=1), 0.0).tolist()


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def inverse_frequencies(documents: DataFrame, text: str) -> np.ndarray:
    """log((1 + documents) / (1 + documents with the feature)) of each feature, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            texts = texts_of(batch.column(0))
            if not texts:
                continue
            features, starts, _ = grams(texts)
            for a, b in zip(starts, [*starts[1:], len(features)]):
                has = np.zeros(BUCKETS, bool)
                has[features[a:b].ravel()] = True
                seen[:-1] += has
            rows += len(texts)
        seen[-1] = rows
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(seen[used])], ["feature", "n"])

    rows = map_batches(documents.select(text), count, "feature bigint, n bigint").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(BUCKETS + 1)
    seen[rows["feature"].to_numpy()] = rows["n"].to_numpy()
    return np.log((1 + seen[-1]) / (1 + seen[:-1]))


def sample(documents: DataFrame, key: str, text: str, label: str, size: int = SAMPLE_ROWS) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """(language, features, relative frequencies) of at most ``size`` labelled rows, each language with an equal share; copies of a row count once."""
    usable = documents.where((F.col(label) != "") & F.col(text).isNotNull())
    rows = usable.select(F.col(text).alias("text"), F.col(label).alias("label"), F.xxhash64(key, text).alias("draw"))
    sizes = rows.groupBy("label").agg(F.approx_count_distinct("draw").alias("count"))
    languages = sizes.count()
    if not languages:
        return []
    each = max(1, size // languages)
    # A threshold leaves a few times the wanted rows of any language, so ranking them is small work.
    likely = F.col("draw") / 2.0**64 + 0.5 < (4 * each + 50) / F.col("count")
    ranked = rows.join(F.broadcast(sizes), "label").where(likely).select("label", "draw").distinct()
    chosen = ranked.withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy("draw"))).where(F.col("place") <= each)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            features, starts, _ = grams(texts_of(batch.column(1)))
            found = [np.unique(features[a:b], return_counts=True) for a, b in zip(starts, [*starts[1:], len(features)])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f.astype(np.int32) for f, _ in found], pa.list_(pa.int32())), pa.array([(n / n.sum()).astype(np.float32) for _, n in found], pa.list_(pa.float32()))], ["label", "features", "shares"])

    texts = rows.join(F.broadcast(chosen.select("label", "draw")), ["label", "draw"], "left_semi").dropDuplicates(["label", "draw"])
    got = map_batches(texts.select("label", "text"), measure, "label string, features array<int>, shares array<float>").toArrow()
    found = zip(got["label"].to_pylist(), (x.values.to_numpy() for x in got["features"]), (x.values.to_numpy() for x in got["shares"]))
    return sorted(found, key=lambda x: (x[2].tobytes(), x[0]))[: size + languages]


def follow_leader(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int) -> np.ndarray:
    """FTRL-proximal over the rows; the last feature is the bias. Returns (features + 1) x classes weights."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * L1 - z[at]
        return np.where(np.abs(z[at]) > L1, pull / ((SMOOTH + np.sqrt(n[at])) / STEP + L2), 0.0)

    mix = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for k in mix.permutation(len(rows)):
            label, at, x = rows[k]
            w = weights(at)
            error = softmax(x @ w)
            error[label] -= 1
            slope = x[:, None] * error
            rate = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / STEP
            z[at] += slope - rate * w
            n[at] += slope**2
    return weights(slice(None))


def train(documents: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang", size: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit the classifier on the labelled rows of ``documents``."""
    rows = sample(documents, key, text, label, size)
    languages = sorted({r[0] for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    rarity = inverse_frequencies(documents, text)
    place = {name: k for k, name in enumerate(languages)}
    scaled = (rarity * SCALE).astype(np.float32)
    ready = [(place[name], np.append(f, np.int32(BUCKETS)), np.append(s * scaled[f], np.float32(1))) for name, f, s in rows]
    del rows
    fitted = [r for k, r in enumerate(ready) if k % 5] or ready
    held = ready[::5]
    w = follow_leader(fitted, len(languages))
    scores, truth = np.array([x @ w[at] for _, at, x in held]), np.array([r[0] for r in held])
    # Even without a mistake in the sample, one more row may hold one: aim for the rule of succession, not for 1.
    aim = (np.eye(len(languages))[truth] * len(truth) + 1) / (len(truth) + len(languages))
    losses = {t: -(aim * np.log(softmax(scores / t) + 1e-12)).sum(axis=1).mean() for t in np.geomspace(0.05, 20, 60)}
    return LanguageModel(languages, (w[:-1] * scaled[:, None]).astype(np.float32), w[-1], min(losses, key=losses.get))


def identify(documents: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Columns ``keep`` (default: all) of ``documents`` with the predicted language and its probability."""
    keep = documents.columns if keep is None else keep
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = shared.value.predict(texts_of(batch.column(0)))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.string()), pa.array(scores, pa.float64())], [*keep, *names])

    fields = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep]
    chosen = [F.col(f"`{text}`").alias("scanned"), *(F.col(f"`{c}`") for c in keep)]
    return map_batches(documents.select(*chosen), predict, ", ".join([*fields, f"`{names[0]}` string, `{names[1]}` double"]))


def accepted(name: str, score: str, least: float) -> Column:
    """Whether a language was recognised with at least this probability."""
    return (F.col(name) != UNKNOWN) & (F.col(score) >= least)


def keep_recognised(documents: DataFrame, least: float = 0.3, **columns: str) -> DataFrame:
    """The documents whose language the classifier, trained on their own labels, recognises; unchanged.

    Without any labelled text there is nothing to learn from: a ``ValueError``.
    """
    names = (free_name(documents, "language_found"), free_name(documents, "language_score"))
    model = train(documents, **columns)
    if not model.languages and not documents.isEmpty():
        raise ValueError("no document has both a text and a language label to learn from")
    marked = identify(documents, model, columns.get("text", "text"), names=names)
    return marked.where(accepted(*names, least)).drop(*names)

"""Whitening of embeddings: uncorrelated components of equal variance.

The principal axes come from a Golub-Kahan-Lanczos bidiagonalisation of the
centred vectors X. Each step multiplies X by a direction and the result by X
transposed, in one pass over all rows, of which a task returns one vector of
sums. What is as long as the table stays with the rows: a left vector u is kept
as the direction w that gives it, u = Xw, so that it too can be made orthogonal
to all earlier ones. The small bidiagonal matrix has X's singular values, and
its singular vectors turn the directions into axes.

A start vector can miss one of two axes with the same variance. So once the
leading axes have settled the search starts again at right angles to all
before, until a new start finds nothing larger, or all directions are used.

Vectors that are null, empty or hold null or non-finite components are left
out; repeated rows count each. Axes without variance are not components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.batches import map_batches
from vellum.llm.vectors import is_whole, matrix_of, shape_of

COMPONENTS = 8
SETTLED = 1e-14
NOTHING = 1e-7  # of the largest deviation; below that rounding hides the rest
PART_BYTES = 64 << 20  # of vectors that a task goes over in each pass, or less to use all cores


@dataclass
class Whitening:
    """What whitens a vector: ``(vector - sums / rows) @ axes / deviations``."""

    rows: int
    sums: np.ndarray
    axes: np.ndarray  # one column a component
    deviations: np.ndarray
    explained: np.ndarray  # share of the total variance
    error: float  # largest entry by which the whitened vectors' covariance departs from the identity


def bidiagonal_axes(product, components: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading axes of X, one a column, and their singular values; ``product(z)`` is X'Xz."""
    draw = np.random.default_rng(0)
    right, lefts, images = (np.zeros((0, components)) for _ in range(3))  # v, w and X'u, one a row
    matrix, begun, link, largest = np.zeros((components, components)), 0, 0.0, 0.0

    def apart(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - right.T @ (right @ v)
        return v

    after = draw.standard_normal(components)
    while len(right) < components:
        step = len(right)
        if not link:
            after = apart(draw.standard_normal(components))
        v = after / np.linalg.norm(after)
        right = np.vstack([right, v])
        z = v - link * lefts[-1] if link else v
        image = product(z)
        for _ in range(2):
            share = images @ z
            z, image = z - share @ lefts, image - share @ images
        length = np.sqrt(max(0.0, z @ image))
        largest = max(largest, length)
        if length <= NOTHING * largest or not length:
            z, image, length = np.zeros(components), np.zeros(components), 0.0
        lefts, images = np.vstack([lefts, z / (length or 1)]), np.vstack([images, image / (length or 1)])
        matrix[step, step] = length
        after = apart(images[-1] - length * v)
        link = np.linalg.norm(after)
        own, values, _ = np.linalg.svd(matrix[begun : step + 1, begun : step + 1])
        if link <= NOTHING * largest or np.all(link * np.abs(own[-1, :wanted]) <= SETTLED * largest):
            before = np.linalg.svd(matrix[:begun, :begun], compute_uv=False)
            if len(before) >= wanted and values[0] <= before[wanted - 1]:
                break
            begun, link = step + 1, 0.0
        elif step + 1 < components:
            matrix[step, step + 1] = link
    used = len(right)
    _, values, turned = np.linalg.svd(matrix[:used, :used])
    kept = min(wanted, np.count_nonzero(values > NOTHING * max(values, default=0)))
    return right.T @ turned[:kept].T, values[:kept]


def fit(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn from all usable rows; ``components`` is the most that are returned."""
    usable = vectors.where(is_whole(vector)).select(F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    rows, size = shape_of(usable, "vector")
    if not rows:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([matrix_of(batch.column(0), size).tobytes()], pa.binary())], ["rows"])

    # There are many short passes, so a table in many small partitions would cost more in tasks than in work.
    parts = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-rows * size * 8 // PART_BYTES))
    packed = map_batches(usable, pack, "rows binary").rdd.map(lambda r: np.frombuffer(r["rows"]).reshape(-1, size)).coalesce(parts)
    packed = packed.persist(StorageLevel.MEMORY_AND_DISK)
    sums = packed.map(lambda x: x.sum(axis=0)).reduce(np.add)
    mean = sums / rows

    def product(z: np.ndarray) -> np.ndarray:
        return packed.map(lambda x: (x - mean).T @ ((x - mean) @ z)).reduce(np.add) / rows

    axes, deviations = bidiagonal_axes(product, size, components)
    spread = packed.map(lambda x: ((x - mean) ** 2).sum()).reduce(np.add) / rows
    shared = product(axes / deviations) if len(deviations) else axes
    error = np.abs((axes / deviations).T @ shared - np.eye(len(deviations))).max(initial=0.0)
    packed.unpersist()
    return Whitening(rows, sums, axes, deviations, deviations**2 / spread if spread else deviations, float(error))


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding", name: str = "whitened") -> DataFrame:
    """The usable rows with their whitened vectors as another column, an array of doubles."""
    usable = vectors.where(is_whole(vector))
    mean, turn = model.sums / max(1, model.rows), model.axes / model.deviations
    names = [*vectors.columns, name]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (matrix_of(batch.column(0), len(mean)) - mean) @ turn
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))], names)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema]
    chosen = usable.select(F.col(f"`{vector}`").cast("array<double>").alias("used"), *(F.col(f"`{c}`") for c in vectors.columns))
    return map_batches(chosen, apply, ", ".join([*fields, f"`{name}` array<double>"]))

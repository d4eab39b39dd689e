"""How much of a document's fingerprint survives an edit.

The edit overwrites the last quarter of a document with the start of the next
one. The same comparison with the next document itself shows what unrelated
texts score.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm import digests
from vellum.llm.batches import map_batches

RANGE_BYTES = 32 << 20


def with_next(documents: DataFrame, key: str, text: str) -> DataFrame:
    """(id, text, next_text) by ascending id; the first document follows the last.

    Ranges of ids are put in order side by side. Each also gets the first
    document of the next range, so that its last one finds its successor. Null
    ids come first, null texts count as empty, rows that share an id go by text.
    """
    spark = documents.sparkSession
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    rows = documents.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"), place.alias("place"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(4 * spark.sparkContext.defaultParallelism, size // RANGE_BYTES)
    cuts = rows.select(F.percentile_approx("place", [k / ranges for k in range(1, ranges)], 10_000)).first()[0] or []
    edges = [float("-inf"), *sorted({float(c) for c in cuts} or {0.0}), float("inf")]
    split = Bucketizer(splits=edges, inputCol="double_place", outputCol="range")
    rows = split.transform(rows.withColumn("double_place", F.col("place").cast("double"))).drop("double_place").withColumn("range", F.col("range").cast("int"))
    firsts = sorted(map(tuple, rows.groupBy("range").agg(F.min("place")).collect()))
    follows = [(first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)]
    heads = spark.createDataFrame(follows, "place bigint, range int")
    guests = rows.drop("range").join(F.broadcast(heads), "place").select(*rows.columns, F.lit(True).alias("guest"))
    order = Window.partitionBy("range").orderBy("guest", "place", "text")
    found = rows.withColumn("guest", F.lit(False)).union(guests).repartitionByRange(ranges, "range").withColumn("next_text", F.lead("text").over(order))
    return found.where(~F.col("guest")).select("id", "text", "next_text")


def edit_survival(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text and its edited text, and how like the first is to the second and to the next text's."""
    shared = documents.sparkSession.sparkContext.broadcast(digests.rarity_ranks(documents, text))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, following = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            edited = [t[: len(t) - len(t) // 4] + n[: len(t) // 4] for t, n in zip(texts, following)]
            own = digests.fingerprints(texts, shared.value)
            # In order, the next text is mostly the next row's.
            apart = [k for k, n in enumerate(following) if k + 1 == len(texts) or texts[k + 1] != n]
            others = dict(zip(apart, digests.fingerprints([following[k] for k in apart], shared.value)))
            after = digests.fingerprints(edited, shared.value)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
                    pa.array(map(digests.as_text, own), pa.string()),
                    pa.array(map(digests.as_text, after), pa.string()),
                    pa.array([digests.likeness(a, b) for a, b in zip(own, after)], pa.float64()),
                    pa.array([digests.likeness(a, others[k] if k in others else own[k + 1]) for k, a in enumerate(own)], pa.float64()),
                ],
                ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    kind = documents.schema[key].dataType.simpleString()
    fields = f"id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return map_batches(with_next(documents, key, text), compare, fields)

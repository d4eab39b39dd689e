"""Jobs over a folder of tables: each takes (spark, folder) and returns its result.

The operators have general interfaces; a job applies one of them to a whole
table with production settings and derives a compact, comparable result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm import bestfit, collisions, decontaminate, edit_survival, language, language_model, lexical, licenses, packing, simhash, surrogates, whitening
from vellum.llm.batches import id_remainder
from vellum.llm.vectors import is_whole
from vellum.session import read_table

TOKENIZER = "word_bpe_49k.json"
# Set VELLUM_SURROGATE_KEY to a secret of your own; with the default anyone can test guesses against the stand-ins.
SURROGATE_KEY = os.environ.get("VELLUM_SURROGATE_KEY", "vellum").encode()


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words inside benchmark passages, the items they come from, and the verdict."""
    marked = decontaminate.mark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])
    return marked.select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        decontaminate.hit_words("hits").alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated("hits").alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest document id reachable through near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the predicted language and its probability, learned from three quarters of the labelled rows."""
    documents = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = language.train(documents.where(~held_out))
    found = language.identify(documents, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates, and how many entities that were."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(documents, SURROGATE_KEY, count="n_entities")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pieces of the documents packed into sequences, by the default tokenizer."""
    pieces = bestfit.pieces_of(documents, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return bestfit.pack(pieces).withColumnRenamed("id", "doc_id")


def fingerprint_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint, that of its edited text, and how like they are."""
    return edit_survival.edit_survival(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def packed_id_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows of 4096 token ids with piece boundaries, positions and the documents they come from."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.packed_rows(read_table(spark, folder, "documents"), tokenizer)


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Each licence statement in a document: the line, the licence and how well its wording fits."""
    return licenses.scan(read_table(spark, folder, "documents").select("doc_id", "text"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its log10 probability by word frequencies and by a recurrent model, learned from six sevenths of the documents."""
    documents = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 7) == 2
    training = documents.where(~held_out)
    counts = language_model.stored(language_model.word_counts(training), "word-counts")
    words = language_model.vocabulary(counts)
    found = language_model.score(documents, counts, words, language_model.train(training, words))
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(words.total).cast("long").alias("train_tokens"), "base_score", "score"
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    found = lexical.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every row whose id is divisible by 20."""
    found = collisions.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on up to eight whitened components, learned from whole-number entries, with its squared deviation."""
    scaled = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000)
    vectors = read_table(spark, folder, "embeddings").where(is_whole("embedding")).select("vec_id", scaled.alias("x"))
    model = whitening.fit(vectors, "x")
    sums = F.lit([int(s) for s in model.sums]).cast("array<bigint>")
    apart = F.zip_with("x", sums, lambda x, s: F.lit(model.rows).cast("bigint") * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: total + d * d)
    explained = F.lit([float(e) for e in model.explained]).cast("array<double>")
    return whitening.whiten(vectors, model, "x").select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.rows).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.error).alias("identity_error"),
    )

"""The corpus operators as jobs over a data folder.

Each job takes a session and a folder with the tables ``documents``, ``labels``,
``embeddings`` and ``benchmark``. Tokenizer files come from the folder in the
environment variable ``TOKENIZER_DIR`` unless a path is given.
"""

from __future__ import annotations

import os
import string

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens.llm import (
    contamination,
    language,
    licences,
    manifest,
    neighbours,
    packing,
    pseudonyms,
    similar_documents,
    similar_vectors,
    token_counts,
    token_shards,
    toxicity,
    whitening,
)
from crmlens.llm.samples import fold
from crmlens.session import fresh_dir
from crmlens.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenised_corpus(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as coded token shards, read them back, and list each with its place and checksum."""
    path = fresh_dir(spark, "token-shards")
    token_shards.write_token_shards(
        read_table(spark, sf_dir, "documents"), path, tokenizer or tokenizer_file("word_bpe_49k.json"), 1, 49_408
    )
    found = token_shards.read_token_shards(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Exact token counts of all documents, and how much of each fits into ``limit`` tokens."""
    docs = read_table(spark, sf_dir, "documents")
    return token_counts.token_budgets(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"), limit)


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: each piece, its place and its checksum."""
    docs = read_table(spark, sf_dir, "documents")
    placed = packing.pack_documents(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return placed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of all documents, learned from the labels of two thirds of the ids; the rest are held out."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    taught = docs.select("doc_id", "text").join(labels.where(fold("doc_id", 3) != 1).select("doc_id", "toxic"), "doc_id")
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(taught))
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", predicted.alias("predicted"), "spans")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of all documents, learned from four fifths of the ids; the rest are held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = language.learn_languages(docs.where(fold("doc_id", 5) != 0))
    found = language.predict_languages(docs, model)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "accepted")


def nearest_vectors(spark: SparkSession, sf_dir: str, relaxation: float = 1.0) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), 10, relaxation)


def pseudonymised_documents(spark: SparkSession, sf_dir: str, key: bytes | None = None) -> DataFrame:
    """All documents with private values replaced by pseudonyms, and what was replaced; the key is new unless given."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, key or pseudonyms.new_key(), found_col="found")


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, word for word or with other values."""
    return contamination.contaminated(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def licence_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence statement in the documents."""
    return licences.scan_licences(read_table(spark, sf_dir, "documents"))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with the component that 85 % equal runs of four words put them in."""
    return similar_documents.similar_documents(read_table(spark, sf_dir, "documents"), similar_documents.Similarity(4, 85))


def manifest_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A manifest of all documents by language, tried out: in a third of them the text loses its capitals, and the proofs must tell."""
    docs = read_table(spark, sf_dir, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(fold("doc_id", 3) == 0, manifest.row_digest(*values, lowered))
    leaf = manifest.row_digest(*values, F.col("text"))
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.coalesce(changed, leaf).alias("found"))
    proved = manifest.merkle_manifest(leaves, "doc_id", "lang", "leaf")
    root = manifest.folded(F.col("found"), F.col("proof"))
    checked = proved.withColumn("folded_root", root)
    siblings = F.sha2(F.array_join("proof", "").cast("binary"), 256)
    verified = (F.col("folded_root") == F.col("root")).alias("verified")
    return checked.select("doc_id", "leaf", "subroot", "root", siblings.alias("proof_sha256"), "folded_root", verified)


def whitened_vectors(spark: SparkSession, sf_dir: str, components: int = 8) -> DataFrame:
    """All vectors on their leading principal components, one row for each, as whole numbers of 1/1024 from a common zero."""
    vectors = read_table(spark, sf_dir, "embeddings")
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(1024 * c).cast("long") + 100_000)
    steps = vectors.where(whitening.finite(F.col("embedding"))).select("vec_id", steps.alias("steps"))
    model = whitening.fit_whitening(steps, components, "steps")
    if model is None:
        model = whitening.Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    whitened = whitening.whiten(steps, model, "steps")
    error = whitening.covariance_error(whitened, model)
    sums = F.array(*(F.lit(int(s)) for s in model.sums)).cast("array<long>")
    gaps = F.zip_with("steps", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.count).cast("long"), x), s))
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, g: F.try_add(total, F.try_multiply(g, g)))
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    placed = whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return placed.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All vectors with their near copies of the same label: how many, the group they form, and whether the vector stays for it."""
    found = similar_vectors.similar_vectors(read_table(spark, sf_dir, "embeddings"), 0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))

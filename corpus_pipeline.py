"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of a session, the documents that the stage before it kept,
and the data folder. Its result is written and read again, so a stage can be run
anew on its own. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmlens.llm import contamination, packing, pseudonyms, similar_documents, toxicity
from crmlens.llm.queries import tokenizer_file
from crmlens.session import fresh_dir
from crmlens.tables import read_table

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the labels scores as toxic go."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.without_toxic(docs, model, TOXIC_FROM)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return similar_documents.one_of_each(docs, similar_documents.Similarity())


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return contamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Private values become pseudonyms, under a key made for this run."""
    return pseudonyms.pseudonymise(docs, pseudonyms.new_key())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of what is left, placed in sequences of 2,048."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_similar),
    ("benchmark decontamination", drop_contaminated),
    ("private data", replace_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each result written to the shared folder."""
    folder, docs = fresh_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

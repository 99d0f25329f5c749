"""From raw documents to packed training sequences.

Each stage reads all that the one before it kept.  All but the last return the
columns of ``documents``; between stages the documents are stored, so that a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm.jobs import in_fold, read, vocabulary_path
from jobmarket.llm.lines import drop_repeated_lines
from jobmarket.llm.mixing import mix_sources, repeat_documents
from jobmarket.llm.packing import pack_documents
from jobmarket.llm.simhash import keep_one_per_group
from jobmarket.llm.storage import stored
from jobmarket.llm.toxicity import fit_toxicity, toxicity_score
from jobmarket.llm.words import word_count


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below 0.5; a fifth of the labels stays unseen, to measure the model by."""
    model = fit_toxicity(docs, read(spark, root, "labels").where(~in_fold(5, 0)))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def drop_known_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, each line only where it occurs first."""
    return drop_repeated_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose fingerprints over four-word shingles differ in at most four bits."""
    return keep_one_per_group(docs, shingle=4, most_bits=4)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    mixed = mix_sources(docs.withColumn("size", word_count("text")))
    return repeat_documents(mixed).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in sequences of 1024 tokens."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_known_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, one after another, over the documents under ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

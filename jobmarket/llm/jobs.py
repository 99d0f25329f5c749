"""Runnable corpus jobs: each applies one operator to a whole table under ``root``.

``root`` is a folder of Parquet tables: ``documents(doc_id, text, lang, source)``,
``labels(doc_id, toxic)``, ``embeddings(vec_id, embedding)`` and ``benchmark(item_id, text)``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm.language import fit_language, language_of
from jobmarket.llm.lexical import index_documents, search
from jobmarket.llm.lines import drop_repeated_lines
from jobmarket.llm.mixing import mix_sources
from jobmarket.llm.neighbours import nearest_neighbours
from jobmarket.llm.packing import pack_documents
from jobmarket.llm.quality import COUNTS, judge_quality
from jobmarket.llm.secrets import fit_secrets, secret_report
from jobmarket.llm.sharding import assign_shards
from jobmarket.llm.simhash import group_near_duplicates
from jobmarket.llm.toxicity import fit_toxicity, toxicity_score
from jobmarket.llm.words import word_count
from jobmarket.session import reliable_checkpoint


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """True for documents of one fold: the CRC-32 of the id's text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; the model never sees the labels of the held-out fifth."""
    docs = read(spark, root, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity(docs, read(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix weighted 1, 2, 3, ... by source takes."""
    sizes = read(spark, root, "documents").select("doc_id", "source", word_count("text").alias("size"))
    # Sizes are read twice, for the totals and for the mix, but the texts only once.
    mixed = mix_sources(reliable_checkpoint(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, as counts, a digest of the certain spans, and all spans."""
    docs = read(spark, root, "documents")
    return docs.select("doc_id", secret_report(F.col("text"), fit_secrets(docs)).alias("r")).select(
        "doc_id", "r.n_assign", "r.n_access", "r.n_hex", "r.base_sha256", "r.spans", "r.n_learned")


def check_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = judge_quality(read(spark, root, "documents").select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "distance")


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier one already has, and how many went."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (in hexadecimal) and near-duplicate group of every document."""
    groups = group_near_duplicates(read(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    packed = pack_documents(read(spark, root, "documents"), vocabulary_path())
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes, equal texts together."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    docs = read(spark, root, "documents").select(
        "doc_id", (F.octet_length(data) + 1).alias("bytes"), F.crc32(data).alias("text_crc32"), F.xxhash64(data).alias("text_key"))
    placed = assign_shards(docs, F.col("text_key"), F.col("bytes"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def search_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def identify_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; the model never sees the held-out quarter."""
    docs = read(spark, root, "documents")
    held_out = in_fold(4, 2)
    model = fit_language(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", "p.*")


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item, to find leaked test questions."""
    return search(index_documents(read(spark, root, "documents")), read(spark, root, "benchmark"))

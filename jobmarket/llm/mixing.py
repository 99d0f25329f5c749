"""Mixing the sources of a corpus to target weights.

The words of every source are counted, the targets are shared out by weight,
and a source's repetition rate is its target over its size.  Each document
then appears floor(rate) times, plus once more with a probability of the
rate's fraction, decided by a hash of its id: the same corpus always mixes
the same way, wherever its rows lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``sizes(source, size)`` -> ``source, source_size, target``, one row per source.

    Sources in code-point order, null last, take ``weights`` in turn.  All
    targets together equal all sizes; none exceeds ``most`` times its source,
    and what such a limit leaves over is shared by weight among the others.

    Sorted by how soon their limit binds, the limited sources come first: each
    row asks whether its limit binds when all before it are at theirs.  The
    first one whose limit doesn't bind has the highest share, which all after
    it get too.  These windows order one row per source, not the documents.
    """
    totals = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most
    soonest = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    shared = totals.withColumn("weight", weight).withColumn("share", rest / F.sum("weight").over(onward))
    limited = F.col("share") * F.col("weight") >= limit
    level = F.max(F.when(~limited, F.col("share"))).over(everything)
    return shared.select(
        "source", "source_size",
        F.when(limited, limit).otherwise(level * F.col("weight")).cast("double").alias("target"))


def copies(rate: Column, key: Column, seed: int = 17) -> Column:
    """floor(rate), plus one with the probability of the fraction, drawn from a hash of ``key``."""
    draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``docs(doc_id, source, size, ...)`` with ``source_size``, ``target`` and ``copies`` added.

    ``copies`` says how often the mix takes the document.  A null size counts
    as 0; rows that repeat an id are drawn alike.  Columns named like the
    added ones are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    targets = source_targets(docs.select("source", "size"), weights, most)
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    joined = docs.join(targets, docs["source"].eqNullSafe(F.col("_source")), "left").drop("_source")
    return joined.withColumn("copies", copies(rate, F.col("doc_id")))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as ``copies`` says; the count column goes."""
    times = F.sequence(F.lit(1), F.col("copies"))
    kept = mixed.where(F.col("copies") > 0)
    return kept.select(*[c for c in kept.columns if c != "copies"], F.explode(times).alias("_copy")).drop("_copy")

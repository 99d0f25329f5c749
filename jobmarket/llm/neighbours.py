"""Exact nearest neighbours by a block matrix join.

Vectors travel in blocks, and every block of queries meets every block of
candidates once.  Such a tile is one matrix product of vectors rounded to
8-bit integers.  The rounding error of each vector is known, which bounds how
far every product can be from the true cosine; only pairs that may still be
among a query's nearest are computed again in double precision.  Sorted
results of the tiles are merged by heaps.

Equal vectors have equal neighbours.  Each distinct vector is therefore
searched once, and stands as a candidate with only as many of its smallest
ids as a result can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import merge
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.storage import stored
from jobmarket.operators.relational import top_k_per_group

BLOCK = 2048
BLOCK_SCHEMA = "dim int, ids binary, vectors binary"
# No id: fills up the ids of a vector that has fewer of them than a result can hold.
NONE = np.iinfo(np.int64).max


def is_usable(vector: Column | str) -> Column:
    """True for a vector with finite components only, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def to_blocks(rows: DataFrame, width: int) -> DataFrame:
    """``rows(ids: array<long>, vector: array<double>)`` as blocks of up to BLOCK vectors of one length,
    each vector with ``width`` ids."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, own in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(own), BLOCK):
                    part = own.iloc[at : at + BLOCK]
                    ids = np.full((len(part), width), NONE)
                    for i, found in enumerate(part["ids"]):
                        ids[i, : len(found)] = found
                    vectors = np.stack(part["vector"].to_list()).astype(np.float64)
                    yield pd.DataFrame({"dim": [dim], "ids": [ids.tobytes()], "vectors": [vectors.tobytes()]})

    return rows.mapInPandas(pack, BLOCK_SCHEMA)


class Rounded:
    """Vectors scaled to length 1 and rounded to 8-bit integers; ``error`` is each one's distance from that."""

    def __init__(self, vectors: np.ndarray):
        largest = np.abs(vectors).max(1, keepdims=True)
        scaled = vectors / largest
        self.vectors, self.norms = scaled, np.sqrt(np.einsum("ij,ij->i", scaled, scaled))
        unit = scaled / self.norms[:, None]
        self.step = np.abs(unit).max(1) / 127
        self.whole = np.rint(unit / self.step[:, None]).astype(np.int8)
        self.error = np.linalg.norm(unit - self.whole * self.step[:, None], axis=1) + 1e-6


def nearest_in_tile(queries: Rounded, candidates: Rounded, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, score, id) of at least the k nearest candidates of every query, best first, ties by id."""
    # Products of 8-bit integers are exact in single precision up to a thousand components, close beyond.
    product = queries.whole.astype(np.float32) @ candidates.whole.astype(np.float32).T
    cosine = product * queries.step[:, None].astype(np.float32) * candidates.step.astype(np.float32)
    slack = (queries.error[:, None] + (1 + queries.error[:, None]) * candidates.error).astype(np.float32)
    surest = cosine - slack
    if surest.shape[1] > k:
        surest = np.partition(surest, surest.shape[1] - k, axis=1)[:, -k:]
    q, c = np.nonzero(cosine + slack >= surest.min(1, keepdims=True))
    score = np.einsum("ij,ij->i", queries.vectors[q], candidates.vectors[c]) / (queries.norms[q] * candidates.norms[c])
    q, score, found = np.repeat(q, ids.shape[1]), np.repeat(score, ids.shape[1]), ids[c].ravel()
    real = found != NONE
    q, score, found = q[real], score[real], found[real]
    order = np.lexsort((found, -score, q))
    q, score, found = q[order], score[order], found[order]
    first = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[first], score[first], found[first]


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The k rows of largest cosine for each row of ``vectors(vec_id, embedding)`` where ``queries`` holds.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id, and a
    row is not its own neighbour.  Vectors that are null, zero or hold null or
    non-finite components take no part.  Vectors are only compared with those
    of their own length.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(is_usable("vector") & F.col("vec_id").isNotNull())
    few = top_k_per_group(rows.select("vec_id", "vector"), ["vector"], [F.col("vec_id")], k + 1, salt_col="vec_id")
    candidates = stored(to_blocks(few.groupBy("vector").agg(F.collect_list("vec_id").alias("ids")), k + 1), "candidates")
    asked = rows.where("asks").select("vector").distinct().withColumn("key", F.monotonically_increasing_id())
    asked = stored(asked, "queries")
    asking = to_blocks(asked.select(F.array("key").alias("ids"), "vector"), 1)
    # Every block of queries goes to each group of candidate blocks; a few groups keep each core busy.
    groups = max(1, min(candidates.count(), 4 * vectors.sparkSession.sparkContext.defaultParallelism))
    dealt = candidates.select("dim", F.pmod(F.xxhash64("ids"), F.lit(groups)).alias("g"), F.col("ids").alias("c_ids"), F.col("vectors").alias("c"))
    copied = asking.withColumn("g", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tile in batch.itertuples():
                keys = np.frombuffer(tile.ids, np.int64)
                q = Rounded(np.frombuffer(tile.vectors).reshape(-1, tile.dim))
                c = Rounded(np.frombuffer(tile.c).reshape(-1, tile.dim))
                at, score, found = nearest_in_tile(q, c, np.frombuffer(tile.c_ids, np.int64).reshape(-1, k + 1), k + 1)
                cuts = np.searchsorted(at, np.arange(len(keys) + 1))
                yield pd.DataFrame({
                    "key": keys,
                    "scores": [score[a:b] for a, b in zip(cuts, cuts[1:])],
                    "ids": [found[a:b] for a, b in zip(cuts, cuts[1:])]})

    tiles = dealt.join(copied, ["g", "dim"]).drop("g").mapInPandas(search, "key long, scores array<double>, ids array<long>")

    @F.pandas_udf("array<struct<score: double, vec_id: long>>")
    def merged(scores: pd.Series, ids: pd.Series) -> pd.Series:
        out = []
        for lists, names in zip(scores, ids):
            sorted_lists = [list(zip((-s).tolist(), n.tolist())) for s, n in zip(lists, names)]
            out.append([{"score": -s, "vec_id": n} for s, n in islice(merge(*sorted_lists), k + 1)])
        return pd.Series(out)

    lists = tiles.groupBy("key").agg(F.collect_list(F.struct("scores", "ids")).alias("l"))
    best = lists.select("key", merged(F.col("l.scores"), F.col("l.ids")).alias("best"))
    by_vector = asked.join(best, "key").select("vector", "best")
    answers = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector").join(by_vector, "vector")
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("at", "b")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "b.vec_id", "b.score")

"""Sharding records by sampled splitters.

Records are ordered by a hash of their group, so that equal texts lie side by
side.  A sample of keys, each as likely as its record is large, shows where
the ranges of equal size begin; many more ranges than shards are cut, their
exact sizes are counted, and a range that came out too large, such as a text
with thousands of copies, is subdivided by the records' own hash.  Shards are
runs of consecutive ranges.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.llm.storage import stored

RANGES_PER_SHARD = 256
SAMPLED_KEYS = 100_000


def sample_splitters(records: DataFrame, total: int, ranges: int, keys: int = SAMPLED_KEYS) -> list[int]:
    """At most ``ranges - 1`` values of ``group_key`` that cut ``records`` into ranges of about equal size.

    A record is drawn once for every ``total / keys`` of its size, and once
    more with the probability of the rest, by its own hash; about ``keys``
    keys reach the driver.
    """
    expected = F.col("size") * (keys / max(total, 1))
    chance = F.shiftrightunsigned("own_key", 11) / F.lit(float(1 << 53))
    draws = F.floor(expected) + (chance < expected - F.floor(expected)).cast("long")
    drawn = records.select("group_key", draws.alias("n")).where("n > 0").groupBy("group_key").agg(F.sum("n").alias("n"))
    sample = drawn.orderBy("group_key").toPandas()
    if sample.empty:
        return []
    reached = sample["n"].cumsum().to_numpy()
    at = np.searchsorted(reached, np.arange(1, ranges) * reached[-1] / ranges)
    return sorted({int(k) for k in sample["group_key"].to_numpy()[np.minimum(at, len(sample) - 1)]})


def range_of(key: Column, splitters: list[int]) -> Column:
    """Number of the range that ``key`` falls into; a splitter starts a range."""
    cuts = np.array(splitters, np.int64)

    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(), "right").astype(np.int32))

    return find(key)


def assign_shards(docs: DataFrame, group: Column, size: Column, shards: int = 16) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    Shards are nearly equal in total size.  Records of one ``group`` stay in
    one shard unless a range boundary falls on a group that is too large for
    a range.  Null groups are a group; columns named like the added ones are
    replaced.
    """
    others = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    rows = docs.select(F.struct(*others).alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(group, F.lit(5)).alias("group_key"), F.xxhash64("doc_id", F.lit(6)).alias("own_key"))
    rows = stored(rows, "records")
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    ranged = rows.withColumn("_range", range_of(F.col("group_key"), sample_splitters(rows, total, ranges)))
    # Overfull ranges: as many parts as they hold shares of a range, dealt by the record's own hash.
    sums = ranged.groupBy("_range").agg(F.sum("size").alias("_sum"), F.count(F.lit(1)).alias("_count"))
    share, typical = max(total / ranges, 1), max(rows.count() / ranges, 1)
    parts = {r["_range"]: int(max(r["_sum"] / share, r["_count"] / typical / 4)) for r in sums.collect()}
    splits = np.ones(ranges + 1, np.int64)
    for r, n in parts.items():
        splits[r] = n if n >= 2 else 1

    @F.pandas_udf("int")
    def part(range_: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series((key.to_numpy().view(np.uint64) % splits[range_].astype(np.uint64)).astype(np.int32))

    divided = ranged.withColumn("_part", part("_range", "own_key"))
    # One row for each part of a range: their number depends on the shards alone.
    exact = divided.groupBy("_range", "_part").agg(F.sum("size").alias("s"), F.count(F.lit(1)).alias("n")).collect()
    exact = sorted((r["_range"], r["_part"], r["s"], r["n"]) for r in exact)
    edges = np.cumsum([0] + [s for _, _, s, _ in exact])
    bounds = [min(range(len(edges)), key=lambda i: abs(edges[i] - k * total / shards)) for k in range(1, shards)]
    placed, filled = [], [0] * shards
    for i, (r, p, _, n) in enumerate(exact):
        shard = sum(i >= b for b in bounds)
        placed.append((r, p, shard, filled[shard]))
        filled[shard] += n
    table = docs.sparkSession.createDataFrame(placed, "_range int, _part int, shard int, _first long")
    order = Window.partitionBy("_range", "_part").orderBy("group_key", "own_key", "row.doc_id")
    slots = divided.join(F.broadcast(table), ["_range", "_part"]).withColumn("slot", F.col("_first") + F.row_number().over(order) - 1)
    return slots.select("row.*", "size", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the records as one folder per shard, in the order of their slots."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

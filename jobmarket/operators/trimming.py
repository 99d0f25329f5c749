"""Iterative sigma trimming per group, computed with DataFrames.

Each round computes, for every group still changing, the mean m and the
population standard deviation s of its kept values and drops every value
with |v - m| > k*s.  The rounds' (m, s) pairs are kept per group, so a
value is kept exactly when it passed every round's test.  A group stops
when a round drops nothing; the loop ends when no group changes.  Only the
per-group state (a few numbers) moves between rounds; the values are
checkpointed once and re-read, and the state is checkpointed each round so
a lost executor resumes from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.session import reliable_checkpoint


def sigma_trim(values: DataFrame, key: str, value: str, k: float = 3.0, min_values: int = 1) -> DataFrame:
    """Per ``key`` with at least ``min_values`` values: ``postings`` (all values), ``kept``,
    ``robust_mean`` (mean of kept values) and ``rounds`` (rounds that dropped something)."""
    vals = reliable_checkpoint(values.select(key, value).where(F.col(value).isNotNull()))
    sizes = vals.groupBy(key).agg(F.count(F.lit(1)).alias("postings"))
    state = reliable_checkpoint(sizes.where(F.col("postings") >= min_values).select(
        key,
        "postings",
        F.array().cast("array<struct<m:double,s:double>>").alias("tests"),
        F.lit(-1).cast("long").alias("n_prev"),
        F.lit(0).cast("long").alias("rounds"),
        F.lit(None).cast("double").alias("robust_mean"),
        F.lit(False).alias("done"),
    ))
    kf = float(k)
    while True:
        active = state.where(~F.col("done"))
        # One small row per group still changing; adaptive execution broadcasts them while they are few.
        joined = vals.join(active.select(key, "tests"), key)
        kept = joined.where(
            F.forall("tests", lambda t: F.abs(F.col(value) - t["m"]) <= F.lit(kf) * t["s"])
        )
        stats = kept.groupBy(key).agg(
            F.count(F.lit(1)).alias("n"), F.avg(value).alias("m"), F.stddev_pop(value).alias("s")
        )
        stepped = active.join(stats, key).select(
            key,
            "postings",
            F.concat("tests", F.array(F.struct(F.col("m").alias("m"), F.col("s").alias("s")))).alias("tests"),
            F.col("n").alias("n_prev"),
            (F.col("rounds") + F.when(F.col("n") < F.col("n_prev"), 1).otherwise(0)).cast("long").alias("rounds"),
            F.col("m").alias("robust_mean"),
            (F.col("n") == F.col("n_prev")).alias("done"),
        )
        state = reliable_checkpoint(state.where(F.col("done")).unionByName(stepped))
        if state.where(~F.col("done")).isEmpty():
            break
    return state.select(key, "postings", F.col("n_prev").alias("kept"), "robust_mean", "rounds")

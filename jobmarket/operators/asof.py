"""As-of join: for each event, the latest observation of its key at or before its time.

Spark has no as-of join, and a range join would pair every event with
every earlier observation.  Instead both sides are unioned into one time
line per key and a running ``last(..., ignorenulls)`` window carries the
latest observation forward.  To keep one dominant key from landing in a
single task, events are spread over ``salt_buckets`` buckets by a hash of
their id and observations (few per key) are copied into every bucket; each
(key, bucket) time line is then sorted independently.  The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    events: DataFrame,
    observations: DataFrame,
    key: str,
    event_time: str,
    obs_time: str,
    obs_value: str,
    event_id: str,
    tie_break: Column | None = None,
    salt_buckets: int = 16,
) -> DataFrame:
    """``events`` with ``asof_value`` and ``asof_time`` from the observation of the same
    ``key`` with the greatest ``obs_time`` not after ``event_time``; among equal times,
    the greatest ``tie_break`` (default: the value).  NULL when none qualifies."""
    tie = tie_break if tie_break is not None else F.col(obs_value)
    ev = events.select(
        "*",
        F.pmod(F.xxhash64(F.col(event_id)), F.lit(salt_buckets)).alias("_salt"),
        F.col(key).alias("_k"),
        F.col(event_time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("double").alias("_tie"),
        F.lit(None).alias("_obs"),
    )
    obs_struct = F.struct(F.col(obs_value).alias("value"), F.col(obs_time).alias("time"))
    ob = observations.where(F.col(key).isNotNull() & F.col(obs_time).isNotNull()).select(
        F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("_salt"),
        F.col(key).alias("_k"),
        F.col(obs_time).alias("_t"),
        F.lit(0).alias("_kind"),
        tie.cast("double").alias("_tie"),
        obs_struct.alias("_obs"),
    )
    # Observations sort before events at the same time ("not after"), and among
    # observations at one time the greatest tie-break comes last.
    timeline = ev.unionByName(ob, allowMissingColumns=True)
    w = (
        Window.partitionBy("_k", "_salt")
        .orderBy("_t", "_kind", F.col("_tie").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = timeline.withColumn("_asof", F.last("_obs", ignorenulls=True).over(w))
    out = carried.where(F.col("_kind") == 1).withColumn("asof_value", F.col("_asof.value")).withColumn(
        "asof_time", F.col("_asof.time")
    )
    return out.drop("_salt", "_k", "_t", "_kind", "_tie", "_obs", "_asof")

"""Stock of open vacancies: how many postings open, close and stand open each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmarket.functions.casts import to_double
from jobmarket.plans.layers import Layers
from jobmarket.plans.quality import best_raw_versions
from jobmarket.plans.silver import kept_postings

DAY_MS = 86_400_000


def _utc_day(epoch_ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_ms / DAY_MS).cast("int"))


def open_postings_by_day(raw_postings: DataFrame, strict: bool = True) -> DataFrame:
    """``day, opened, closed, open_postings`` for every UTC day from the first opening to the last event.

    Each job id counts once, by its latest version.  It closes at
    ``closed_time`` or else ``expiry``, never before it opened, and stays open
    when both are missing.  Postings without ``listed_time`` are left out.
    """
    latest = best_raw_versions(kept_postings(raw_postings, strict), strict)
    times = latest.select(
        to_double("listed_time", strict).alias("start"),
        F.coalesce(to_double("closed_time", strict), to_double("expiry", strict)).alias("end"),
    ).where(F.col("start").isNotNull())
    end = F.when(F.col("end").isNotNull(), F.greatest("start", "end"))
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    events = times.select(F.inline(F.array(
        F.struct(_utc_day(F.col("start")).alias("day"), one.alias("opened"), none.alias("closed")),
        F.struct(_utc_day(end).alias("day"), none.alias("opened"), one.alias("closed")),
    ))).where(F.col("day").isNotNull())
    changes = events.groupBy("day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    calendar = changes.agg(F.min("day").alias("a"), F.max("day").alias("b")).where(F.col("a").isNotNull()).select(
        F.explode(F.sequence("a", "b")).alias("day"))
    days = calendar.join(changes, "day", "left").select(
        "day", F.coalesce("opened", none).alias("opened"), F.coalesce("closed", none).alias("closed"))
    # One row per calendar day, however many postings there are, so a single running sum is small.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("open_postings", F.sum(F.col("opened") - F.col("closed")).over(so_far))


def run_open_postings_by_day(spark: SparkSession, root: str) -> DataFrame:
    return open_postings_by_day(Layers(spark, root).bronze("job_postings"))

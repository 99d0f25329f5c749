"""Data-quality jobs: reconciliation, cast audit, rejects, orphans, duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.functions.casts import decode_flag, epoch_ms_to_timestamp, to_boolean, to_double, to_integer
from jobmarket.functions.cache import per_context
from jobmarket.functions.text import is_blank
from jobmarket.plans.layers import Layers
from jobmarket.plans.silver import kept_postings, typed_posting_columns
from jobmarket.schemas import CSV_COLUMNS, SOURCES
from jobmarket.session import new_work_dir


def layer_reconciliation(layers: Layers) -> DataFrame:
    """Raw and silver row counts per source, and how many rows cleaning dropped."""
    out = None
    for name in SOURCES:
        raw = layers.bronze(name).agg(
            F.count(F.lit(1)).alias("raw_rows"), F.lit(0).cast("long").alias("silver_rows")
        )
        silver = layers.silver(name).agg(
            F.lit(0).cast("long").alias("raw_rows"), F.count(F.lit(1)).alias("silver_rows")
        )
        both = raw.unionByName(silver).select(F.lit(name).alias("relation"), "raw_rows", "silver_rows")
        out = both if out is None else out.unionByName(both)
    out = out.groupBy("relation").agg(
        F.sum("raw_rows").cast("long").alias("raw_rows"), F.sum("silver_rows").cast("long").alias("silver_rows")
    )
    return out.withColumn("dropped_rows", F.col("raw_rows") - F.col("silver_rows"))


# Raw posting column -> lenient form of the conversion cleaning applies to it.
AUDITED_CASTS = {
    "max_salary": lambda c: to_double(c, strict=False),
    "med_salary": lambda c: to_double(c, strict=False),
    "min_salary": lambda c: to_double(c, strict=False),
    "applies": lambda c: to_integer(c, strict=False),
    "views": lambda c: to_integer(c, strict=False),
    "original_listed_time": lambda c: epoch_ms_to_timestamp(c, strict=False),
    "remote_allowed": decode_flag,
    "sponsored": lambda c: to_boolean(c, strict=False),
}


def value_cast_audit(raw_postings: DataFrame) -> DataFrame:
    """Per converted column: NULL texts, texts cleaning converts, and texts it cannot.

    One scan computes all 24 counts; ``stack`` then turns them into rows.
    """
    aggs = []
    for name, conv in AUDITED_CASTS.items():
        raw = F.col(name)
        value = conv(raw)
        aggs += [
            F.count(F.when(raw.isNull(), 1)).alias(f"{name}__null"),
            F.count(F.when(raw.isNotNull() & value.isNotNull(), 1)).alias(f"{name}__ok"),
            F.count(F.when(raw.isNotNull() & value.isNull(), 1)).alias(f"{name}__bad"),
        ]
    wide = raw_postings.agg(*aggs)
    args = ", ".join(f"'{n}', `{n}__null`, `{n}__ok`, `{n}__bad`" for n in AUDITED_CASTS)
    return wide.selectExpr(
        f"stack({len(AUDITED_CASTS)}, {args}) AS (column_name, null_values, converted, unconverted)"
    )


@per_context
def reject_reason(strict: bool = True) -> Column:
    """The first cleaning rule a raw posting breaks, or NULL when it is kept."""
    c = F.col
    return (
        F.when(c("job_id").isNull(), "missing_job_id")
        .when(c("title").isNull(), "missing_title")
        .when(c("company_name").isNull(), "missing_company")
        .when(is_blank(c("title")), "blank_title")
        .when(c("min_salary").isNotNull() & (to_double("min_salary", strict) <= 0), "min_salary_not_positive")
        .when(c("max_salary").isNotNull() & (to_double("max_salary", strict) <= 0), "max_salary_not_positive")
    )


def posting_rejects(raw_postings: DataFrame, strict: bool = True) -> DataFrame:
    """Raw postings that cleaning drops, each with the first rule it breaks."""
    tagged = raw_postings.select("job_id", "company_name", "title", "min_salary", "max_salary", reject_reason(strict).alias("reason"))
    return tagged.where(F.col("reason").isNotNull())


def quarantine_rejects(spark: SparkSession, raw_postings: DataFrame, path: str, strict: bool = True) -> DataFrame:
    """Write the rejected postings with their reason to a quarantine table at ``path``; return it."""
    posting_rejects(raw_postings, strict).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def orphan_job_references(layers: Layers, strict: bool = True) -> DataFrame:
    """Benefit, skill and industry rows whose job id matches no posting."""
    known = layers.bronze("job_postings").where(F.col("job_id").isNotNull()).select(
        to_integer("job_id", strict).alias("job_key")
    ).distinct()
    sources = {
        "benefits": layers.bronze("benefits").select(to_integer("job_id", strict).alias("job_key")),
        "job_skills": layers.bronze("job_skills").select(to_integer("job_id", strict).alias("job_key")),
        "job_industries": layers.silver("job_industries").select(F.col("job_id").alias("job_key")),
    }
    out = None
    for name, refs in sources.items():
        orphans = refs.join(known, "job_key", "left_anti")
        counted = orphans.agg(
            F.count(F.lit(1)).alias("orphan_rows"), F.countDistinct("job_key").alias("orphan_jobs")
        ).select(F.lit(name).alias("source"), "orphan_rows", "orphan_jobs")
        out = counted if out is None else out.unionByName(counted)
    return out


@per_context
def version_order(strict: bool = True) -> Column:
    """Total order of raw versions of one posting: greatest listed_time, then views,
    then applies (as numbers, NULL lowest), then the 27 raw fields as text."""
    numbers = [to_double(name, strict).alias(f"{name}_number") for name in ["listed_time", "views", "applies"]]
    return F.struct(*numbers, *CSV_COLUMNS["job_postings"])


def best_raw_versions(raw_postings: DataFrame, strict: bool = True, with_copies: bool = False) -> DataFrame:
    """Per job id, its greatest raw version in ``version_order`` (27 raw columns), and
    optionally its number of rows as ``copies``."""
    # The order ends with all raw fields, so its greatest value holds the version itself.
    aggs = [F.max(version_order(strict)).alias("_v")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    best = raw_postings.groupBy("job_id").agg(*aggs)
    return best.select(*(["copies"] if with_copies else []), *[f"_v.{c}" for c in CSV_COLUMNS["job_postings"]])


def latest_versions(raw_postings: DataFrame, strict: bool = True, with_copies: bool = True) -> DataFrame:
    """One row per job id among cleaned postings: its latest version, typed as silver,
    plus ``listed_time`` and (optionally) its number of kept copies.

    ``max_by`` is a partial aggregate, so even a job id repeated in a third
    of all rows is reduced map-side before the shuffle.
    """
    flat = best_raw_versions(kept_postings(raw_postings, strict), strict, with_copies=True)
    cols = typed_posting_columns(strict) + [epoch_ms_to_timestamp("listed_time", strict).alias("listed_time")]
    if with_copies:
        cols.append(F.col("copies"))
    return flat.select(*cols)


def repost_groups(postings: DataFrame, strict: bool = True) -> DataFrame:
    """Postings re-published under new job ids: same employer, same title, identical description.

    Groups are keyed on a SHA-256 digest of the description rather than the
    text, so long descriptions are hashed once map-side and never shuffled.
    """
    rows = postings.where(F.col("description").isNotNull()).select(
        to_integer("company_name", strict).alias("company_id"),
        "title",
        F.sha2("description", 256).alias("_doc"),
        to_integer("job_id", strict).alias("_job"),
        "original_listed_time",
    )
    groups = rows.groupBy("company_id", "title", "_doc").agg(
        F.countDistinct("_job").alias("jobs"),
        F.min("_job").alias("first_job_id"),
        F.min("original_listed_time").alias("first_listed"),
        F.max("original_listed_time").alias("last_listed"),
    )
    return groups.where(F.col("jobs") >= 2).select(
        "first_job_id", "company_id", "title", "jobs", "first_listed", "last_listed"
    )


# Runnable jobs over a landing root.

def run_layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return layer_reconciliation(Layers(spark, root))


def run_value_cast_audit(spark: SparkSession, root: str) -> DataFrame:
    return value_cast_audit(Layers(spark, root).bronze("job_postings"))


def run_posting_rejects(spark: SparkSession, root: str) -> DataFrame:
    path = new_work_dir(spark, "posting-rejects") + "/rejects"
    return quarantine_rejects(spark, Layers(spark, root).bronze("job_postings"), path)


def run_orphan_job_references(spark: SparkSession, root: str) -> DataFrame:
    return orphan_job_references(Layers(spark, root))


def run_dedupe_postings(spark: SparkSession, root: str) -> DataFrame:
    return latest_versions(Layers(spark, root).bronze("job_postings"))


def run_repost_groups(spark: SparkSession, root: str) -> DataFrame:
    return repost_groups(Layers(spark, root).silver("job_postings"))

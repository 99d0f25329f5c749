"""The dashboard analyses and the inspection queries over the star schema.

Each analysis aggregates with partial (map-side) counts, so the shuffle
carries one row per group per task whatever the skew of the keys, and each
top-k keeps ``orderBy`` and ``limit`` adjacent so Spark plans a per-partition
top-k instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmarket.operators.joins import expand_matched
from jobmarket.operators.relational import (
    avg_by,
    count_by,
    count_nulls,
    count_rows,
    distinct_values,
    preview,
    sort_desc,
    top_k,
)
from jobmarket.plans.layers import Layers
from jobmarket.sources.tables import bronze_from_table


def top_titles(fact_industries: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent (industry_id, job_title) pairs over all links (a global top k)."""
    counted = count_by(fact_industries.where(F.col("job_title").isNotNull()), ["industry_id", "job_title"])
    return top_k(counted, "nb_offres", k, ["industry_id", "job_title"])


def top_salaries(fact_industries: DataFrame, k: int = 10) -> DataFrame:
    """The k (industry_id, job_title) pairs with the highest mean ``med_salary``.

    The mean mixes pay periods and currencies and keeps negative values.
    """
    rows = fact_industries.where(F.col("med_salary").isNotNull())
    means = avg_by(rows, ["industry_id", "job_title"], "med_salary", "avg_salary")
    return top_k(means, "avg_salary", k, ["industry_id", "job_title"])


def postings_by_company_size(fact_postings: DataFrame) -> DataFrame:
    """Posting fact rows per size label; NULL (no matched company) is its own group."""
    return sort_desc(count_by(fact_postings, ["company_size_label"]), "nb_offres", ["company_size_label"])


def postings_by_industry_id(fact_industries: DataFrame) -> DataFrame:
    """Job-industry links per industry id, orphan links included."""
    return sort_desc(count_by(fact_industries, ["industry_id"]), "nb_offres", ["industry_id"])


def postings_by_sector(fact_postings: DataFrame, company_industries: DataFrame) -> DataFrame:
    """Postings per named industry of the employer, once per matching industry row.

    Postings are first counted per company, so the join sees one row per
    company rather than one per posting: a dominant employer costs nothing.
    """
    per_company = fact_postings.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    pairs = expand_matched(per_company, company_industries, "company_id", "industry")
    counted = pairs.groupBy(F.col("industry").alias("secteur_activite")).agg(F.sum("n").cast("long").alias("nb_offres"))
    return sort_desc(counted, "nb_offres", ["secteur_activite"])


def postings_by_work_type(jobs_dim: DataFrame) -> DataFrame:
    """Cleaned postings per formatted work type, NULL its own group."""
    return sort_desc(count_by(jobs_dim, ["formatted_work_type"]), "nb_offres", ["formatted_work_type"])


def dashboard_report(layers: Layers) -> DataFrame:
    """The five dashboard analyses as one long result: analysis, rank, label, industry_id, value.

    Every analysis orders by its measure descending, then industry id (where
    it has one), then label, so after the union one window partitioned by
    analysis numbers all five; each partition is an aggregated result of
    bounded size (a top 10 or one row per label).
    """
    fi = layers.fact_job_industries
    fp = layers.fact_job_postings
    parts = [
        ("top_titles", top_titles(fi), "job_title", "industry_id", "nb_offres"),
        ("top_salaries", top_salaries(fi), "job_title", "industry_id", "avg_salary"),
        ("postings_by_company_size", postings_by_company_size(fp), "company_size_label", None, "nb_offres"),
        ("postings_by_sector", postings_by_sector(fp, layers.silver("company_industries")), "secteur_activite", None,
         "nb_offres"),
        ("postings_by_work_type", postings_by_work_type(layers.dim_jobs), "formatted_work_type", None, "nb_offres"),
    ]
    out = None
    for name, df, label, industry, value in parts:
        part = df.select(
            F.lit(name).alias("analysis"),
            F.col(label).cast("string").alias("label"),
            (F.col(industry) if industry else F.lit(None)).cast("long").alias("industry_id"),
            F.col(value).cast("double").alias("value"),
        )
        out = part if out is None else out.unionByName(part)
    w = Window.partitionBy("analysis").orderBy(
        F.col("value").desc_nulls_last(), F.col("industry_id").asc_nulls_last(), F.col("label").asc_nulls_last()
    )
    ranked = out.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.select("analysis", "rank", "label", "industry_id", "value")


# Inspection queries over the layers.

def missing_company_sizes(layers: Layers) -> DataFrame:
    return count_nulls(layers.silver("companies"), "company_size")


def fact_posting_count(layers: Layers) -> DataFrame:
    return count_rows(layers.fact_job_postings)


def distinct_work_types(layers: Layers) -> DataFrame:
    return distinct_values(layers.fact_job_postings, "formatted_work_type", 20)


def distinct_size_labels(layers: Layers) -> DataFrame:
    return distinct_values(layers.fact_job_postings, "company_size_label", 20)


def distinct_industry_ids(layers: Layers) -> DataFrame:
    return distinct_values(layers.fact_job_industries, "industry_id", 20)


def distinct_posting_company_names(layers: Layers) -> DataFrame:
    return distinct_values(layers.silver("job_postings"), "company_name", 10)


def distinct_company_names(layers: Layers) -> DataFrame:
    return distinct_values(layers.silver("companies"), "company_name", 10)


# Runnable jobs over a landing root.

def run_top_titles(spark: SparkSession, root: str) -> DataFrame:
    return top_titles(Layers(spark, root).fact_job_industries)


def run_top_salaries(spark: SparkSession, root: str) -> DataFrame:
    return top_salaries(Layers(spark, root).fact_job_industries)


def run_postings_by_company_size(spark: SparkSession, root: str) -> DataFrame:
    return postings_by_company_size(Layers(spark, root).fact_job_postings)


def run_postings_by_industry_id(spark: SparkSession, root: str) -> DataFrame:
    return postings_by_industry_id(Layers(spark, root).fact_job_industries)


def run_postings_by_sector(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return postings_by_sector(layers.fact_job_postings, layers.silver("company_industries"))


def run_postings_by_work_type(spark: SparkSession, root: str) -> DataFrame:
    return postings_by_work_type(Layers(spark, root).dim_jobs)


def run_dashboard_report(spark: SparkSession, root: str) -> DataFrame:
    return dashboard_report(Layers(spark, root))


def run_missing_company_sizes(spark: SparkSession, root: str) -> DataFrame:
    return missing_company_sizes(Layers(spark, root))


def run_fact_posting_count(spark: SparkSession, root: str) -> DataFrame:
    return fact_posting_count(Layers(spark, root))


def run_distinct_work_types(spark: SparkSession, root: str) -> DataFrame:
    return distinct_work_types(Layers(spark, root))


def run_distinct_size_labels(spark: SparkSession, root: str) -> DataFrame:
    return distinct_size_labels(Layers(spark, root))


def run_distinct_industry_ids(spark: SparkSession, root: str) -> DataFrame:
    return distinct_industry_ids(Layers(spark, root))


def run_distinct_posting_company_names(spark: SparkSession, root: str) -> DataFrame:
    return distinct_posting_company_names(Layers(spark, root))


def run_distinct_company_names(spark: SparkSession, root: str) -> DataFrame:
    return distinct_company_names(Layers(spark, root))


def run_preview_postings(spark: SparkSession, root: str) -> DataFrame:
    return preview(bronze_from_table(spark, root, "job_postings"), 10)

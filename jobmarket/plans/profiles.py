"""One profile per company, brought together from seven sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.functions.casts import to_integer
from jobmarket.functions.labels import company_size_label, default_if_null
from jobmarket.functions.text import fold_text
from jobmarket.plans.companies import latest_snapshots
from jobmarket.plans.cube import usd_annual_pay
from jobmarket.plans.layers import Layers
from jobmarket.plans.quality import latest_versions
from jobmarket.session import reliable_checkpoint


def _commonest_first(links: DataFrame, jobs: DataFrame, value: str, name: str) -> DataFrame:
    """Per company, the distinct values that ``links(job_id, value)`` give its jobs, the commonest first."""
    named = links.where(F.col(value).isNotNull() & F.col("job_id").isNotNull()).select("job_id", value).distinct()
    counted = named.join(jobs.select("job_id", "company_id"), "job_id").groupBy("company_id", value).agg(F.count(F.lit(1)).alias("n"))
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), F.col(value).alias("value"))))
    return counted.groupBy("company_id").agg(ordered["value"].alias(name))


def company_profiles(
    companies: DataFrame, company_industries: DataFrame, company_specialities: DataFrame, employee_counts: DataFrame,
    current: DataFrame, job_skills: DataFrame, benefits: DataFrame, strict: bool = True,
) -> DataFrame:
    """Size, industries, specialities, current postings, pay, skills and benefits of every company with a record.

    Each source is reduced to one row per company before anything is joined.
    All of them are then partitioned by company, so that the joins move no
    rows, and a dominant employer's postings meet its profile as one row.
    Lists are empty where nothing is known.
    """
    firms = companies.where("company_id is not null").groupBy("company_id").agg(
        default_if_null(F.min("company_name"), "Unknown").alias("company_name"),
        company_size_label(F.max("company_size")).alias("company_size_label"))
    industries = company_industries.groupBy("company_id").agg(F.sort_array(F.collect_set("industry")).alias("industries"))
    folded = company_specialities.where("speciality is not null").distinct().select(
        "company_id", fold_text(F.col("speciality")).alias("speciality"))
    specialities = folded.groupBy("company_id").agg(F.sort_array(F.collect_set("speciality")).alias("specialities"))
    jobs = reliable_checkpoint(current.select(
        "job_id", to_integer("company_name", strict).alias("company_id"), usd_annual_pay().alias("annual")))
    offers = jobs.groupBy("company_id").agg(F.count(F.lit(1)).alias("postings"), F.avg("annual").alias("mean_annual_pay"))
    parts = [
        latest_snapshots(employee_counts, strict).select("company_id", "employee_count"), industries, specialities, offers,
        _commonest_first(job_skills, jobs, "skill_abr", "skills"), _commonest_first(benefits, jobs, "benefit_type", "benefits")]
    whole = reduce(lambda left, right: left.join(right, "company_id", "left"), parts, firms)
    listed = lambda c: F.coalesce(c, F.array().cast("array<string>")).alias(c)
    return whole.select(
        "company_id", "company_name", "company_size_label", "employee_count", listed("industries"), listed("specialities"),
        F.coalesce("postings", F.lit(0)).cast("long").alias("postings"), "mean_annual_pay", listed("skills"), listed("benefits"))


def run_company_profiles(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    sources = [layers.silver(n) for n in ("companies", "company_industries", "company_specialities", "employee_counts")]
    return company_profiles(*sources, latest_versions(layers.bronze("job_postings")), layers.silver("job_skills"), layers.silver("benefits"))

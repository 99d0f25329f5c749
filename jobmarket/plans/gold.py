"""Gold layer: the star schema the analyses read.

Two dimensions (views over silver) and two fact tables.  A posting's
``company_name`` holds its employer's numeric id as text (e.g. '1215629.0'),
so the posting fact joins it, read as an integer, to ``company_id``; the
bridge fact joins integer link ids to the posting fact's text ``job_id``
read as an integer.  Both are left joins: unmatched rows stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.labels import company_size_label, default_if_null
from jobmarket.operators.joins import bridge_left, enrich_left

FACT_POSTING_COLUMNS = [
    "job_id", "company_name", "job_title", "formatted_work_type", "formatted_experience_level",
    "location", "remote_allowed", "min_salary", "med_salary", "max_salary", "pay_period", "applies",
    "views", "original_listed_time", "sponsored", "company_id", "company_size_label", "country", "city",
]


def dim_companies(companies: DataFrame) -> DataFrame:
    """One row per silver company: missing names become 'Unknown', size codes become labels."""
    return companies.select(
        "company_id",
        default_if_null(F.col("company_name"), "Unknown").alias("company_name"),
        "description",
        company_size_label(F.col("company_size")).alias("company_size_label"),
        "country",
        "city",
        "url",
    )


def dim_jobs(postings: DataFrame) -> DataFrame:
    """One row per silver posting, with default title and pay period."""
    return postings.select(
        "job_id",
        default_if_null(F.col("title"), "Unknown").alias("job_title"),
        "formatted_work_type",
        "formatted_experience_level",
        "location",
        "remote_allowed",
        "work_type",
        default_if_null(F.col("pay_period"), "Not specified").alias("pay_period"),
        "currency",
        "min_salary",
        "med_salary",
        "max_salary",
    )


def fact_job_postings(
    postings: DataFrame, companies_dim: DataFrame, strict: bool = True
) -> DataFrame:
    """Cleaned postings enriched with the employer's id, size label, country and city.

    One row per posting and matching company row (a company listed twice
    gives two rows), or one row with NULL company columns when none matches.
    """
    dim = companies_dim.select("company_id", "company_size_label", "country", "city")
    facts = postings.where(F.col("title").isNotNull())
    joined = enrich_left(facts, dim, "company_name", "company_id", strict)
    return joined.select(
        "job_id",
        "company_name",
        F.col("title").alias("job_title"),
        "formatted_work_type",
        "formatted_experience_level",
        "location",
        "remote_allowed",
        "min_salary",
        "med_salary",
        "max_salary",
        "pay_period",
        "applies",
        "views",
        "original_listed_time",
        "sponsored",
        "company_id",
        "company_size_label",
        "country",
        "city",
    )


def fact_job_industries(links: DataFrame, posting_fact: DataFrame, strict: bool = True) -> DataFrame:
    """Every job-industry link with its posting's title, salaries and size label.

    Both sides grow with the postings, so this is a shuffle join on the job
    id; an orphan link appears once with NULL posting columns.
    """
    facts = posting_fact.select(
        "job_id", "job_title", "min_salary", "med_salary", "max_salary", "company_size_label"
    )
    joined = bridge_left(links, facts, "job_id", "job_id", strict)
    return joined.select(
        "job_id", "industry_id", "job_title", "min_salary", "med_salary", "max_salary", "company_size_label"
    )

"""Silver layer: each bronze relation cleaned and typed.

Silver applies the cleaning rules only (no business filters): rows lacking an
id, company or title are dropped, salaries must be missing or positive,
employee snapshots must have non-negative counts; everything else is cast.
All of it is row-local (Filter + Project), so it runs in the scan's stage
with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.casts import (
    decode_flag,
    epoch_ms_to_timestamp,
    json_field,
    to_boolean,
    to_double,
    to_integer,
)
from jobmarket.functions.cache import per_context
from jobmarket.operators.relational import (
    non_negative,
    positive_or_null,
    project_rename,
    require_non_blank,
    require_not_null,
)

SILVER_POSTING_COLUMNS = [
    "job_id", "company_name", "title", "description", "max_salary", "med_salary", "min_salary",
    "pay_period", "formatted_work_type", "location", "applies", "original_listed_time",
    "remote_allowed", "views", "formatted_experience_level", "sponsored", "work_type", "currency",
    "compensation_type",
]


def kept_postings(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Raw postings that silver keeps: with an id, a company and a title, and no pay of zero or less."""
    named = require_non_blank(require_not_null(raw, ["job_id", "title", "company_name"]), "title")
    return positive_or_null(named, ["min_salary", "max_salary"], strict)


@per_context
def typed_posting_columns(strict: bool = True) -> list[Column]:
    """Silver columns of a raw posting, typed; text columns are copied unchanged."""
    c = F.col
    return [
        c("job_id"),
        c("company_name"),
        c("title"),
        c("description"),
        to_double("max_salary", strict).alias("max_salary"),
        to_double("med_salary", strict).alias("med_salary"),
        to_double("min_salary", strict).alias("min_salary"),
        c("pay_period"),
        c("formatted_work_type"),
        c("location"),
        to_integer("applies", strict).alias("applies"),
        epoch_ms_to_timestamp("original_listed_time", strict).alias("original_listed_time"),
        decode_flag("remote_allowed").alias("remote_allowed"),
        to_integer("views", strict).alias("views"),
        c("formatted_experience_level"),
        to_boolean("sponsored", strict).alias("sponsored"),
        c("work_type"),
        c("currency"),
        c("compensation_type"),
    ]


def silver_job_postings(bronze: DataFrame, strict: bool = True) -> DataFrame:
    return kept_postings(bronze, strict).select(*typed_posting_columns(strict))


@per_context
def _benefit_columns(strict: bool) -> list[Column]:
    return [
        F.col("job_id"),
        to_boolean("inferred", strict).alias("inferred"),
        F.col("type").alias("benefit_type"),
    ]


def silver_benefits(bronze: DataFrame, strict: bool = True) -> DataFrame:
    return require_not_null(bronze, ["type"]).select(*_benefit_columns(strict))


@per_context
def _snapshot_columns(strict: bool) -> list[Column]:
    return [
        F.col("company_id"),
        to_integer("employee_count", strict).alias("employee_count"),
        to_integer("follower_count", strict).alias("follower_count"),
        epoch_ms_to_timestamp("time_recorded", strict).alias("time_recorded"),
    ]


def silver_employee_counts(bronze: DataFrame, strict: bool = True) -> DataFrame:
    counted = non_negative(bronze, ["employee_count", "follower_count"], strict)
    return counted.select(*_snapshot_columns(strict))


def silver_job_skills(bronze: DataFrame) -> DataFrame:
    return project_rename(bronze, {"job_id": "job_id", "skill_abr": "skill_abr"})


@per_context
def _company_columns(strict: bool) -> list[Column]:
    d = F.col("data")
    return [
        json_field(d, "company_id", "integer", strict).alias("company_id"),
        json_field(d, "name").alias("company_name"),
        json_field(d, "description").alias("description"),
        json_field(d, "company_size", "integer", strict).alias("company_size"),
        *[json_field(d, k).alias(k) for k in ["state", "country", "city", "zip_code", "address", "url"]],
    ]


def silver_companies(bronze: DataFrame, strict: bool = True) -> DataFrame:
    return bronze.select(*_company_columns(strict))


@per_context
def _json_columns(fields: tuple[tuple[str, str], ...], strict: bool) -> list[Column]:
    d = F.col("data")
    return [json_field(d, key, kind, strict).alias(key) for key, kind in fields]


def silver_company_industries(bronze: DataFrame, strict: bool = True) -> DataFrame:
    return bronze.select(*_json_columns((("company_id", "integer"), ("industry", "string")), strict))


def silver_company_specialities(bronze: DataFrame, strict: bool = True) -> DataFrame:
    return bronze.select(*_json_columns((("company_id", "integer"), ("speciality", "string")), strict))


def silver_job_industries(bronze: DataFrame, strict: bool = True) -> DataFrame:
    return bronze.select(*_json_columns((("job_id", "integer"), ("industry_id", "integer")), strict))


SILVER_BUILDERS = {
    "job_postings": silver_job_postings,
    "benefits": silver_benefits,
    "employee_counts": silver_employee_counts,
    "job_skills": lambda b, strict=True: silver_job_skills(b),
    "companies": silver_companies,
    "company_industries": silver_company_industries,
    "company_specialities": silver_company_specialities,
    "job_industries": silver_job_industries,
}

"""Declared schemas of the landing files and the relations built from them."""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of each CSV export; files are read by position, all as text.
CSV_COLUMNS = {
    "job_postings": [
        "job_id", "company_name", "title", "description", "max_salary", "med_salary", "min_salary",
        "pay_period", "formatted_work_type", "location", "applies", "original_listed_time",
        "remote_allowed", "views", "job_posting_url", "application_url", "application_type",
        "expiry", "closed_time", "formatted_experience_level", "skills_desc", "listed_time",
        "posting_domain", "sponsored", "work_type", "currency", "compensation_type",
    ],
    "benefits": ["job_id", "inferred", "type"],
    "employee_counts": ["company_id", "employee_count", "follower_count", "time_recorded"],
    "job_skills": ["job_id", "skill_abr"],
}

# JSON exports: one outer array per file, one semi-structured value per element.
JSON_TABLES = ["companies", "company_industries", "company_specialities", "job_industries"]

# All eight sources, in the order the layers are built.
SOURCES = ["job_postings", "benefits", "employee_counts", "job_skills", *JSON_TABLES]


def text_schema(columns: list[str]) -> T.StructType:
    """An all-string, all-nullable schema, so loading never fails on a type."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def bronze_schema(name: str) -> T.StructType:
    if name in CSV_COLUMNS:
        return text_schema(CSV_COLUMNS[name])
    return T.StructType([T.StructField("data", T.VariantType(), True)])

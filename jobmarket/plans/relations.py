"""Runnable jobs that store or publish one relation of a layer and return it from there.

Each run has a warehouse of its own and takes the source tables under ``root``
as bronze.  Silver and fact tables are written; the dimensions are views over
the silver tables written before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmarket.plans.layer_jobs import new_warehouse
from jobmarket.plans.layers import Layers
from jobmarket.plans.pipeline import (
    Warehouse,
    publish_dimension,
    write_industry_fact,
    write_posting_fact,
    write_silver,
)


def _with_silver(spark: SparkSession, root: str, *names: str) -> Warehouse:
    """A new warehouse holding the named silver tables."""
    wh, layers = new_warehouse(spark, names[0].replace("_", "-")), Layers(spark, root)
    for name in names:
        write_silver(wh, layers, name)
    return wh


def _silver(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.table(_with_silver(spark, root, name).table("silver", name))


def run_silver_job_postings(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "job_postings")


def run_silver_benefits(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "benefits")


def run_silver_employee_counts(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "employee_counts")


def run_silver_job_skills(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "job_skills")


def run_silver_companies(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "companies")


def run_silver_company_industries(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "company_industries")


def run_silver_company_specialities(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "company_specialities")


def run_silver_job_industries(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "job_industries")


def run_dim_companies(spark: SparkSession, root: str) -> DataFrame:
    return publish_dimension(_with_silver(spark, root, "companies"), "dim_companies")


def run_dim_jobs(spark: SparkSession, root: str) -> DataFrame:
    return publish_dimension(_with_silver(spark, root, "job_postings"), "dim_jobs")


def run_fact_job_postings(spark: SparkSession, root: str) -> DataFrame:
    wh = _with_silver(spark, root, "job_postings", "companies")
    publish_dimension(wh, "dim_companies")
    return write_posting_fact(wh)


def run_fact_job_industries(spark: SparkSession, root: str) -> DataFrame:
    wh = _with_silver(spark, root, "job_industries", "job_postings", "companies")
    publish_dimension(wh, "dim_companies")
    write_posting_fact(wh)
    return write_industry_fact(wh)

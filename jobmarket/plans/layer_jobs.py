"""Runnable layer builds over a folder of source tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from jobmarket.plans.layers import Layers
from jobmarket.plans.pipeline import Warehouse, build_gold, gold_counts, refresh_silver, write_silver
from jobmarket.session import new_work_dir


def new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """A warehouse of its own for one run, with its three namespaces."""
    wh = Warehouse(spark, new_work_dir(spark, name), prefix=f"jm{uuid.uuid4().hex[:8]}")
    wh.create_namespaces()
    return wh


def run_refresh_silver(spark: SparkSession, root: str) -> DataFrame:
    """Replace every silver table, treating each source table as its bronze relation."""
    wh = new_warehouse(spark, "refresh-silver")
    return refresh_silver(spark, wh, layers=Layers(spark, root))


def run_build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Write the silver tables gold needs from the source tables, then publish gold."""
    wh = new_warehouse(spark, "build-gold")
    layers = Layers(spark, root)
    for name in ["job_postings", "companies", "job_industries"]:
        write_silver(wh, layers, name)
    build_gold(spark, wh)
    return gold_counts(spark, wh)

"""Gold published in checked builds.

Every build writes the four gold relations aside, as partitions of their own
that no reader selects.  It is checked there, and the outcomes of all its
checks are stored in one write.  The published views read the newest build
whose checks all passed, so that single write switches all four relations at
once, and a build that fails a check changes nothing that readers see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.plans import gold
from jobmarket.plans.layers import Layers
from jobmarket.plans.pipeline import GOLD_TABLES, GOLD_VIEWS, Warehouse
from jobmarket.sources.sinks import publish_view

RELATIONS = GOLD_VIEWS + GOLD_TABLES
OUTCOMES = "build long, attempt string, check_name string, passed boolean"


def _store(wh: Warehouse, df: DataFrame, relation: str, attempt: str) -> DataFrame:
    """Append one relation of a build as a partition, and return it as stored."""
    table = wh.table("gold_builds", relation)
    df.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("attempt").format("parquet").saveAsTable(table)
    wh.spark.catalog.refreshTable(table)
    return wh.spark.table(table).where(F.col("attempt") == attempt).drop("attempt")


def write_build(wh: Warehouse, layers: Layers, attempt: str) -> dict[str, DataFrame]:
    """The four gold relations over ``layers``, stored where no reader looks."""
    stored = {"dim_companies": _store(wh, layers.dim_companies, "dim_companies", attempt),
              "dim_jobs": _store(wh, layers.dim_jobs, "dim_jobs", attempt)}
    facts = gold.fact_job_postings(layers.silver("job_postings"), stored["dim_companies"], layers.strict)
    stored["fact_job_postings"] = _store(wh, facts, "fact_job_postings", attempt)
    links = gold.fact_job_industries(layers.silver("job_industries"), stored["fact_job_postings"], layers.strict)
    stored["fact_job_industries"] = _store(wh, links, "fact_job_industries", attempt)
    return stored


def check_build(build: dict[str, DataFrame], layers: Layers) -> dict[str, bool]:
    """Outcome of every check: no relation is empty, no posting is lost, and some posting found its company."""
    facts = build["fact_job_postings"].agg(F.count(F.lit(1)), F.count("company_size_label")).first()
    return {
        "not_empty": all(not df.isEmpty() for df in build.values()),
        "postings_kept": facts[0] >= layers.silver("job_postings").count(),
        "companies_matched": facts[1] > 0,
    }


def prepare_releases(wh: Warehouse) -> None:
    """Declare the namespaces and the table of outcomes."""
    wh.create_namespaces()
    wh.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {wh.ns('gold_builds')} LOCATION '{wh.path}/gold_builds'")
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.table('gold_builds', 'outcomes')} ({OUTCOMES}) USING parquet")


def publish_checked_gold(wh: Warehouse, layers: Layers) -> DataFrame:
    """Build gold from ``layers``, check it, and publish it if every check passes.

    Returns the outcomes of this build: ``build, check_name, passed,
    published``.  Builds are numbered from 1.  Builds must not run at the
    same time; one that was interrupted leaves unread partitions and no
    outcome, and the next takes its number.
    """
    prepare_releases(wh)
    spark, outcomes, attempt = wh.spark, wh.table("gold_builds", "outcomes"), uuid.uuid4().hex
    number = (spark.table(outcomes).agg(F.max("build")).first()[0] or 0) + 1
    build = write_build(wh, layers, attempt)
    passed = check_build(build, layers)
    rows = [(number, attempt, name, ok) for name, ok in passed.items()]
    # One file, so that readers see all outcomes or none.
    spark.createDataFrame(rows, OUTCOMES).coalesce(1).write.mode("append").format("parquet").saveAsTable(outcomes)
    spark.catalog.refreshTable(outcomes)
    good = f"SELECT build, attempt FROM {outcomes} GROUP BY build, attempt HAVING every(passed)"
    for relation, df in build.items():
        columns = ", ".join(df.columns)
        publish_view(spark, wh.table("gold", relation), f"SELECT {columns} FROM {wh.table('gold_builds', relation)} "
                     f"WHERE attempt = (SELECT max_by(attempt, build) FROM ({good}))")
    return spark.createDataFrame([(n, name, ok, all(passed.values())) for n, _, name, ok in rows],
                                 "build int, check_name string, passed boolean, published boolean")

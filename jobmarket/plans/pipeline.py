"""The layered build: landing files -> bronze -> silver -> gold.

``Warehouse`` names the three namespaces (``<prefix>_bronze``, ``_silver``,
``_gold``) and keeps all their data under one folder, which should sit in
shared storage (for example under ``spark.checkpoint.dir``).  Bronze tables
are Parquet folders filled by an exactly-once file stream; silver and gold
are Parquet tables written from DataFrames; the two dimensions are views.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.functions.labels import COMPANY_SIZE_LABELS, SIZE_UNKNOWN
from jobmarket.plans import gold
from jobmarket.plans.layers import Layers
from jobmarket.schemas import SOURCES, bronze_schema
from jobmarket.sources.sinks import (
    await_load,
    create_external_table,
    publish_view,
    start_file_load,
    write_if_absent,
    write_replace,
)

# Silver tables rebuilt on every build; the other five are written only when absent.
SILVER_REPLACED = ["job_postings", "benefits", "employee_counts"]
GOLD_VIEWS = ["dim_companies", "dim_jobs"]
GOLD_TABLES = ["fact_job_postings", "fact_job_industries"]


class Warehouse:
    def __init__(self, spark: SparkSession, path: str, prefix: str = "jobmarket"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.prefix = prefix

    def ns(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.ns(layer)}.{name}"

    def bronze_path(self, name: str) -> str:
        return f"{self.path}/bronze/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.path}/_checkpoints/bronze/{name}"

    def create_namespaces(self) -> None:
        for layer in ["bronze", "silver", "gold"]:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.ns(layer)} LOCATION '{self.path}/{layer}'")

    def layers(self) -> Layers:
        """Silver and gold derived from the stored bronze tables."""
        return Layers(self.spark, bronze=lambda name: self.spark.table(self.table("bronze", name)))


def _ddl(name: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in bronze_schema(name).fields)


def load_bronze(
    spark: SparkSession, landing: str, wh: Warehouse, names: list[str] | None = None,
    max_files_per_batch: int | None = None, stop_after_batches: int | None = None,
) -> None:
    """Declare each bronze table if absent and append the landing files not loaded yet.

    The sources load concurrently, one file stream each, so the cluster
    reads all of them at once rather than one after another.
    """
    wh.create_namespaces()
    names = names or SOURCES
    for name in names:
        create_external_table(spark, wh.table("bronze", name), wh.bronze_path(name), _ddl(name))
    queries = [
        start_file_load(spark, landing, n, wh.bronze_path(n), wh.checkpoint(n), max_files_per_batch) for n in names
    ]
    for q in queries:
        await_load(q, stop_after_batches)
    for name in names:
        spark.catalog.refreshTable(wh.table("bronze", name))


def write_silver(wh: Warehouse, layers: Layers, name: str, refresh: bool = False) -> DataFrame:
    """Store one silver table by its rule, replaced or only if absent, and return it as stored."""
    write = write_replace if refresh or name in SILVER_REPLACED else write_if_absent
    write(layers.silver(name), wh.table("silver", name))
    return wh.spark.table(wh.table("silver", name))


def build_silver(spark: SparkSession, wh: Warehouse, refresh: bool = False, layers: Layers | None = None) -> None:
    """Clean bronze into silver.  Postings, benefits and employee counts are always
    replaced; the other five only when absent unless ``refresh`` replaces all eight."""
    layers = layers or wh.layers()
    # The eight writes are independent Spark jobs; submitting them together
    # lets the scheduler run their tasks side by side.
    with ThreadPoolExecutor(max_workers=len(SOURCES)) as pool:
        list(pool.map(lambda name: write_silver(wh, layers, name, refresh), SOURCES))


def dimension_view_sql(wh: Warehouse) -> dict[str, str]:
    """SELECT statements of the two dimension views over the silver tables."""
    cases = " ".join(f"WHEN {code} THEN '{label}'" for code, label in COMPANY_SIZE_LABELS.items())
    return {
        "dim_companies": (
            "SELECT company_id, coalesce(company_name, 'Unknown') AS company_name, description, "
            f"CASE company_size {cases} ELSE '{SIZE_UNKNOWN}' END AS company_size_label, country, city, url "
            f"FROM {wh.table('silver', 'companies')}"
        ),
        "dim_jobs": (
            "SELECT job_id, coalesce(title, 'Unknown') AS job_title, formatted_work_type, "
            "formatted_experience_level, location, remote_allowed, work_type, "
            "coalesce(pay_period, 'Not specified') AS pay_period, currency, min_salary, med_salary, max_salary "
            f"FROM {wh.table('silver', 'job_postings')}"
        ),
    }


def publish_dimension(wh: Warehouse, name: str) -> DataFrame:
    """Publish one dimension as a view that follows its silver table."""
    publish_view(wh.spark, wh.table("gold", name), dimension_view_sql(wh)[name])
    return wh.spark.table(wh.table("gold", name))


def write_posting_fact(wh: Warehouse) -> DataFrame:
    """Replace the posting fact from the silver postings and the company dimension."""
    table = wh.table("gold", "fact_job_postings")
    postings = wh.spark.table(wh.table("silver", "job_postings"))
    write_replace(gold.fact_job_postings(postings, wh.spark.table(wh.table("gold", "dim_companies"))), table)
    return wh.spark.table(table)


def write_industry_fact(wh: Warehouse) -> DataFrame:
    """Replace the bridge fact from the silver links and the stored posting fact."""
    table = wh.table("gold", "fact_job_industries")
    links = wh.spark.table(wh.table("silver", "job_industries"))
    write_replace(gold.fact_job_industries(links, wh.spark.table(wh.table("gold", "fact_job_postings"))), table)
    return wh.spark.table(table)


def build_gold(spark: SparkSession, wh: Warehouse) -> None:
    """Publish both dimension views, then replace the posting fact, then the bridge fact."""
    wh.create_namespaces()
    for name in GOLD_VIEWS:
        publish_dimension(wh, name)
    write_posting_fact(wh)
    write_industry_fact(wh)


def _counts(spark: SparkSession, rows: list[tuple[list, str]]) -> DataFrame:
    """One count row per (leading values, table); each count is its own small job's aggregate."""
    out = None
    for values, table in rows:
        df = spark.table(table).agg(F.count(F.lit(1)).alias("row_count"))
        df = df.select(*[F.lit(v).alias(f"_c{i}") for i, v in enumerate(values)], "row_count")
        out = df if out is None else out.unionByName(df)
    return out


def relation_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """layer, relation, row_count for all twenty relations."""
    rows = [(["bronze", n], wh.table("bronze", n)) for n in SOURCES]
    rows += [(["silver", n], wh.table("silver", n)) for n in SOURCES]
    rows += [(["gold", n], wh.table("gold", n)) for n in GOLD_VIEWS + GOLD_TABLES]
    return _counts(spark, rows).withColumnRenamed("_c0", "layer").withColumnRenamed("_c1", "relation")


def build_layers(spark: SparkSession, landing: str, wh: Warehouse, refresh: bool = False) -> DataFrame:
    """Full build from a landing area; returns every relation's row count.

    Loading is exactly-once per file, so running the build again on the
    same files changes no count.
    """
    wh.create_namespaces()
    load_bronze(spark, landing, wh)
    build_silver(spark, wh, refresh=refresh)
    build_gold(spark, wh)
    return relation_counts(spark, wh)


def refresh_silver(spark: SparkSession, wh: Warehouse, layers: Layers | None = None) -> DataFrame:
    """Replace all eight silver tables from bronze; returns their row counts."""
    wh.create_namespaces()
    build_silver(spark, wh, refresh=True, layers=layers)
    rows = [([n], wh.table("silver", n)) for n in SOURCES]
    return _counts(spark, rows).withColumnRenamed("_c0", "relation")


def gold_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    rows = [([n, "view"], wh.table("gold", n)) for n in GOLD_VIEWS]
    rows += [([n, "table"], wh.table("gold", n)) for n in GOLD_TABLES]
    return _counts(spark, rows).withColumnRenamed("_c0", "relation").withColumnRenamed("_c1", "kind")


def bronze_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    rows = [([n], wh.table("bronze", n)) for n in SOURCES]
    return _counts(spark, rows).withColumnRenamed("_c0", "relation")

"""Lazy access to every relation of the three layers over one landing root.

``Layers(spark, root)`` reads the raw sources as bronze and derives silver
and gold from them on demand; nothing is computed until an action runs, so a
query pays only for the relations it uses and Catalyst prunes the rest.
A ``bronze`` callable can replace the default source, e.g. stored tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from jobmarket.plans import gold
from jobmarket.plans.silver import SILVER_BUILDERS
from jobmarket.sources.tables import bronze_from_table


class Layers:
    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        strict: bool = True,
        bronze: Callable[[str], DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.strict = strict
        self._bronze = bronze or (lambda name: bronze_from_table(spark, root, name))
        self._silver: dict[str, DataFrame] = {}

    def bronze(self, name: str) -> DataFrame:
        return self._bronze(name)

    def silver(self, name: str) -> DataFrame:
        # One DataFrame per relation and instance: a query that uses a relation
        # twice gets identical plans, which Spark runs once and reuses.
        if name not in self._silver:
            self._silver[name] = SILVER_BUILDERS[name](self.bronze(name), strict=self.strict)
        return self._silver[name]

    @cached_property
    def dim_companies(self) -> DataFrame:
        return gold.dim_companies(self.silver("companies"))

    @cached_property
    def dim_jobs(self) -> DataFrame:
        return gold.dim_jobs(self.silver("job_postings"))

    @cached_property
    def fact_job_postings(self) -> DataFrame:
        return gold.fact_job_postings(self.silver("job_postings"), self.dim_companies, self.strict)

    @cached_property
    def fact_job_industries(self) -> DataFrame:
        return gold.fact_job_industries(self.silver("job_industries"), self.fact_job_postings, self.strict)

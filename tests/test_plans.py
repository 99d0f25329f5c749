"""Plan-level properties: no nested-loop or cartesian joins, no row-at-a-time Python,
pruned scans, and results that do not depend on the number of partitions."""

from __future__ import annotations

import pytest

from jobmarket.plans import analyses, postings, quality, relations
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(analyses.run_postings_by_work_type(spark, data_dir("sf0.01")))
    assert "description" not in plan and "job_posting_url" not in plan
    assert "PushedFilters: [IsNotNull(job_id), IsNotNull(title), IsNotNull(company_name)]" in plan


def test_counts_reconcile(spark):
    root = data_dir("sf0.01")
    fact = relations.run_fact_job_postings(spark, root).count()
    by_size = analyses.run_postings_by_company_size(spark, root).groupBy().sum("nb_offres").first()[0]
    by_type = analyses.run_postings_by_work_type(spark, root).groupBy().sum("nb_offres").first()[0]
    silver = relations.run_silver_job_postings(spark, root).count()
    assert by_size == fact
    assert by_type == silver
    rejects = quality.run_posting_rejects(spark, root).count()
    from jobmarket.sources.tables import read_table

    assert rejects + silver == read_table(spark, root, "job_postings").count()

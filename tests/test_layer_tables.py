"""Stored layers: what replaces, what stays, what follows, and how company sizes merge."""

from __future__ import annotations

from datetime import datetime

from jobmarket.plans.current import company_size_log, current_company_sizes, snapshot_order, upsert_latest_snapshots
from jobmarket.plans.layer_jobs import new_warehouse
from jobmarket.plans.layers import Layers
from jobmarket.plans.pipeline import publish_dimension, write_silver


def _skills(spark, *codes):
    rows = spark.createDataFrame([("1", c) for c in codes], "job_id string, skill_abr string")
    return Layers(spark, bronze=lambda name: rows)


def _companies(spark, name):
    rows = spark.createDataFrame([(f'{{"company_id": 1, "name": "{name}"}}',)], "j string")
    return Layers(spark, bronze=lambda table: rows.selectExpr("parse_json(j) AS data"))


def test_a_table_written_if_absent_stays_until_refreshed(spark):
    wh = new_warehouse(spark, "test-silver")
    assert write_silver(wh, _skills(spark, "IT"), "job_skills").count() == 1
    assert write_silver(wh, _skills(spark, "IT", "HR"), "job_skills").count() == 1
    assert write_silver(wh, _skills(spark, "IT", "HR"), "job_skills", refresh=True).count() == 2


def test_a_dimension_follows_its_silver_table(spark):
    wh = new_warehouse(spark, "test-view")
    write_silver(wh, _companies(spark, "Old"), "companies")
    publish_dimension(wh, "dim_companies")
    write_silver(wh, _companies(spark, "New"), "companies", refresh=True)
    assert [r.company_name for r in spark.table(wh.table("gold", "dim_companies")).collect()] == ["New"]


def test_a_late_company_size_never_replaces_a_newer_one(spark, tmp_path):
    log = company_size_log(spark, str(tmp_path))
    schema = "company_id string, employee_count bigint, follower_count bigint, time_recorded timestamp_ntz"
    for batch, (year, staff) in enumerate([(2024, 50), (2020, 9)]):
        upsert_latest_snapshots(log, spark.createDataFrame([("7", staff, 1, datetime(year, 1, 1))], schema), batch)
    latest = (7, 50, 1, datetime(2024, 1, 1), 2)
    assert [tuple(r) for r in current_company_sizes(log).collect()] == [latest]
    log.compact(snapshot_order())
    assert [tuple(r) for r in current_company_sizes(log).collect()] == [latest]

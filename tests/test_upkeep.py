"""Facts kept current batch by batch against full builds, and releases that fail their checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobmarket.plans.layer_jobs import new_warehouse
from jobmarket.plans.layers import Layers
from jobmarket.plans.releases import publish_checked_gold
from jobmarket.plans.upkeep import RECEIVED, GoldUpkeep
from jobmarket.session import new_work_dir
from jobmarket.sources.sinks import write_replace
from tests.conftest import assert_same_rows, data_dir


def test_facts_equal_a_full_build_after_every_batch(spark):
    layers = Layers(spark, data_dir("odd"))
    facts = GoldUpkeep(spark, new_work_dir(spark, "upkeep-test"))
    rows = {name: layers.silver(name) for name in RECEIVED}
    batch = {name: F.pmod(F.xxhash64(*df.columns), F.lit(3)) for name, df in rows.items()}
    for n in (2, 0, 1):
        facts.update(n, *[df.where(batch[name] == n) for name, df in rows.items()])
        seen = [b for b in (2, 0, 1)][: (2, 0, 1).index(n) + 1]
        so_far = Layers(spark)
        so_far._silver = {name: df.where(batch[name].isin(seen)) for name, df in rows.items()}
        assert_same_rows(facts.fact_job_postings(), [tuple(r) for r in so_far.fact_job_postings.collect()], so_far.fact_job_postings.columns)
        assert_same_rows(facts.fact_job_industries(), [tuple(r) for r in so_far.fact_job_industries.collect()], so_far.fact_job_industries.columns)


def test_a_failed_replace_keeps_the_old_table(spark):
    table = new_warehouse(spark, "replace").table("silver", "sizes")
    write_replace(spark.createDataFrame([("1",)], "n string"), table)
    broken = spark.createDataFrame([("2",), ("n/a",)], "n string").select(F.expr("cast(n as int)").cast("string").alias("n"))
    with pytest.raises(Exception):
        write_replace(broken, table)
    assert [r.n for r in spark.table(table).collect()] == ["1"]
    write_replace(spark.table(table).select(F.concat("n", "n").alias("n")), table)
    assert [r.n for r in spark.table(table).collect()] == ["11"]
    write_replace(spark.createDataFrame([(5, True)], "n int, ok boolean"), table)
    assert [tuple(r) for r in spark.table(table).collect()] == [(5, True)]


def test_only_checked_builds_are_published(spark):
    layers, wh = Layers(spark, data_dir("sf0.001")), new_warehouse(spark, "releases")
    assert all(r.published for r in publish_checked_gold(wh, layers).collect())
    names = ["dim_companies", "dim_jobs", "fact_job_postings", "fact_job_industries"]
    count = lambda: [spark.table(wh.table("gold", n)).count() for n in names]
    live = count()
    empty = Layers(spark, bronze=lambda name: layers.bronze(name).limit(0) if name == "companies" else layers.bronze(name))
    failed = {r.check_name: (r.passed, r.published) for r in publish_checked_gold(wh, empty).collect()}
    assert failed == {"not_empty": (False, False), "postings_kept": (True, False), "companies_matched": (False, False)}
    assert count() == live and live[2] == layers.fact_job_postings.count()

"""Inputs that must fail loudly or be handled in full: broken files, long chains, odd values."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from jobmarket.functions.casts import epoch_ms_to_timestamp, to_boolean
from jobmarket.operators.graph import connected_components
from jobmarket.sources.files import read_json_array
from jobmarket.sources.sinks import load_files_once


def test_a_truncated_json_file_fails_the_load(spark, tmp_path):
    # Deliberately cut off in the middle of an element.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "companies.json").write_text('[{"company_id": 1}, {"company_id"')
    with pytest.raises(Exception):
        read_json_array(spark, str(tmp_path / "in")).collect()
    with pytest.raises(Exception):
        load_files_once(spark, str(tmp_path / "in"), "companies", str(tmp_path / "out"), str(tmp_path / "log"))
    # Once mended, the file is still loaded: the failed run did not count it.
    (tmp_path / "in" / "companies.json").write_text('[{"company_id": 1}, {"company_id": 2}]')
    load_files_once(spark, str(tmp_path / "in"), "companies", str(tmp_path / "out"), str(tmp_path / "log"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_a_long_chain_is_one_component(spark):
    n = 300
    edges = spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(spark.range(n + 1), edges).collect()
    assert {(r.id, r.component) for r in found} == {(i, 0) for i in range(n)} | {(n, n)}


def test_flags_ignore_any_white_space_and_huge_times_are_null_when_lenient(spark):
    row = spark.createDataFrame([("1\t", " 0\n", "9000000000000000000")], "a string, b string, t string").select(
        to_boolean("a"), to_boolean("b"), epoch_ms_to_timestamp("t", strict=False)).first()
    assert tuple(row) == (True, False, None)

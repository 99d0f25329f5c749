"""Readers and sinks on small files written by the tests themselves."""

from __future__ import annotations

import json
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from jobmarket.plans.pipeline import Warehouse, load_bronze
from jobmarket.schemas import CSV_COLUMNS
from jobmarket.sources.files import list_files, read_csv_raw, read_json_array, read_source
from jobmarket.sources.sinks import write_if_absent, write_replace


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="jm-sources-")


def _write(path, text, mode="w"):
    with open(path, mode, encoding="utf-8", newline="") as f:
        f.write(text)


def test_csv_keeps_quotes_commas_newlines_and_nulls(spark, folder):
    _write(f"{folder}/benefits.csv",
           'job_id,inferred,type\n'
           '1,"1","a ""b"", c\nline2"\n'
           '2,,""\n'
           '3,NULL,\\N\n')
    rows = read_csv_raw(spark, folder, CSV_COLUMNS["benefits"]).orderBy("job_id").collect()
    assert rows[0].type == 'a "b", c\nline2'
    assert rows[1].inferred is None and rows[1].type == ""
    assert (rows[2].inferred, rows[2].type) == ("NULL", "\\N")


def test_csv_ragged_record_fails(spark, folder):
    _write(f"{folder}/job_skills.csv", "job_id,skill_abr\n1,IT\n2,IT,EXTRA\n")
    with pytest.raises(Exception):
        read_csv_raw(spark, folder, CSV_COLUMNS["job_skills"]).collect()


def test_csv_keeps_padding_and_unicode(spark, folder):
    _write(f"{folder}/job_skills.csv", 'job_id,skill_abr\n" 1 ", Café \n')
    (row,) = read_csv_raw(spark, folder, CSV_COLUMNS["job_skills"]).collect()
    assert (row.job_id, row.skill_abr) == (" 1 ", " Café ")


def test_json_arrays_become_one_row_per_element(spark, folder):
    # Made-up documents; one file pretty-printed, one on a single line.
    _write(f"{folder}/companies-000.json", json.dumps([{"company_id": 1, "name": "Aé"}, {"company_id": "2.0"}], indent=2))
    _write(f"{folder}/companies-001.json", json.dumps([{"company_id": 3700000001, "name": None}]))
    df = read_source(spark, folder, "companies")
    got = sorted(r[0] for r in df.select(F.to_json("data")).collect())
    assert got == sorted(['{"company_id":1,"name":"Aé"}', '{"company_id":"2.0"}', '{"company_id":3700000001,"name":null}'])


def test_json_missing_and_null_keys(spark, folder):
    _write(f"{folder}/x.json", '[{"A": 1}, {"a": null}, {"a": 0}]')
    vals = [r[0] for r in read_json_array(spark, folder).select(F.variant_get("data", "$.a", "string")).collect()]
    assert vals == [None, None, "0"]


def test_list_files_skips_empty_and_hidden(spark, folder):
    _write(f"{folder}/job_skills.csv", "job_id,skill_abr\n1,IT\n")
    _write(f"{folder}/empty.csv", "")
    _write(f"{folder}/_manifest.txt", "x")
    _write(f"{folder}/.hidden", "x")
    rows = list_files(spark, folder).collect()
    assert [(r.file_name, r.length > 0) for r in rows] == [("job_skills.csv", True)]


def test_replace_and_keep_sinks(spark, folder):
    ns = f"jm{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE SCHEMA {ns} LOCATION '{folder}/ns'")
    write_replace(spark.range(3), f"{ns}.t")
    write_replace(spark.range(5), f"{ns}.t")
    assert spark.table(f"{ns}.t").count() == 5
    write_if_absent(spark.range(7), f"{ns}.u")
    write_if_absent(spark.range(9), f"{ns}.u")
    assert spark.table(f"{ns}.u").count() == 7


def test_bronze_load_is_once_per_file(spark, folder):
    landing = os.path.join(folder, "landing")
    os.makedirs(landing)
    _write(f"{landing}/job_skills-000.csv", "job_id,skill_abr\n1,IT\n1,IT\n")
    wh = Warehouse(spark, os.path.join(folder, "wh"), prefix=f"jm{uuid.uuid4().hex[:8]}")
    load_bronze(spark, landing, wh, ["job_skills"])
    load_bronze(spark, landing, wh, ["job_skills"])
    assert spark.table(wh.table("bronze", "job_skills")).count() == 2
    _write(f"{landing}/job_skills-001.csv", "job_id,skill_abr\n2,SALE\n")
    load_bronze(spark, landing, wh, ["job_skills"])
    assert spark.table(wh.table("bronze", "job_skills")).count() == 3


def test_csv_record_with_too_few_fields_fails(spark, folder):
    _write(f"{folder}/benefits.csv", "job_id,inferred,type\n1,1,Dental\n2,0\n")
    with pytest.raises(Exception):
        read_csv_raw(spark, folder, CSV_COLUMNS["benefits"]).collect()

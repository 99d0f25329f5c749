"""Hand-written inputs that break each cleaning rule, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from jobmarket.functions.casts import to_boolean, to_integer
from jobmarket.plans import analyses, companies, quality
from jobmarket.plans.layers import Layers
from jobmarket.schemas import CSV_COLUMNS, bronze_schema

J = 3700000000

# Made-up postings: (n, company_name, title, min, med, max, work type, remote flag); n None means no job id.
POSTINGS = [
    (1, "1.0", "Analyst", None, "100.0", None, "Full-time", "1"),
    (2, "1.0", "Analyst", None, "50.5", None, "Full-time", "0"),
    (3, "2.0", "Nurse", "10.5", None, "20.0", "Part-time", "1.0"),
    (4, "3.0", "Nurse", None, "-5.0", None, "Contract", None),
    (5, "99.0", "Chef", None, None, None, "Full-time", None),
    (6, "4.0", "Chef", None, None, None, "Other", None),
    (None, "1.0", "Chef", None, None, None, "Other", None),
    (8, None, "Chef", None, None, None, "Other", None),
    (9, "1.0", None, None, None, None, "Other", None),
    (10, "1.0", "  ", None, None, None, "Other", None),
    (11, "1.0", "Chef", "0", None, None, "Other", None),
    (12, "1.0", "Chef", None, None, "-1.0", "Other", None),
]


def _postings(spark):
    rows = []
    for n, company, title, lo, med, hi, work, remote in POSTINGS:
        r = {c: None for c in CSV_COLUMNS["job_postings"]}
        r.update(job_id=None if n is None else str(J + n), company_name=company, title=title, min_salary=lo,
                 med_salary=med, max_salary=hi, formatted_work_type=work, remote_allowed=remote)
        rows.append(tuple(r[c] for c in CSV_COLUMNS["job_postings"]))
    return spark.createDataFrame(rows, bronze_schema("job_postings"))


def _json(spark, docs):
    return spark.createDataFrame([(json.dumps(d),) for d in docs], "data string").select(
        F.parse_json("data").alias("data"))


@pytest.fixture(scope="module")
def layers(spark):
    tables = {
        "job_postings": _postings(spark),
        "companies": _json(spark, [
            {"company_id": 1, "name": "Acme", "company_size": 0},
            {"company_id": 2, "name": None, "company_size": 7},
            {"company_id": 3, "name": "Cirrus"},
            {"company_id": 4, "name": "Dune", "company_size": 9},
        ]),
        "job_industries": _json(spark, [{"job_id": J + n, "industry_id": i} for n, i in
                                        [(1, 10), (2, 10), (1, 20), (3, 20), (4, 20), (5, 30), (11, 30), (99, 30)]]),
        "company_industries": _json(spark, [
            {"company_id": 1, "industry": "Software"}, {"company_id": 1, "industry": "Finance"},
            {"company_id": 2, "industry": "Software"}, {"company_id": 3, "industry": None},
        ]),
        "benefits": spark.createDataFrame(
            [(str(J + 1), "1", "Dental"), (str(J + 1), "0", "Vision"), (str(J + 2), None, "Dental"), (str(J + 3), "1", None)],
            bronze_schema("benefits")),
        "employee_counts": spark.createDataFrame(
            [("1", "0", "0", "1700000000123"), ("2", "-1", "5", "0"), ("3", "5", None, "0")],
            bronze_schema("employee_counts")),
        "job_skills": spark.createDataFrame([(str(J + 1), "IT"), (str(J + 1), "IT")], bronze_schema("job_skills")),
        "company_specialities": _json(spark, [{"company_id": 1, "speciality": "Cloud"},
                                              {"company_id": 1, "speciality": None}]),
    }
    return Layers(spark, bronze=lambda name: tables[name])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def test_silver_postings_keep_ids_1_to_6(layers):
    s = layers.silver("job_postings")
    assert sorted(int(r.job_id) - J for r in s.collect()) == [1, 2, 3, 4, 5, 6]
    remote = {int(r.job_id) - J: r.remote_allowed for r in s.collect()}
    assert remote[1] is True and remote[2] is False and remote[3] is None
    assert layers.dim_jobs.count() == 6 and layers.fact_job_postings.count() == 6


def test_other_silver_tables(layers):
    assert sorted(str(r.inferred) for r in layers.silver("benefits").collect()) == ["False", "None", "True"]
    (snap,) = layers.silver("employee_counts").collect()
    assert tuple(snap) == ("1", 0, 0, dt.datetime(2023, 11, 14, 22, 13, 20, 123000))
    assert layers.silver("job_skills").count() == 2
    assert layers.silver("company_specialities").count() == 2


def test_dim_companies_labels(layers):
    d = {r.company_id: (r.company_name, r.company_size_label) for r in layers.dim_companies.collect()}
    assert d[2] == ("Unknown", "Géant (> 10000)")
    assert d[3][1] == d[4][1] == "Non renseigné"


def test_fact_job_industries_keeps_orphans(layers):
    fi = layers.fact_job_industries.collect()
    assert len(fi) == 8
    assert {r.job_id - J for r in fi if r.job_title is None} == {11, 99}


def test_missing_sizes(layers):
    assert analyses.missing_company_sizes(layers).first()[0] == 1


def test_dashboard_analyses(layers):
    fi, fp = layers.fact_job_industries, layers.fact_job_postings
    assert rows(analyses.top_titles(fi)) == sorted([(10, "Analyst", 2), (20, "Nurse", 2), (20, "Analyst", 1), (30, "Chef", 1)])
    assert rows(analyses.top_salaries(fi)) == sorted([(20, "Analyst", 100.0), (10, "Analyst", 75.25), (20, "Nurse", -5.0)])
    assert rows(analyses.postings_by_company_size(fp)) == [
        ("Géant (> 10000)", 1), ("Non renseigné", 2), ("Très petite (< 10)", 2), (None, 1)]
    assert rows(analyses.postings_by_sector(fp, layers.silver("company_industries"))) == [("Finance", 2), ("Software", 3)]
    assert rows(analyses.postings_by_industry_id(fi)) == [(10, 2), (20, 3), (30, 3)]
    assert rows(analyses.postings_by_work_type(layers.dim_jobs)) == [
        ("Contract", 1), ("Full-time", 3), ("Other", 1), ("Part-time", 1)]


def test_reject_reasons_follow_rule_order(layers):
    got = {r.job_id: r.reason for r in quality.posting_rejects(layers.bronze("job_postings")).collect()}
    assert got == {
        None: "missing_job_id", str(J + 8): "missing_company", str(J + 9): "missing_title",
        str(J + 10): "blank_title", str(J + 11): "min_salary_not_positive", str(J + 12): "max_salary_not_positive",
    }


def test_unmatched_company_ids(layers):
    assert rows(companies.unmatched_postings(layers.silver("job_postings"), layers.silver("companies"))) == [(99, 1)]


def test_integer_and_flag_casts(spark):
    df = spark.createDataFrame([("42.0",), (" 7 ",), ("1.69E+12",), ("2.5",), ("-2.5",)], "s string")
    assert [r[0] for r in df.select(to_integer("s")).collect()] == [42, 7, 1690000000000, 3, -3]
    flags = spark.createDataFrame([(" Yes ",), ("t",), ("0",), ("N",), (None,)], "s string")
    assert [r[0] for r in flags.select(to_boolean("s")).collect()] == [True, True, False, False, None]


def test_unreadable_numbers_fail_or_become_null(spark):
    df = spark.createDataFrame([("Acme",)], "s string")
    with pytest.raises(Exception, match="cannot read as an integer"):
        df.select(to_integer("s")).collect()
    assert df.select(to_integer("s", strict=False)).first()[0] is None


def test_tab_title_is_not_blank(spark):
    raw = _postings(spark).limit(1).withColumn("title", F.lit("\t"))
    assert Layers(spark, bronze=lambda name: raw).silver("job_postings").count() == 1

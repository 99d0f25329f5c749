"""Open vacancies per day, on a few rows worked out by hand and on whole tables."""

from __future__ import annotations

from datetime import date

from jobmarket.plans.stock import DAY_MS, open_postings_by_day, run_open_postings_by_day
from jobmarket.schemas import CSV_COLUMNS, bronze_schema
from tests.conftest import data_dir


def _posting(job_id, listed, closed=None, expiry=None):
    given = {"job_id": job_id, "title": "Cook", "company_name": "1"}
    times = {"listed_time": listed, "closed_time": closed, "expiry": expiry}
    given |= {k: None if day is None else str(int(day * DAY_MS)) for k, day in times.items()}
    return tuple(given.get(c) for c in CSV_COLUMNS["job_postings"])


def test_postings_open_and_close(spark):
    rows = [
        _posting("a", 0.5, closed=2.1, expiry=9),
        _posting("a", 0.5, closed=2.1, expiry=9),
        _posting("b", 0.9),
        _posting("c", 3, expiry=1),
        _posting("d", None, closed=8),
    ]
    found = open_postings_by_day(spark.createDataFrame(rows, bronze_schema("job_postings"))).orderBy("day").collect()
    assert [tuple(r) for r in found] == [
        (date(1970, 1, 1), 2, 0, 2), (date(1970, 1, 2), 0, 0, 2), (date(1970, 1, 3), 0, 1, 1), (date(1970, 1, 4), 1, 1, 1)]


def test_no_postings_give_no_days(spark):
    assert open_postings_by_day(spark.createDataFrame([], bronze_schema("job_postings"))).count() == 0


def test_each_day_follows_from_the_one_before(spark):
    for scale in ["sf0.001", "odd"]:
        stock = 0
        for r in run_open_postings_by_day(spark, data_dir(scale)).orderBy("day").collect():
            stock += r.opened - r.closed
            assert r.open_postings == stock >= 0

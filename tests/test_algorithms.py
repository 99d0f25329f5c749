"""Jobs without a SQL statement of their result, checked against brute force or bounds."""

from __future__ import annotations

import math
import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobmarket.plans import companies, pay_model, postings, text_mining
from jobmarket.plans.layers import Layers
from tests.conftest import data_dir

WORD = re.compile(r"[^\W_]+", re.UNICODE)


def _words(text):
    return [w.lower() for w in WORD.findall(text or "")]


def _fold(text):
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def test_near_duplicates_match_brute_force(spark, root):
    silver = Layers(spark, root).silver("job_postings").select("job_id", "description").distinct().toPandas()
    docs = {}
    for job, text in zip(silver.job_id, silver.description):
        if text is None:
            continue
        w = _words(text)
        if len(w) < 10:
            continue
        docs.setdefault(int(job), []).append({" ".join(w[i:i + 3]) for i in range(len(w) - 2)})
    # Exact pairs: texts are bucketed by shingle-set size so only pairs whose
    # size ratio allows Jaccard >= 0.8 are compared.
    items = [(j, s) for j, sets in docs.items() for s in sets]
    items.sort(key=lambda x: len(x[1]))
    want = {}
    for i, (ja, sa) in enumerate(items):
        for jb, sb in items[i + 1:]:
            if len(sb) * 0.8 > len(sa):
                break
            if ja == jb:
                continue
            sim = len(sa & sb) / len(sa | sb)
            if sim >= 0.8:
                key = (min(ja, jb), max(ja, jb))
                want[key] = max(want.get(key, 0), sim)
    got = {(r.job_id_a, r.job_id_b): r.similarity for r in text_mining.run_near_duplicate_descriptions(spark, root).collect()}
    for key, sim in got.items():
        assert key in want and abs(want[key] - sim) < 1e-9
    assert len(got) >= 0.95 * len(want)


def _trim(values, k=3.0):
    kept = np.array(values, dtype=float)
    rounds = 0
    while True:
        m, s = kept.mean(), kept.std()
        keep = np.abs(kept - m) <= k * s
        if keep.all():
            return len(kept), float(m), rounds
        kept = kept[keep]
        rounds += 1


def test_robust_pay_matches_numpy(spark, root):
    rows = postings.annual_pay_rows(Layers(spark, root).silver("job_postings")).toPandas()
    want = {}
    for key, grp in rows.groupby("title_key"):
        if len(grp) >= 5:
            want[key] = (len(grp),) + _trim(grp.annual.tolist())
    got = {r.title_key: (r.postings, r.kept, r.robust_mean, r.rounds) for r in postings.run_robust_pay_by_title(spark, root).collect()}
    assert set(got) == set(want)
    for key, (n, kept, mean, rounds) in want.items():
        g = got[key]
        assert g[0] == n and g[1] == kept and g[3] == rounds
        assert math.isclose(g[2], mean, rel_tol=1e-9)


def test_robust_pay_trims_an_outlier(spark):
    # Made-up salaries: twenty near 50k and one absurd value.
    rows = [(f"{i}", "1", "Analyst", "USD", "YEARLY", str(50000 + 10 * i)) for i in range(20)]
    rows.append(("99", "1", "analyst", "USD", "YEARLY", "9000000"))
    df = spark.createDataFrame(rows, "job_id string, company_name string, title string, currency string, "
                                     "pay_period string, med_salary string")
    df = df.selectExpr("job_id", "company_name", "title", "currency", "pay_period",
                       "CAST(med_salary AS double) AS med_salary", "CAST(NULL AS double) AS min_salary",
                       "CAST(NULL AS double) AS max_salary")
    (r,) = postings.robust_pay_by_title(df).collect()
    assert (r.title_key, r.postings, r.kept, r.rounds) == ("analyst", 21, 20, 1)
    assert math.isclose(r.robust_mean, 50095.0)


def test_approx_distinct_companies_bounds(spark, root):
    rows = Layers(spark, root).silver("company_industries").where("industry IS NOT NULL AND company_id IS NOT NULL")
    exact = {r.industry: r.n for r in rows.groupBy("industry").agg(F.countDistinct("company_id").alias("n")).collect()}
    got = {r.industry: r.companies_estimate for r in companies.run_approx_distinct_companies_by_sector(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_approx_median_rank_bound(spark):
    root = data_dir("sf0.1")
    rows = postings.annual_pay_rows(Layers(spark, root).silver("job_postings")).toPandas()
    got = {r.title_key: (r.postings, r.median_estimate) for r in postings.run_approx_median_pay_by_title(spark, root).collect()}
    want_keys = {k for k, g in rows.groupby("title_key") if len(g) >= 20}
    assert set(got) == want_keys
    for key, (n, est) in got.items():
        vals = np.sort(rows[rows.title_key == key].annual.to_numpy())
        assert n == len(vals)
        target = math.ceil(n / 2)
        ranks = np.nonzero(vals == est)[0] + 1
        assert len(ranks) and min(abs(ranks - target)) <= max(1, 0.01 * n)


def test_sample_sizes_within_bounds(spark):
    root = data_dir("sf0.1")
    silver = Layers(spark, root).silver("job_postings")
    sizes = {r.formatted_work_type: r["count"] for r in silver.groupBy("formatted_work_type").count().collect()}
    sample = postings.run_sample_postings_by_work_type(spark, root)
    got = {r.formatted_work_type: r["count"] for r in sample.groupBy("formatted_work_type").count().collect()}
    for k, n in sizes.items():
        assert abs(got.get(k, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert sample.exceptAll(silver.select(*sample.columns)).count() == 0


def test_pay_range_width_matches_brute_force(spark):
    rows = [
        ("Entry level", 10.0, 20.0), ("Entry level", 100.0, 120.0), ("Entry level", None, 50.0),
        ("Entry level", 30.0, None), ("Mid-Senior level", 50000.0, 40000.0), ("Mid-Senior level", 50000.0, 40000.0),
        (None, 1.0, 1.0), ("Director", None, None),
    ]
    df = spark.createDataFrame(rows, "formatted_experience_level string, min_salary double, max_salary double")
    got = {r.formatted_experience_level: tuple(r)[1:] for r in postings.pay_range_width_by_experience(df).collect()}
    want = {}
    for level in {r[0] for r in rows}:
        widths = [mx / mn for lv, mn, mx in rows if lv == level and mn is not None and mx is not None]
        want[level] = (len(widths), sum(widths) / len(widths) if widths else None,
                       sum(w >= 1.5 for w in widths), sum(w < 1 for w in widths))
    assert got.keys() == want.keys()
    for level, (n, mean, wide, inverted) in want.items():
        g = got[level]
        assert (g[0], g[2], g[3]) == (n, wide, inverted)
        assert (g[1] is None and mean is None) or math.isclose(g[1], mean)


def test_salary_model_beats_median_baseline(spark):
    root = data_dir("sf0.1")
    (r,) = pay_model.run_salary_model_report(spark, root).collect()
    assert r.train_rows >= 2000
    assert r.model_median_relative_error <= 0.25
    assert r.model_median_relative_error < r.baseline_median_relative_error
    preds = pay_model.run_salary_prediction(spark, root)
    assert preds.where("predicted IS NULL OR predicted <= 0").count() == 0
    assert preds.groupBy("job_id").count().where("count > 1").count() == 0


def test_employer_rows_one_row_per_company(spark):
    companies = spark.createDataFrame(
        [(1, 3), (1, 5), (2, None), (None, 4)], "company_id int, company_size int"
    )
    industries = spark.createDataFrame(
        [(1, "Retail"), (1, "Retail"), (1, "Banking"), (2, None), (3, "Software"), (None, "Mining")],
        "company_id int, industry string",
    )
    got = {r.company_id: (r.company_size, list(r.industries))
           for r in pay_model.employer_rows(companies, industries).collect()}
    assert got == {1: (5, ["Banking", "Retail"]), 2: (None, []), 3: (None, ["Software"])}


def test_employer_features_scored_on_same_holdout(spark):
    root = data_dir("sf0.1")
    rows = {r.feature_set: r for r in pay_model.run_salary_prediction_features(spark, root).collect()}
    assert set(rows) == {"posting", "posting_and_employer"}
    assert rows["posting"].holdout_jobs == rows["posting_and_employer"].holdout_jobs > 0
    assert all(0 < r.model_median_relative_error <= 0.25 for r in rows.values())


def test_title_families_fold_seniority(spark):
    df = spark.createDataFrame(
        [("Senior Registered Nurse - Weekends",), ("registered nurse",), ("Registered  Nurse II",), ("Chef",)],
        "title string",
    )
    fam = {r.title_key: r.family for r in text_mining.title_clusters(df).collect()}
    assert fam["senior registered nurse - weekends"] == "registered nurse"
    assert fam["registered nurse ii"] == "registered nurse"
    assert fam["chef"] == "chef"


def test_title_families_keep_a_role(spark):
    titles = {"(Remote) Registered Nurse": "registered nurse", "(Night) Cook": "cook", "Chief of Staff": "chief of staff",
              "Cook (Night": "cook", "Head of Sales, EMEA": "sales", "(Remote)": "(remote)", "- Senior -": "senior"}
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    fam = {r.title_key: r.family for r in text_mining.title_clusters(df).collect()}
    assert fam == {t.lower(): f for t, f in titles.items()}


def test_skill_tagging_ranks_are_dense_and_bounded(spark):
    root = data_dir("sf0.01")
    tags = text_mining.run_skill_tagging(spark, root)
    per_job = tags.groupBy("job_id").agg({"rank": "max", "*": "count"}).collect()
    assert all(r["max(rank)"] == r["count(1)"] <= 3 for r in per_job)
    assert tags.where("score <= 0").count() == 0


def test_title_family_pay_pools_every_priced_posting(spark, root):
    silver = Layers(spark, root).silver("job_postings")
    fam = text_mining.title_family_pay(silver)
    total = fam.agg(F.sum("postings")).first()[0] or 0
    assert total == postings.annual_pay_rows(silver).count()
    assert fam.where("median_annual < 0 OR mean_annual <= 0").count() == 0


def test_skill_tagging_quality_on_known_postings(spark):
    # Made-up postings: ids 1-10 are nurses listing NUR, 11-20 sales reps listing SALE;
    # 5, 10, 15 and 20 are held out.  Plus a repeated skill row and a row without a code.
    posts = [(str(i), "Nurse" if i <= 10 else "Sales Rep", None) for i in range(1, 21)]
    postings = spark.createDataFrame(posts, "job_id string, title string, description string")
    sk = [(str(i), "NUR" if i <= 10 else "SALE") for i in range(1, 21)] + [("5", "NUR"), ("7", None)]
    skills = spark.createDataFrame(sk, "job_id string, skill_abr string")
    (r,) = text_mining.skill_tagging_quality(postings, skills).collect()
    assert r.held_out_jobs == 4 and r.jobs_with_suggestion == 4
    assert r.top1_precision == r.top1_hit_share == r.topk_precision == 1.0
    # Both codes are listed by 8 training postings; the tie goes to the first code.
    assert r.baseline_code == "NUR" and r.baseline_precision == 0.5


def test_skill_suggestions_need_two_codes_and_survive_repeated_postings(spark):
    postings = spark.createDataFrame([("1", "Nurse", None), ("1", "Night Nurse", "x"), ("2", None, None), ("3", "Cook", "")],
                                     "job_id string, title string, description string")
    skills = lambda *rows: spark.createDataFrame(rows, "job_id string, skill_abr string")
    assert text_mining.skill_tagging(postings, skills(("1", "NUR"), ("3", "NUR"))).count() == 0
    tags = text_mining.skill_tagging(postings, skills(("1", "NUR"), ("3", "FOOD"))).collect()
    assert {(r.job_id, r.skill_abr) for r in tags if r["rank"] == 1 and r.already_listed} == {(1, "NUR"), (3, "FOOD")}
    assert len({(r.job_id, r["rank"]) for r in tags}) == len(tags)


def test_skill_tagging_quality_report_at_scale(spark):
    r = text_mining.run_skill_tagging_quality(spark, data_dir("sf0.1")).first()
    assert 0 < r.jobs_with_suggestion <= r.held_out_jobs
    assert r.top1_hit_share <= r.top1_precision
    assert r.top1_precision >= 1.5 * r.baseline_precision


def test_skill_tagging_beats_the_most_common_code_on_held_out_postings(spark):
    root = data_dir("sf0.1")
    layers = Layers(spark, root)
    sk = layers.silver("job_skills").where("job_id IS NOT NULL AND skill_abr IS NOT NULL")
    held = F.pmod(F.col("job_id").cast("decimal(38,0)").cast("long"), F.lit(5)) == 0
    tags = text_mining.skill_tagging(layers.silver("job_postings"), sk.where(~held))
    truth = sk.where(held).select(F.col("job_id").cast("long").alias("job_id"), "skill_abr").distinct()
    jobs = truth.select("job_id").distinct()
    top = tags.where("rank = 1").join(jobs, "job_id")
    hits = top.join(truth.withColumn("hit", F.lit(1)), ["job_id", "skill_abr"], "left")
    precision = hits.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0]
    common = truth.groupBy("skill_abr").count().orderBy(F.desc("count")).first()["count"] / jobs.count()
    # Always suggesting the most common code is right for `common` of the postings.
    assert precision >= 1.5 * common

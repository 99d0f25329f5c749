"""Company, benefit and employee-snapshot analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.functions.casts import to_integer
from jobmarket.functions.pay import pay_point
from jobmarket.functions.text import fold_text
from jobmarket.operators.asof import asof_join
from jobmarket.operators.joins import expand_matched
from jobmarket.operators.relational import sort_desc
from jobmarket.plans.layers import Layers


def _share(num, den):
    return F.when(den != 0, num.cast("double") / den)


def benefits_by_type(benefits: DataFrame) -> DataFrame:
    """How common each benefit is, and how often the board inferred it."""
    inferred = F.col("inferred")
    out = benefits.groupBy("benefit_type").agg(
        F.count(F.lit(1)).alias("benefit_rows"),
        F.countDistinct("job_id").alias("jobs"),
        F.count(F.when(inferred, 1)).alias("_yes"),
        F.count(inferred).alias("_known"),
    )
    return out.withColumn("inferred_share", _share(F.col("_yes"), F.col("_known"))).drop("_yes", "_known")


def benefit_coverage_by_company_size(fact_postings: DataFrame, benefits: DataFrame) -> DataFrame:
    """Share of distinct postings per size label that list at least one benefit."""
    jobs = fact_postings.where(F.col("job_id").isNotNull()).select("company_size_label", "job_id").distinct()
    listed = benefits.where(F.col("job_id").isNotNull()).select("job_id", F.lit(1).alias("_has")).distinct()
    joined = jobs.join(listed, "job_id", "left")
    out = joined.groupBy("company_size_label").agg(
        F.count(F.lit(1)).alias("jobs"), F.count("_has").alias("with_benefits")
    )
    return out.withColumn("share", _share(F.col("with_benefits"), F.col("jobs")))


def company_size_at_listing(postings: DataFrame, employee_counts: DataFrame, strict: bool = True) -> DataFrame:
    """Each posting with its employer's employee count as last recorded when it was first listed."""
    events = postings.select(
        "job_id", to_integer("company_name", strict).alias("company_id"), "original_listed_time"
    ).where(
        F.col("job_id").isNotNull() & F.col("company_id").isNotNull() & F.col("original_listed_time").isNotNull()
    ).distinct()
    snaps = employee_counts.select(
        to_integer("company_id", strict).alias("company_id"), "employee_count", "time_recorded"
    )
    joined = asof_join(
        events, snaps, key="company_id", event_time="original_listed_time", obs_time="time_recorded",
        obs_value="employee_count", event_id="job_id",
    )
    return joined.select(
        "job_id", "company_id", "original_listed_time",
        F.col("asof_value").alias("employee_count"), F.col("asof_time").alias("snapshot_time"),
    )


def _snapshots(employee_counts: DataFrame, strict: bool = True) -> DataFrame:
    return employee_counts.select(
        to_integer("company_id", strict).alias("company_id"), "employee_count", "follower_count", "time_recorded"
    ).where(F.col("company_id").isNotNull())


def company_growth(employee_counts: DataFrame, strict: bool = True) -> DataFrame:
    """Change in employees and followers between each company's first and last snapshot
    (snapshots without a time have no place in the sequence and are left out)."""
    s = _snapshots(employee_counts, strict).where(F.col("time_recorded").isNotNull())
    first_key = F.struct(
        F.col("time_recorded"), (-F.col("employee_count")).alias("e"), (-F.col("follower_count")).alias("f")
    )
    last_key = F.struct("time_recorded", "employee_count", "follower_count")
    snap = F.struct("time_recorded", "employee_count", "follower_count")
    agg = s.groupBy("company_id").agg(
        F.min_by(snap, first_key).alias("first"),
        F.max_by(snap, last_key).alias("last"),
        F.countDistinct("time_recorded").alias("_times"),
    ).where(F.col("_times") >= 2)
    ef, el = F.col("first.employee_count"), F.col("last.employee_count")
    return agg.select(
        "company_id",
        F.col("first.time_recorded").alias("first_time"),
        F.col("last.time_recorded").alias("last_time"),
        ef.alias("employees_first"),
        el.alias("employees_last"),
        F.col("first.follower_count").alias("followers_first"),
        F.col("last.follower_count").alias("followers_last"),
        F.when(ef != 0, el.cast("double") / ef - 1).alias("employee_growth"),
    )


def latest_snapshots(employee_counts: DataFrame, strict: bool = True) -> DataFrame:
    """Each company's latest snapshot (greatest time, then employees, then followers)
    and its number of snapshots."""
    s = _snapshots(employee_counts, strict)
    key = F.struct("time_recorded", "employee_count", "follower_count")
    agg = s.groupBy("company_id").agg(F.max(key).alias("_best"), F.count(F.lit(1)).alias("snapshots"))
    return agg.select(
        "company_id",
        F.col("_best.employee_count").alias("employee_count"),
        F.col("_best.follower_count").alias("follower_count"),
        F.col("_best.time_recorded").alias("time_recorded"),
        "snapshots",
    )


def speciality_counts(specialities: DataFrame) -> DataFrame:
    """Distinct companies per speciality after folding case, Unicode form and spacing."""
    rows = specialities.where(F.col("speciality").isNotNull())
    out = rows.groupBy(fold_text(F.col("speciality")).alias("speciality_key")).agg(
        F.countDistinct("company_id").alias("companies"), F.countDistinct("speciality").alias("spellings")
    )
    return sort_desc(out, "companies", ["speciality_key"])


def sector_salary(fact_postings: DataFrame, company_industries: DataFrame) -> DataFrame:
    """Mean yearly pay of postings per named industry of the employer.

    Pay is summed per company before pairing with the company's industries,
    so a dominant employer contributes one row to the join.
    """
    point = pay_point(F.col("med_salary"), F.col("min_salary"), F.col("max_salary"))
    paid = fact_postings.where(
        (F.col("pay_period") == "YEARLY") & point.isNotNull() & F.col("company_id").isNotNull()
    ).groupBy("company_id").agg(F.count(F.lit(1)).alias("n"), F.sum(point).alias("total"))
    pairs = expand_matched(paid, company_industries, "company_id", "industry")
    return pairs.groupBy("industry").agg(
        F.sum("n").cast("long").alias("postings"), (F.sum("total") / F.sum("n")).alias("mean_yearly_pay")
    )


COMPANY_COLUMNS = [
    "company_id", "company_name", "description", "company_size", "state", "country", "city", "zip_code",
    "address", "url",
]


def duplicate_companies(companies: DataFrame) -> DataFrame:
    """Company ids with several records, how many sizes they show, and whether records differ."""
    rows = companies.where(F.col("company_id").isNotNull())
    out = rows.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("company_size").alias("distinct_sizes"),
        F.countDistinct(F.struct(*COMPANY_COLUMNS)).alias("_versions"),
    ).where(F.col("copies") >= 2)
    return out.select("company_id", "copies", "distinct_sizes", (F.col("_versions") > 1).alias("conflicting"))


def unmatched_postings(postings: DataFrame, companies: DataFrame, strict: bool = True) -> DataFrame:
    """Company ids referenced by cleaned postings that have no company record."""
    refs = postings.groupBy(to_integer("company_name", strict).alias("company_id")).agg(
        F.count(F.lit(1)).alias("postings")
    )
    known = companies.where(F.col("company_id").isNotNull()).select("company_id").distinct()
    return refs.join(known, "company_id", "left_anti")


def approx_distinct_companies_by_sector(company_industries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct companies per industry with a HyperLogLog++ sketch per group.

    Sketches are merged map-side, so memory per industry is fixed however
    many companies it has.
    """
    rows = company_industries.where(F.col("industry").isNotNull() & F.col("company_id").isNotNull())
    return rows.groupBy("industry").agg(
        F.approx_count_distinct("company_id", rsd).cast("long").alias("companies_estimate")
    )


# Runnable jobs over a landing root.

def run_benefits_by_type(spark: SparkSession, root: str) -> DataFrame:
    return benefits_by_type(Layers(spark, root).silver("benefits"))


def run_benefit_coverage_by_company_size(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return benefit_coverage_by_company_size(layers.fact_job_postings, layers.silver("benefits"))


def run_company_size_at_listing(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return company_size_at_listing(layers.silver("job_postings"), layers.silver("employee_counts"))


def run_company_growth(spark: SparkSession, root: str) -> DataFrame:
    return company_growth(Layers(spark, root).silver("employee_counts"))


def run_speciality_counts(spark: SparkSession, root: str) -> DataFrame:
    return speciality_counts(Layers(spark, root).silver("company_specialities"))


def run_sector_salary(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return sector_salary(layers.fact_job_postings, layers.silver("company_industries"))


def run_duplicate_companies(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_companies(Layers(spark, root).silver("companies"))


def run_unmatched_postings(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return unmatched_postings(layers.silver("job_postings"), layers.silver("companies"))


def run_approx_distinct_companies_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_companies_by_sector(Layers(spark, root).silver("company_industries"))

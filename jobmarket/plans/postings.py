"""Analyses of cleaned postings: pay, work types, locations, time and text.

Most are single-pass aggregations over silver postings (Filter + Project +
partial HashAggregate), so they scale with the number of tasks and a
dominant group costs one partial row per task.  The per-industry rankings
use the salted two-round top-k, the hiring ranking joins per-company counts
(not postings) to companies, and robust pay iterates with per-title state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.functions.casts import to_double, to_integer
from jobmarket.functions.labels import company_size_label, default_if_null
from jobmarket.functions.pay import annual_pay, pay_point
from jobmarket.functions.text import fold_text, us_state, words
from jobmarket.operators.relational import sort_desc, top_k, top_k_per_group
from jobmarket.operators.trimming import sigma_trim
from jobmarket.plans.layers import Layers
from jobmarket.plans.silver import kept_postings


def _point() -> Column:
    return pay_point(F.col("med_salary"), F.col("min_salary"), F.col("max_salary"))


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den)


def annual_pay_rows(postings: DataFrame) -> DataFrame:
    """USD postings with a positive pay point and a known period, as (title_key, annual)."""
    rows = postings.where(F.col("currency") == "USD").select(
        "title", annual_pay(_point(), F.col("pay_period")).alias("annual")
    )
    return rows.where(F.col("annual").isNotNull()).select(fold_text(F.col("title")).alias("title_key"), "annual")


def annualized_salary_by_title(postings: DataFrame) -> DataFrame:
    """Yearly-equivalent USD pay per normalized title, so hourly and yearly offers compare."""
    return annual_pay_rows(postings).groupBy("title_key").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg("annual").alias("mean_annual"),
        F.min("annual").alias("min_annual"),
        F.max("annual").alias("max_annual"),
    )


def approx_median_pay_by_title(postings: DataFrame, min_postings: int = 20, accuracy: int = 10_000) -> DataFrame:
    """Approximate median yearly pay per normalized title with at least ``min_postings`` values.

    ``percentile_approx`` keeps a bounded quantile sketch per group and
    merges sketches map-side, so a title with millions of postings costs a
    fixed amount of memory; its answer is one of the group's own values with
    a rank error of at most postings / ``accuracy``.
    """
    agg = annual_pay_rows(postings).groupBy("title_key").agg(
        F.count(F.lit(1)).alias("postings"),
        F.percentile_approx("annual", 0.5, accuracy).alias("median_estimate"),
    )
    return agg.where(F.col("postings") >= min_postings)


def pay_by_state(postings: DataFrame) -> DataFrame:
    """Yearly-equivalent USD pay per US state code of the posting location."""
    rows = postings.where(F.col("currency") == "USD").select(
        us_state(F.col("location")).alias("state"), annual_pay(_point(), F.col("pay_period")).alias("annual")
    ).where(F.col("annual").isNotNull())
    out = rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg("annual").alias("mean_annual"),
        F.min("annual").alias("min_annual"),
        F.max("annual").alias("max_annual"),
    )
    return sort_desc(out, "postings", ["state"])


def robust_pay_by_title(postings: DataFrame, min_values: int = 5, k: float = 3.0) -> DataFrame:
    """Outlier-resistant mean yearly pay per normalized title by repeated three-sigma trimming."""
    return sigma_trim(annual_pay_rows(postings), "title_key", "annual", k=k, min_values=min_values)


def experience_level_summary(postings: DataFrame) -> DataFrame:
    """Postings, yearly-salaried postings and their mean yearly pay per experience level."""
    yearly = F.when((F.col("pay_period") == "YEARLY") & _point().isNotNull(), _point())
    out = postings.groupBy("formatted_experience_level").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(yearly).alias("yearly_salaried"),
        F.avg(yearly).alias("mean_yearly_pay"),
    )
    return sort_desc(out, "postings", ["formatted_experience_level"])


def pay_range_width_by_experience(postings: DataFrame, wide: float = 1.5) -> DataFrame:
    """How wide posted pay ranges are per experience level.

    Only postings giving both a minimum and a maximum count.  The width is
    max / min, which does not depend on the pay period, so hourly and yearly
    postings pool without conversion.  Per level: ranged postings, mean width,
    ranges at least ``wide`` times their minimum, and inverted ranges (max
    below min), which point at swapped fields in the source.
    """
    width = F.when(F.col("min_salary").isNotNull() & F.col("max_salary").isNotNull(),
                   _ratio(F.col("max_salary"), F.col("min_salary")))
    out = postings.groupBy("formatted_experience_level").agg(
        F.count(width).alias("ranged_postings"),
        F.avg(width).alias("mean_width"),
        F.count(F.when(width >= wide, 1)).alias("wide_ranges"),
        F.count(F.when(width < 1, 1)).alias("inverted_ranges"),
    )
    return sort_desc(out, "ranged_postings", ["formatted_experience_level"])


def remote_share_by_work_type(postings: DataFrame) -> DataFrame:
    """Postings per work type that allow remote work, do not, or do not say."""
    r = F.col("remote_allowed")
    out = postings.groupBy("formatted_work_type").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(F.when(r, 1)).alias("remote_yes"),
        F.count(F.when(~r, 1)).alias("remote_no"),
        F.count(F.when(r.isNull(), 1)).alias("remote_unknown"),
    )
    return out.withColumn("remote_share", _ratio(F.col("remote_yes"), F.col("postings")))


def postings_by_state(postings: DataFrame) -> DataFrame:
    """Postings per US state code taken from the end of the location text."""
    out = postings.groupBy(us_state(F.col("location")).alias("state")).agg(F.count(F.lit(1)).alias("postings"))
    return sort_desc(out, "postings", ["state"])


def monthly_postings_by_work_type(postings: DataFrame) -> DataFrame:
    """Postings per calendar month of first listing and work type (no time zone)."""
    month = F.trunc(F.to_date(F.col("original_listed_time")), "month").alias("month")
    return postings.groupBy(month, "formatted_work_type").agg(F.count(F.lit(1)).alias("postings"))


def engagement_by_work_type(postings: DataFrame) -> DataFrame:
    """Views, applications and apply rate per work type, sponsored and organic apart."""
    both = F.col("views").isNotNull() & F.col("applies").isNotNull()
    out = postings.groupBy("formatted_work_type", "sponsored").agg(
        F.count(F.lit(1)).alias("postings"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("total_views"),
        F.coalesce(F.sum("applies"), F.lit(0)).cast("long").alias("total_applies"),
        F.sum(F.when(both, F.col("applies"))).alias("_a"),
        F.sum(F.when(both, F.col("views"))).alias("_v"),
    )
    return out.withColumn("apply_rate", _ratio(F.col("_a"), F.col("_v"))).drop("_a", "_v")


def monthly_remote_share(postings: DataFrame) -> DataFrame:
    """Per calendar month of first listing: postings, those allowing remote work, and the share."""
    month = F.trunc(F.to_date(F.col("original_listed_time")), "month").alias("month")
    out = postings.groupBy(month).agg(
        F.count(F.lit(1)).alias("postings"), F.count(F.when(F.col("remote_allowed"), 1)).alias("remote_yes")
    )
    return out.withColumn("remote_share", _ratio(F.col("remote_yes"), F.col("postings")))


def normalized_title_counts(postings: DataFrame) -> DataFrame:
    """Postings per folded title and how many raw spellings merge into it."""
    return postings.groupBy(fold_text(F.col("title")).alias("title_key")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.countDistinct("title").alias("spellings"),
    )


def description_length_by_work_type(postings: DataFrame) -> DataFrame:
    """Description length (code points) per work type, and how many are missing."""
    n = F.length("description")
    return postings.groupBy("formatted_work_type").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(F.when(F.col("description").isNull(), 1)).alias("null_descriptions"),
        F.avg(n).alias("mean_chars"),
        F.max(n).cast("long").alias("max_chars"),
    )


def time_to_close_by_work_type(raw_postings: DataFrame, strict: bool = True) -> DataFrame:
    """Days between listing and closing of closed postings, per work type."""
    closed = kept_postings(raw_postings, strict).where(
        F.col("closed_time").isNotNull() & F.col("listed_time").isNotNull()
    )
    days = (to_double("closed_time", strict) - to_double("listed_time", strict)) / F.lit(86_400_000.0)
    return closed.groupBy("formatted_work_type").agg(
        F.count(F.lit(1)).alias("closed_postings"),
        F.avg(days).alias("mean_days_open"),
        F.max(days).alias("max_days_open"),
    )


def description_keyword_search(postings: DataFrame, term: str = "hybrid") -> DataFrame:
    """Postings whose description has ``term`` as a whole word, case-insensitively, with hit counts."""
    needle = term.lower()
    hits = F.size(F.filter(words(F.col("description")), lambda w: w == F.lit(needle))).cast("long")
    found = postings.where(F.col("description").isNotNull()).select("job_id", "title", hits.alias("hits"))
    return found.where(F.col("hits") > 0)


def top_hiring_companies(postings: DataFrame, companies: DataFrame, k: int = 20, strict: bool = True) -> DataFrame:
    """The k companies with the most cleaned postings, with their name and size label.

    Postings are counted per company id first; a repeated company record is
    folded into one row (smallest name, label of its largest size code), so
    each company is counted once.
    """
    counts = postings.groupBy(to_integer("company_name", strict).alias("company_id")).agg(
        F.count(F.lit(1)).alias("postings")
    )
    firms = companies.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.min("company_name").alias("_name"), F.max("company_size").alias("_size")
    )
    # Both sides are per-company aggregates; adaptive execution picks the join from their measured sizes.
    joined = counts.join(firms, "company_id")
    out = joined.select(
        "company_id",
        default_if_null(F.col("_name"), "Unknown").alias("company_name"),
        company_size_label(F.col("_size")).alias("company_size_label"),
        "postings",
    )
    return top_k(out, "postings", k, ["company_id"])


def top_titles_per_industry(fact_industries: DataFrame, k: int = 10) -> DataFrame:
    """Each industry's k most frequent job titles, ranked 1..k without gaps."""
    counted = fact_industries.where(F.col("job_title").isNotNull()).groupBy("industry_id", "job_title").agg(
        F.count(F.lit(1)).alias("nb_offres")
    )
    order = [F.col("nb_offres").desc(), F.col("job_title").asc_nulls_last()]
    ranked = top_k_per_group(counted, ["industry_id"], order, k, salt_col="job_title")
    return ranked.select("industry_id", "rank", "job_title", "nb_offres")


def top_salaries_per_industry(fact_industries: DataFrame, k: int = 10) -> DataFrame:
    """Each industry's k titles with the highest mean median salary."""
    means = fact_industries.where(F.col("med_salary").isNotNull()).groupBy("industry_id", "job_title").agg(
        F.avg("med_salary").alias("avg_salary"), F.count(F.lit(1)).alias("postings")
    )
    order = [F.col("avg_salary").desc(), F.col("job_title").asc_nulls_last()]
    ranked = top_k_per_group(means, ["industry_id"], order, k, salt_col="job_title")
    return ranked.select("industry_id", "rank", "job_title", "avg_salary", "postings")


def sample_postings_by_work_type(postings: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Stratified 1% sample: every row is kept independently with the same
    probability inside its work type, so each stratum is sampled at
    ``fraction`` without any shuffle or per-stratum count."""
    cols = [
        "job_id", "company_name", "title", "formatted_work_type", "min_salary", "med_salary", "max_salary",
        "pay_period", "original_listed_time",
    ]
    return postings.select(*cols).sample(withReplacement=False, fraction=fraction, seed=seed)


# Runnable jobs over a landing root.

def _silver(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).silver("job_postings")


def run_annualized_salary_by_title(spark: SparkSession, root: str) -> DataFrame:
    return annualized_salary_by_title(_silver(spark, root))


def run_approx_median_pay_by_title(spark: SparkSession, root: str) -> DataFrame:
    return approx_median_pay_by_title(_silver(spark, root))


def run_pay_by_state(spark: SparkSession, root: str) -> DataFrame:
    return pay_by_state(_silver(spark, root))


def run_robust_pay_by_title(spark: SparkSession, root: str) -> DataFrame:
    return robust_pay_by_title(_silver(spark, root))


def run_pay_range_width_by_experience(spark: SparkSession, root: str) -> DataFrame:
    return pay_range_width_by_experience(_silver(spark, root))


def run_experience_level_summary(spark: SparkSession, root: str) -> DataFrame:
    return experience_level_summary(_silver(spark, root))


def run_remote_share_by_work_type(spark: SparkSession, root: str) -> DataFrame:
    return remote_share_by_work_type(_silver(spark, root))


def run_postings_by_state(spark: SparkSession, root: str) -> DataFrame:
    return postings_by_state(_silver(spark, root))


def run_monthly_postings_by_work_type(spark: SparkSession, root: str) -> DataFrame:
    return monthly_postings_by_work_type(_silver(spark, root))


def run_engagement_by_work_type(spark: SparkSession, root: str) -> DataFrame:
    return engagement_by_work_type(_silver(spark, root))


def run_monthly_remote_share(spark: SparkSession, root: str) -> DataFrame:
    return monthly_remote_share(_silver(spark, root))


def run_normalized_title_counts(spark: SparkSession, root: str) -> DataFrame:
    return normalized_title_counts(_silver(spark, root))


def run_description_length_by_work_type(spark: SparkSession, root: str) -> DataFrame:
    return description_length_by_work_type(_silver(spark, root))


def run_time_to_close_by_work_type(spark: SparkSession, root: str) -> DataFrame:
    return time_to_close_by_work_type(Layers(spark, root).bronze("job_postings"))


def run_description_keyword_search(spark: SparkSession, root: str) -> DataFrame:
    return description_keyword_search(_silver(spark, root), "hybrid")


def run_top_hiring_companies(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return top_hiring_companies(layers.silver("job_postings"), layers.silver("companies"))


def run_top_titles_per_industry(spark: SparkSession, root: str) -> DataFrame:
    return top_titles_per_industry(Layers(spark, root).fact_job_industries)


def run_top_salaries_per_industry(spark: SparkSession, root: str) -> DataFrame:
    return top_salaries_per_industry(Layers(spark, root).fact_job_industries)


def run_sample_postings_by_work_type(spark: SparkSession, root: str) -> DataFrame:
    return sample_postings_by_work_type(_silver(spark, root))

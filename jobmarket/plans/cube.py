"""Posting counts and mean pay for every combination of four dimensions, subtotals included."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.functions.casts import to_integer
from jobmarket.functions.labels import company_size_label
from jobmarket.functions.pay import annual_pay, pay_point
from jobmarket.plans.layers import Layers
from jobmarket.plans.quality import latest_versions

OTHERS = ["company_size_label", "formatted_work_type", "formatted_experience_level"]


def usd_annual_pay() -> Column:
    """Yearly equivalent of a posting's pay in US dollars; NULL for other currencies or without usable pay."""
    point = pay_point(F.col("med_salary"), F.col("min_salary"), F.col("max_salary"))
    return F.when(F.col("currency") == "USD", annual_pay(point, F.col("pay_period")))


def posting_cube(current: DataFrame, companies: DataFrame, company_industries: DataFrame, strict: bool = True) -> DataFrame:
    """Postings and their mean yearly pay by every subset of industry, company size, work type and experience level.

    ``current`` has one row per posting.  A posting of an employer in two
    industries counts once in each, and once wherever industry is not asked
    for: it enters the cube once without an industry and once for each.
    ``grouped_by`` names the subset; dimensions outside it are NULL, and so is
    an unknown value within it.

    Postings are counted per employer first, so that a dominant employer is
    expanded by its industries as a few rows.
    """
    counted = current.groupBy(to_integer("company_name", strict).alias("company_id"), *OTHERS[1:]).agg(
        F.count(F.lit(1)).alias("n"), F.count(usd_annual_pay()).alias("paid"), F.sum(usd_annual_pay()).alias("pay"))
    firms = companies.where("company_id is not null").groupBy("company_id").agg(
        company_size_label(F.max("company_size")).alias("company_size_label"))
    sectors = company_industries.where("company_id is not null and industry is not null").groupBy("company_id").agg(
        F.collect_set("industry").alias("industries"))
    known = counted.join(firms, "company_id", "left").join(sectors, "company_id", "left")
    industries = F.coalesce("industries", F.array(F.lit(None).cast("string")))
    place = lambda asked, industry: F.struct(F.lit(asked).alias("by_industry"), industry.alias("industry"))
    places = F.concat(F.array(place(False, F.lit(None).cast("string"))), F.transform(industries, lambda i: place(True, i)))
    expanded = known.select("*", F.explode(places).alias("p")).select(*OTHERS, "n", "paid", "pay", "p.by_industry", "p.industry")
    always = ["by_industry", "industry"]
    subsets = [always + list(chosen) for size in range(len(OTHERS) + 1) for chosen in combinations(OTHERS, size)]
    names = [F.when(F.col("by_industry"), "industry"), *[F.when(F.grouping(c) == 0, c) for c in OTHERS]]
    cube = expanded.groupingSets(subsets, *always, *OTHERS).agg(
        F.concat_ws(",", *names).alias("grouped_by"), F.sum("n").alias("postings"), (F.sum("pay") / F.nullif(F.sum("paid"), F.lit(0))).alias("mean_annual_pay"))
    return cube.select("grouped_by", "industry", *OTHERS, "postings", "mean_annual_pay")


def run_posting_cube(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return posting_cube(latest_versions(layers.bronze("job_postings")), layers.silver("companies"), layers.silver("company_industries"))

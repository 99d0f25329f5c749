"""Yearly pay prediction with Spark ML.

Features: words of the title (hashed), experience level, state, work type
and the posting's skill codes (hashed); optionally the employer's size code
and industries (hashed).  A linear model on log pay captures the
multiplicative effects of role, seniority and experience.  Labelled
postings (yearly, USD, positive pay point) whose job id is divisible by 5
are held out; the rest train.  The pipeline runs as distributed Spark ML
stages; nothing is collected to the driver.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.functions.casts import to_integer
from jobmarket.functions.pay import pay_point
from jobmarket.functions.text import us_state, words
from jobmarket.plans.layers import Layers
from jobmarket.session import reliable_checkpoint

log = logging.getLogger(__name__)

CATEGORICAL = ["formatted_experience_level", "state", "formatted_work_type"]
EMPLOYER_CATEGORICAL = ["company_size"]


def employer_rows(companies: DataFrame, company_industries: DataFrame) -> DataFrame:
    """One row per employer id: its size code (the largest when the id repeats) and
    its sorted distinct industries.

    Both tables are stacked and grouped once, so the employer features cost a
    single shuffle; an employer's industry list is bounded by the industry
    vocabulary.
    """
    sizes = companies.where(F.col("company_id").isNotNull()).select(
        "company_id", F.col("company_size").cast("int").alias("company_size"), F.lit(None).cast("string").alias("industry")
    )
    industries = company_industries.where(F.col("company_id").isNotNull()).select(
        "company_id", F.lit(None).cast("int").alias("company_size"), "industry"
    )
    return sizes.unionByName(industries).groupBy("company_id").agg(
        F.max("company_size").alias("company_size"), F.array_sort(F.collect_set("industry")).alias("industries")
    )


def model_rows(postings: DataFrame, skills: DataFrame, strict: bool = True,
               employers: DataFrame | None = None) -> DataFrame:
    """Silver postings with model inputs, label (or NULL) and split.

    With ``employers`` (see ``employer_rows``) each posting also carries its
    employer's size code and industries, matched on the employer id that the
    posting's ``company_name`` holds as text; postings of unknown employers
    keep a '?' size and no industries.
    """
    point = pay_point(F.col("med_salary"), F.col("min_salary"), F.col("max_salary"))
    job_skills = skills.where(F.col("job_id").isNotNull() & F.col("skill_abr").isNotNull()).groupBy(
        to_integer("job_id", strict).alias("job_key")
    ).agg(F.array_sort(F.collect_set("skill_abr")).alias("skills"))
    rows = postings.where(F.col("job_id").isNotNull()).select(
        "job_id",
        "company_name",
        to_integer("job_id", strict).alias("job_key"),
        F.coalesce(words(F.col("title")), F.array().cast("array<string>")).alias("title_words"),
        F.coalesce(F.col("formatted_experience_level"), F.lit("?")).alias("formatted_experience_level"),
        F.coalesce(us_state(F.col("location")), F.lit("?")).alias("state"),
        F.coalesce(F.col("formatted_work_type"), F.lit("?")).alias("formatted_work_type"),
        F.when((F.col("pay_period") == "YEARLY") & (F.col("currency") == "USD") & (point > 0), point).alias("label"),
        (F.col("med_salary").isNotNull() | F.col("min_salary").isNotNull() | F.col("max_salary").isNotNull()).alias(
            "has_salary"
        ),
    )
    rows = rows.join(job_skills, "job_key", "left").withColumn(
        "skills", F.coalesce("skills", F.array().cast("array<string>"))
    )
    if employers is not None:
        keyed = rows.withColumn("_company", to_integer("company_name", strict))
        rows = keyed.join(employers, F.col("_company") == F.col("company_id"), "left").select(
            *rows.columns,
            F.coalesce(F.col("company_size").cast("string"), F.lit("?")).alias("company_size"),
            F.coalesce("industries", F.array().cast("array<string>")).alias("industries"),
        )
    return rows.withColumn("held_out", F.pmod(F.col("job_key"), F.lit(5)) == 0)


def pay_pipeline(with_employer: bool = False) -> Pipeline:
    categorical = CATEGORICAL + (EMPLOYER_CATEGORICAL if with_employer else [])
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical],
                            handleInvalid="keep")
    hashed = [
        HashingTF(inputCol="title_words", outputCol="title_tf", numFeatures=1 << 14, binary=True),
        HashingTF(inputCol="skills", outputCol="skill_tf", numFeatures=1 << 10, binary=True),
    ]
    if with_employer:
        hashed.append(HashingTF(inputCol="industries", outputCol="industry_tf", numFeatures=1 << 10, binary=True))
    assembler = VectorAssembler(inputCols=[h.getOutputCol() for h in hashed] + [f"{c}_oh" for c in categorical],
                                outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="log_label", predictionCol="log_pred",
                             regParam=0.02, elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[*indexers, encoder, *hashed, assembler, model])


def salary_predictions(postings: DataFrame, skills: DataFrame, strict: bool = True,
                       employers: DataFrame | None = None) -> DataFrame:
    """Held-out postings with actual and predicted yearly pay, and unpriced postings
    with a prediction.  One row per job id.  With ``employers`` the model also
    uses the employer's size and industries."""
    return predict_pay(reliable_checkpoint(model_rows(postings, skills, strict, employers)), employers is not None)


def predict_pay(rows: DataFrame, with_employer: bool = False) -> DataFrame:
    """``salary_predictions`` of stored ``model_rows``."""
    train = rows.where(F.col("label").isNotNull() & ~F.col("held_out")).withColumn("log_label", F.log("label"))
    fitted = pay_pipeline(with_employer=with_employer).fit(train)
    unpriced_jobs = rows.groupBy("job_id").agg(F.max(F.col("has_salary").cast("int")).alias("_any")).where(
        F.col("_any") == 0
    ).select("job_id")
    holdout_rows = rows.where(F.col("label").isNotNull() & F.col("held_out"))
    holdout = fitted.transform(holdout_rows).groupBy("job_id").agg(
        F.avg("label").alias("actual"), F.avg(F.exp("log_pred")).alias("predicted")
    ).select("job_id", F.lit("holdout").alias("split"), "actual", "predicted")
    unpriced_rows = rows.join(unpriced_jobs, "job_id")
    unpriced = fitted.transform(unpriced_rows).groupBy("job_id").agg(F.avg(F.exp("log_pred")).alias("predicted"))
    unpriced = unpriced.select("job_id", F.lit("unpriced").alias("split"), F.lit(None).cast("double").alias("actual"),
                               "predicted")
    return holdout.unionByName(unpriced)


def holdout_report(rows: DataFrame, predictions: DataFrame) -> DataFrame:
    """Holdout error of ``predictions`` against always predicting the median training label of ``rows``:
    median relative error of each, and the row counts."""
    train = rows.where(F.col("label").isNotNull() & ~F.col("held_out"))
    median_label, train_rows = train.agg(F.percentile_approx("label", 0.5, 10_000), F.count(F.lit(1))).first()
    off = lambda guess: F.percentile_approx(F.abs(guess - F.col("actual")) / F.col("actual"), 0.5, 10_000)
    return predictions.where(F.col("split") == "holdout").agg(
        F.count(F.lit(1)).alias("holdout_jobs"),
        off(F.col("predicted")).alias("model_median_relative_error"),
        off(F.lit(median_label).cast("double")).alias("baseline_median_relative_error"),
    ).withColumn("train_rows", F.lit(train_rows))


def salary_model_report(postings: DataFrame, skills: DataFrame, strict: bool = True) -> DataFrame:
    """``holdout_report`` of the pay model."""
    rows = reliable_checkpoint(model_rows(postings, skills, strict))
    return holdout_report(rows, predict_pay(rows))


def _holdout_error(predictions: DataFrame) -> DataFrame:
    held = predictions.where(F.col("split") == "holdout")
    return held.agg(
        F.count(F.lit(1)).alias("holdout_jobs"),
        F.percentile_approx(F.abs(F.col("predicted") - F.col("actual")) / F.col("actual"), 0.5, 10_000).alias(
            "model_median_relative_error"
        ),
    )


def salary_prediction_features(postings: DataFrame, skills: DataFrame, companies: DataFrame,
                               company_industries: DataFrame, strict: bool = True) -> DataFrame:
    """How much the employer's size and industries add to the pay model.

    The same model is fitted twice on the same training postings, once on the
    posting's own features and once with the employer features added, and
    both are scored on the same held-out postings.  One row per feature set:
    'posting' or 'posting_and_employer', with the holdout size and the median
    relative error.
    """
    employers = employer_rows(companies, company_industries)
    parts = [
        _holdout_error(salary_predictions(postings, skills, strict)).select(
            F.lit("posting").alias("feature_set"), "*"
        ),
        _holdout_error(salary_predictions(postings, skills, strict, employers)).select(
            F.lit("posting_and_employer").alias("feature_set"), "*"
        ),
    ]
    return parts[0].unionByName(parts[1])


def run_salary_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the pay model; its holdout error and that of the median baseline go to the log."""
    layers = Layers(spark, root)
    rows = reliable_checkpoint(model_rows(layers.silver("job_postings"), layers.silver("job_skills")))
    predictions = reliable_checkpoint(predict_pay(rows))
    log.info("pay model: %s", holdout_report(rows, predictions).first().asDict())
    return predictions


def run_salary_model_report(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return salary_model_report(layers.silver("job_postings"), layers.silver("job_skills"))


def run_salary_prediction_features(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return salary_prediction_features(
        layers.silver("job_postings"), layers.silver("job_skills"), layers.silver("companies"),
        layers.silver("company_industries"),
    )

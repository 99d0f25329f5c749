"""Text jobs over posting titles and descriptions: near-duplicates, title
families and skill suggestions."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.functions.casts import to_integer
from jobmarket.functions.text import fold_text, words
from jobmarket.operators.minhash import near_duplicate_pairs
from jobmarket.plans.layers import Layers
from jobmarket.session import reliable_checkpoint


def near_duplicate_descriptions(postings: DataFrame, threshold: float = 0.8, strict: bool = True) -> DataFrame:
    """Pairs of different postings whose descriptions have word-3-gram Jaccard >= threshold."""
    docs = postings.where(F.col("job_id").isNotNull()).select(
        to_integer("job_id", strict).alias("job_id"), "description"
    )
    return near_duplicate_pairs(docs, "job_id", "description", threshold=threshold, min_words=10)


# Words that mark seniority, grade or contract terms rather than the role itself.
TITLE_MODIFIERS = [
    "senior", "sr", "junior", "jr", "lead", "principal", "staff", "associate", "head", "chief",
    "entry", "level", "mid", "experienced", "trainee", "intern", "apprentice",
    "i", "ii", "iii", "iv", "v", "remote", "hybrid", "part", "time", "full", "temporary", "contract",
    "per", "diem", "prn", "night", "shift", "weekends", "weekend", "days",
]


# Words that name no role by themselves.
FUNCTION_WORDS = ["of", "and", "for", "the", "to", "in", "at", "with", "a", "an", "&"]


def title_family(title_key) -> F.Column:
    """Role family of a folded title: the text before the first ' - ', ',' or '/' and outside brackets, with
    seniority, grade and contract words removed.  A title of nothing else ('chief of staff') keeps them."""
    open_text = F.trim(F.regexp_replace(title_key, r"\([^)]*\)|\[[^\]]*\]", " "))
    head = F.regexp_replace(open_text, r"(?<=[\p{L}\p{N}])\s*(?: - |[(,/|]).*$", "")
    tokens = F.filter(F.split(F.regexp_replace(head, r"[^\p{L}\p{N}&+# ]", " "), " +"), lambda w: w != "")
    core = F.filter(tokens, lambda w: ~w.isin(TITLE_MODIFIERS))
    named = F.exists(core, lambda w: ~w.isin(FUNCTION_WORDS))
    return F.when(named, F.regexp_replace(F.array_join(core, " "), f"^(?:(?:{'|'.join(FUNCTION_WORDS)}) )+", "")).when(F.size(tokens) > 0, F.array_join(tokens, " ")).otherwise(title_key)


def title_clusters(postings: DataFrame) -> DataFrame:
    """Each normalized title with its role family, and the family's size.

    Titles are folded (case, Unicode form, spacing), then mapped to a family
    by stripping qualifiers and seniority words, so 'Senior Registered Nurse
    - Weekends' and 'registered nurse' share the family 'registered nurse'.
    """
    titles = postings.groupBy(fold_text(F.col("title")).alias("title_key")).agg(F.count(F.lit(1)).alias("postings"))
    fam = titles.withColumn("family", title_family(F.col("title_key")))
    sizes = fam.groupBy("family").agg(
        F.count(F.lit(1)).alias("family_titles"), F.sum("postings").cast("long").alias("family_postings")
    )
    return fam.join(sizes, "family").select("title_key", "family", "postings", "family_titles", "family_postings")


def title_family_pay(postings: DataFrame) -> DataFrame:
    """Yearly-equivalent USD pay per role family, so seniority spellings of one role pool together."""
    from jobmarket.plans.postings import annual_pay_rows

    rows = annual_pay_rows(postings).withColumn("family", title_family(F.col("title_key")))
    return rows.groupBy("family").agg(
        F.count(F.lit(1)).alias("postings"),
        F.countDistinct("title_key").alias("titles"),
        F.avg("annual").alias("mean_annual"),
        F.percentile_approx("annual", 0.5, 10_000).alias("median_annual"),
    )


def _word_features(postings: DataFrame, strict: bool) -> DataFrame:
    """``job_key, features`` per posting: its title words, and how often each description word occurs as a
    share of the whole, all hashed."""
    texts = postings.where(F.col("job_id").isNotNull()).select(
        to_integer("job_id", strict).alias("job_key"),
        F.coalesce(words(F.col("title")), F.array().cast("array<string>")).alias("title_words"),
        F.coalesce(words(F.col("description")), F.array().cast("array<string>")).alias("text_words"),
    )
    stages = [
        HashingTF(inputCol="title_words", outputCol="title_tf", numFeatures=1 << 14, binary=True),
        HashingTF(inputCol="text_words", outputCol="text_counts", numFeatures=1 << 14),
        Normalizer(inputCol="text_counts", outputCol="text_tf"),
        VectorAssembler(inputCols=["title_tf", "text_tf"], outputCol="features"),
    ]
    for stage in stages:
        texts = stage.transform(texts)
    return texts.select("job_key", "features")


def skill_tagging(postings: DataFrame, skills: DataFrame, k: int = 3, strict: bool = True) -> DataFrame:
    """Suggest up to ``k`` skill codes per cleaned posting from its title and description.

    A multinomial logistic regression learns from the postings that list
    skills, one training row per listed skill, which codes go with which
    words.  No word is left out: words are hashed into a fixed number of
    features.  ``score`` is the probability of the code; only codes that the
    words make likelier than they are among all training rows are suggested.
    ``already_listed`` tells whether the posting lists the code.  If postings
    repeat a job id, one of them decides.  With fewer than two codes to tell
    apart nothing is suggested.
    """
    jobs = reliable_checkpoint(_word_features(postings, strict))
    listed = skills.where(F.col("job_id").isNotNull() & F.col("skill_abr").isNotNull()).select(
        to_integer("job_id", strict).alias("job_key"), "skill_abr"
    ).distinct()
    train = reliable_checkpoint(jobs.join(listed, "job_key"))
    # One row per skill code.
    shares = {r["skill_abr"]: r["count"] for r in train.groupBy("skill_abr").count().collect()}
    if len(shares) < 2:
        return jobs.sparkSession.createDataFrame(
            [], "job_id long, skill_abr string, score double, rank int, already_listed boolean")
    codes, total = sorted(shares), sum(shares.values())
    numbered = train.withColumn("label", (F.array_position(F.lit(codes), F.col("skill_abr")) - 1).cast("double"))
    # Unscaled features keep rare words from outweighing the others.
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=30, standardization=False).fit(numbered)
    chances = model.transform(jobs).select("job_key", vector_to_array("probability").alias("p"))
    chances = chances.groupBy("job_key").agg(F.max("p").alias("p"))
    usual = F.lit([shares[c] / total for c in codes])
    scored = F.transform("p", lambda p, i: F.when(p > F.get(usual, i), F.struct((-p).alias("minus"), F.get(F.lit(codes), i).alias("code"))))
    best = F.slice(F.sort_array(F.array_compact(scored)), 1, k)
    own = listed.groupBy("job_key").agg(F.collect_set("skill_abr").alias("own"))
    ranked = chances.select("job_key", best.alias("best")).join(own, "job_key", "left").select(
        "job_key", "own", F.posexplode("best").alias("at", "b"))
    return ranked.select(
        F.col("job_key").alias("job_id"), F.col("b.code").alias("skill_abr"), (-F.col("b.minus")).alias("score"),
        (F.col("at") + 1).alias("rank"), F.coalesce(F.array_contains("own", F.col("b.code")), F.lit(False)).alias("already_listed"),
    )


def skill_tagging_quality(postings: DataFrame, skills: DataFrame, k: int = 3, holdout_mod: int = 5,
                          strict: bool = True) -> DataFrame:
    """Held-out precision of ``skill_tagging``.

    Postings whose job id is divisible by ``holdout_mod`` are held out: their
    listed skills are hidden while the model learns from the other postings, and their suggestions are then checked against the skills
    they list.  One row: held-out postings (those listing a skill), how many
    got a suggestion, the share of top suggestions that are listed (among
    postings with a suggestion, and among all held-out postings), the share of
    all ``k`` suggestions that are listed, and for comparison the share of
    held-out postings listing the most common training code.
    """
    listed = skills.where(F.col("job_id").isNotNull() & F.col("skill_abr").isNotNull()).select(
        to_integer("job_id", strict).alias("job_id"), "skill_abr"
    ).distinct()
    held = F.pmod(F.col("job_id"), F.lit(holdout_mod)) == 0
    train = listed.where(~held)
    truth = listed.where(held)
    tags = skill_tagging(postings, train, k=k, strict=strict)
    common = train.groupBy("skill_abr").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n"), F.asc("skill_abr")
    ).first()
    common_code = common["skill_abr"] if common else None
    # truth holds distinct (job, code) rows, so counting the common code's rows counts jobs.
    held_jobs, common_hits = truth.agg(
        F.countDistinct("job_id"), F.count(F.when(F.col("skill_abr") == F.lit(common_code), 1))
    ).first()
    suggested = tags.join(truth.select("job_id").distinct(), "job_id")
    hits = suggested.join(truth.withColumn("hit", F.lit(1)), ["job_id", "skill_abr"], "left").withColumn(
        "hit", F.coalesce("hit", F.lit(0))
    )
    top_hit = F.when(F.col("rank") == 1, F.col("hit"))
    return hits.agg(
        F.countDistinct("job_id").alias("jobs_with_suggestion"),
        F.avg(top_hit).alias("top1_precision"),
        (F.coalesce(F.sum(top_hit), F.lit(0)) / F.lit(float(max(held_jobs, 1)))).alias("top1_hit_share"),
        F.avg("hit").alias("topk_precision"),
    ).select(
        F.lit(held_jobs).cast("long").alias("held_out_jobs"),
        "jobs_with_suggestion", "top1_precision", "top1_hit_share", "topk_precision",
        F.lit(common_code).cast("string").alias("baseline_code"),
        F.lit(common_hits / max(held_jobs, 1)).alias("baseline_precision"),
    )


# Runnable jobs over a landing root.

def run_near_duplicate_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicate_descriptions(Layers(spark, root).silver("job_postings"))


def run_title_clusters(spark: SparkSession, root: str) -> DataFrame:
    return title_clusters(Layers(spark, root).silver("job_postings"))


def run_title_family_pay(spark: SparkSession, root: str) -> DataFrame:
    return title_family_pay(Layers(spark, root).silver("job_postings"))


def run_skill_tagging(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return skill_tagging(layers.silver("job_postings"), layers.silver("job_skills"))


def run_skill_tagging_quality(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return skill_tagging_quality(layers.silver("job_postings"), layers.silver("job_skills"))

"""Quality rules: plain limits, then robust outlier detection.

Each text is described by a few counts.  Texts that are too short or repeat
themselves fail outright.  For the others, every language and source gets a
minimum-covariance-determinant estimate: the centre and spread of the most
tightly packed share of its documents, which junk cannot pull towards itself.
A document too far from the centre, by Mahalanobis distance, is rejected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.words import SPACE_CHARS, word_list
from jobmarket.session import reliable_checkpoint

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
GROUP = ["lang", "source"]


def _letters_only(text: Column, unwanted: str) -> Column:
    return F.length(F.translate(text, unwanted, ""))


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the COUNTS of ``text`` added; all are 0 for a null text.

    ``word_chars``: characters in words.  ``n_dup_lines``: lines with a word
    that equal an earlier line.  ``n_repeat_words``: words inside a run of
    three words that occurs again in the same text.
    """
    kept = [c for c in docs.columns if c not in COUNTS]
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACE_CHARS)) != "")
    split = docs.select(*kept, word_list("text").alias("_words"), lines.alias("_lines"))
    # Each word run as (hash, position): sorted, equal runs are neighbours.
    w = F.col("_words")
    run = lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("h"), i.alias("i"))
    runs = F.when(F.size(w) >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), run)))
    sorted_runs = split.withColumn("_runs", runs)
    r = F.col("_runs")
    again = F.filter(r, lambda x, k: (x["h"] == F.get(r, k - 1)["h"]) | (x["h"] == F.get(r, k + 1)["h"]))
    places = sorted_runs.withColumn("_places", F.sort_array(F.transform(again, lambda x: x["i"])))
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    covered = F.aggregate("_places", start, lambda a, p: F.struct(
        (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")), lambda a: a["n"])
    return places.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        _letters_only(text, SPACE_CHARS).cast("long").alias("word_chars"),
        (F.length(text) - _letters_only(text, SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def fails_limits(least_words: int = 50, most_repeated_percent: int = 50) -> Column:
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))


def statistics() -> list[Column]:
    """The counts as nearly symmetric numbers on one scale: about 0.1 is a difference one can see."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [
        F.log(words) / 4,
        F.log(chars / words),
        F.sqrt(F.col("n_symbols") / chars),
        F.sqrt(F.col("n_dup_lines") / words),
        F.sqrt(F.col("n_repeat_words") / words),
    ]


D = 5
X = [f"x{i}" for i in range(D)]
# Median of a chi-square variable with D degrees of freedom.
CHI2_MEDIAN = 4.351
# Variance added to every statistic, so that one that never varies in a group has a finite scale.
FLOOR = 0.05**2


def _spread(rows: DataFrame) -> DataFrame:
    """Per group: mean m_i and lower triangle l_ij of the covariance's Cholesky root."""
    moments = [F.avg(x).alias(f"m{i}") for i, x in enumerate(X)]
    moments += [F.covar_pop(X[i], X[j]).alias(f"c{i}{j}") for i in range(D) for j in range(i + 1)]
    out = rows.groupBy(*GROUP).agg(*moments)
    for i in range(D):
        for j in range(i + 1):
            done = sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            rest = F.col(f"c{i}{j}") - done
            out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + FLOOR) if i == j else rest / F.col(f"l{j}{j}"))
    return out.select(*GROUP, *[f"m{i}" for i in range(D)], *[f"l{i}{j}" for i in range(D) for j in range(i + 1)])


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows beside their group's estimates; a null language or source is a value like any other."""
    named = groups.select(*[F.col(g).alias(f"_{g}") for g in GROUP], *[c for c in groups.columns if c not in GROUP])
    same = rows["lang"].eqNullSafe(named["_lang"]) & rows["source"].eqNullSafe(named["_source"])
    return rows.join(named, same).drop(*[f"_{g}" for g in GROUP])


def _distance(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with ``d2``, the squared Mahalanobis distance from their group's centre."""
    out = _with_group(rows, groups)
    for i in range(D):
        done = sum((F.col(f"l{i}{j}") * F.col(f"z{j}") for j in range(i)), F.lit(0.0))
        out = out.withColumn(f"z{i}", (F.col(f"x{i}") - F.col(f"m{i}") - done) / F.col(f"l{i}{i}"))
    return out.select(*rows.columns, sum((F.col(f"z{i}") ** 2 for i in range(D)), F.lit(0.0)).alias("d2"))


def robust_estimates(rows: DataFrame, share: float = 0.75, least_gain: float = 1e-3) -> DataFrame:
    """Minimum-covariance-determinant estimate of every group of ``rows(lang, source, x0, ...)``.

    Starts from the documents nearest to the group's medians.  Each step keeps
    the ``share`` of documents nearest to the last centre and estimates anew,
    as long as that lowers the logarithm of some group's determinant by
    ``least_gain``.  ``scale`` makes the median distance what it is for normal data.
    """
    medians = rows.groupBy(*GROUP).agg(*[F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(X)])
    near = _with_group(rows, medians)
    near = near.select(*rows.columns, sum((F.abs(F.col(f"x{i}") - F.col(f"m{i}")) for i in range(D)), F.lit(0.0)).alias("d2"))
    groups, gain = None, math.inf
    while gain >= least_gain:
        cut = near.groupBy(*GROUP).agg(F.percentile_approx("d2", share, 1000).alias("cut"))
        found = _spread(_with_group(near, cut).where("d2 <= cut"))
        found = found.select(*GROUP, F.struct(*[c for c in found.columns if c not in GROUP]).alias("at"),
                             sum((2 * F.log(f"l{i}{i}") for i in range(D)), F.lit(0.0)).alias("determinant"))
        # Of each group's estimates the one with the lowest determinant stays.
        found = found.withColumn("before", F.lit(math.inf if groups is None else None).cast("double"))
        tried = found if groups is None else groups.withColumn("before", F.col("determinant")).select(*found.columns).unionByName(found)
        groups = reliable_checkpoint(tried.groupBy(*GROUP).agg(
            F.min_by("at", "determinant").alias("at"), F.min("determinant").alias("determinant"),
            (F.max("before") - F.min("determinant")).alias("gain")))
        gain = groups.agg(F.max("gain")).first()[0] or 0.0
        near = _distance(rows, groups.select(*GROUP, "at.*"))
    middle = near.groupBy(*GROUP).agg((F.percentile_approx("d2", 0.5, 1000) / CHI2_MEDIAN).alias("scale"))
    return _with_group(groups.select(*GROUP, "at.*"), middle)


def judge_quality(docs: DataFrame, cutoff: float = 60.0) -> DataFrame:
    """``docs(text, lang, source, ...)`` with COUNTS, ``base_failed``, ``distance`` and ``kept`` added.

    ``kept`` is false for a document that fails the limits or whose squared
    Mahalanobis distance exceeds ``cutoff``; one exactly there is kept.  The
    estimates use the documents that pass the limits, repeated rows each time.
    The result is read from a checkpoint, so texts are counted once, and has
    no ``text``.  Columns named like the added ones are replaced.
    """
    added = [*COUNTS, "base_failed", "distance", "kept"]
    # Other columns travel in one, so that their names never meet those used here.
    others = F.struct(*[c for c in docs.columns if c not in ("text", *added)]).alias("row")
    counted = text_counts(docs.select("text", *GROUP, others)).withColumn("base_failed", fails_limits())
    judged = judge_counts(reliable_checkpoint(counted.drop("text")), cutoff)
    return judged.select("row.*", *added)


def judge_counts(counted: DataFrame, cutoff: float = 60.0) -> DataFrame:
    """The verdicts of ``judge_quality`` for documents that already carry their counts."""
    placed = counted.select("*", *[x.alias(name) for x, name in zip(statistics(), X)])
    sound = placed.where("not base_failed").select(*GROUP, *X)
    groups = robust_estimates(sound)
    measured = placed.where("not base_failed")
    scaled = _with_group(_distance(measured, groups), groups.select(*GROUP, "scale"))
    passed = scaled.withColumn("distance", F.col("d2") / F.greatest("scale", F.lit(1.0))).drop("d2", "scale", *X)
    failed = placed.where("base_failed").drop(*X).withColumn("distance", F.lit(None).cast("double"))
    return passed.unionByName(failed).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= cutoff))

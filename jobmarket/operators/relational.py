"""Projections, filters, counts, distinct values, sorts and top-k.

Ordering convention: ties are broken by the group keys ascending with NULLs
last, so every ordered or limited result is deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.functions.casts import is_non_negative, is_positive_or_null
from jobmarket.functions.text import is_blank


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick, order and rename columns: ``{new_name: old_name}``."""
    return df.select(*[F.col(old).alias(new) for new, old in mapping.items()])


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows where every listed column is present (NaN is a value, not missing)."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def require_non_blank(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose text is empty after trimming spaces; the text stays untrimmed."""
    return df.where(~is_blank(F.col(col)))


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def sort_desc(df: DataFrame, measure: str, ties: Iterable[str] = ()) -> DataFrame:
    """Whole result ordered by ``measure`` descending, ties by ``ties`` ascending, NULLs last."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[_asc(t) for t in ties])


def top_k(df: DataFrame, measure: str, k: int, ties: Iterable[str] = ()) -> DataFrame:
    """The ``k`` largest rows; ``orderBy`` + ``limit`` plan as a per-partition
    top-k (TakeOrderedAndProject), never a full sort."""
    return sort_desc(df, measure, ties).limit(k)


def count_rows(df: DataFrame, name: str = "total") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def count_nulls(df: DataFrame, col: str, name: str = "null_count") -> DataFrame:
    return df.agg(F.count(F.when(F.col(col).isNull(), 1)).alias(name))


def count_by(df: DataFrame, keys: list[str], name: str = "nb_offres") -> DataFrame:
    """Rows per key combination; NULL is a group of its own.  Partial counts
    are combined map-side, so a hot key costs one row per task in the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def avg_by(df: DataFrame, keys: list[str], measure: str, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.avg(measure).alias(name))


def distinct_values(df: DataFrame, col: str, n: int) -> DataFrame:
    """Up to ``n`` distinct values of a column, NULL included, smallest first
    (code-point order for text), NULL last."""
    return df.select(col).distinct().orderBy(_asc(col)).limit(n)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, unchanged, for inspection."""
    return df.limit(n)


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    salt_col: str | None = None,
    salt_buckets: int = 32,
) -> DataFrame:
    """Rows ranked 1..k (``row_number``, no gaps) within each group.

    A window over one huge group would sort it in a single task, so when a
    ``salt_col`` is given the ranking runs in two rounds: first within
    (group, hash(salt_col) % buckets), keeping k rows per bucket, then within
    the group over at most k * buckets survivors.  The result is exact,
    because a row in the group's top k is in its bucket's top k.
    """
    if salt_col is not None:
        bucket = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
        pre = df.withColumn("_bucket", bucket)
        w1 = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
        df = pre.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_bucket")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long")).where(F.col(rank_col) <= k)


def positive_or_null(df: DataFrame, cols: Iterable[str], strict: bool = True) -> DataFrame:
    """Rows where each listed text column is missing or, read as a number, above zero."""
    for c in cols:
        df = df.where(is_positive_or_null(c, strict))
    return df


def non_negative(df: DataFrame, cols: Iterable[str], strict: bool = True) -> DataFrame:
    """Rows where each listed text column, read as a number, is at least zero (NULL is dropped)."""
    for c in cols:
        df = df.where(is_non_negative(c, strict))
    return df

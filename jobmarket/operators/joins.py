"""Join helpers.

Dimensions grow with the data, so none is broadcast by a hint.  Adaptive
execution measures each side's shuffle output, broadcasts it when it is small
and else splits skewed partitions, such as a single employer that owns a
large share of all postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_left(fact: DataFrame, dim: DataFrame, text_key: str, id_key: str, strict: bool = True) -> DataFrame:
    """Facts whose key is numeric text, with the columns of the matching dimension rows.

    The text key is read as an integer (e.g. '1215629.0' matches 1215629);
    unmatched facts stay with NULL dimension columns, and a key matching two
    dimension rows gives two rows.
    """
    from jobmarket.functions.casts import to_integer

    if id_key in fact.columns:
        raise ValueError(f"fact already has a column {id_key!r}")
    keyed = fact.withColumn("_fk", to_integer(text_key, strict))
    return keyed.join(dim, F.col("_fk") == F.col(id_key), "left").drop("_fk")


def bridge_left(links: DataFrame, fact: DataFrame, id_key: str, text_key: str, strict: bool = True) -> DataFrame:
    """Every link row with the columns of the facts whose text key, read as an integer,
    equals the link's integer key; orphan links stay with NULL fact columns."""
    from jobmarket.functions.casts import to_integer

    keyed = fact.withColumn("_fk", to_integer(text_key, strict)).drop(text_key)
    return links.join(keyed, F.col(id_key) == F.col("_fk"), "left").drop("_fk")


def expand_matched(fact: DataFrame, attrs: DataFrame, key: str, attr: str) -> DataFrame:
    """One row per fact and matching attribute row whose ``attr`` is present;
    facts without such a row drop out."""
    present = attrs.where(F.col(attr).isNotNull() & F.col(key).isNotNull())
    return fact.join(present, key, "inner")

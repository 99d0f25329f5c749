"""Landing data kept as Parquet tables (one per source).

The four CSV sources are stored as all-text columns in file order; the four
JSON sources keep each array element as JSON text in ``data``.  Reading them
gives exactly the bronze relations that loading the original files gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.schemas import CSV_COLUMNS, JSON_TABLES, text_schema


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored source; its declared schema is given so no file footer is read to plan."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    if name in CSV_COLUMNS:
        return spark.read.schema(text_schema(CSV_COLUMNS[name])).parquet(path)
    if name in JSON_TABLES:
        return spark.read.schema(text_schema(["data"])).parquet(path)
    return spark.read.parquet(path)


def bronze_from_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The bronze relation of a source: text columns, or one variant ``data``."""
    df = read_table(spark, root, name)
    if name in CSV_COLUMNS:
        return df.select(*CSV_COLUMNS[name])
    if name in JSON_TABLES:
        return df.select(F.parse_json("data").alias("data"))
    raise ValueError(f"unknown source {name!r}")

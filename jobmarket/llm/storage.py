"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from jobmarket.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as compressed Parquet and read back: later steps read only the columns
    they need, and a lost executor loses none of it."""
    path = f"{checkpoint_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

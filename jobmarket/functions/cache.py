"""Reuse of column expressions within one Spark context.

Building a Column costs a few round trips to the JVM per function call, and
the cleaning rules are large expressions used by many jobs.  Unresolved
Column expressions can be shared by any number of DataFrames, so builders
decorated here are evaluated once per (Spark context, arguments).
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def per_context(fn):
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        sc = SparkContext._active_spark_context
        key = (id(sc), id(getattr(sc, "_jsc", None)), args)
        if key not in cache:
            cache[key] = fn(*args)
        return cache[key]

    return wrapper

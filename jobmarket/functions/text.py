"""Text folding, word splitting and location parsing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form.  Spark has no built-in for it, so this is the one
    Arrow-batched Python step; everything around it stays in the JVM."""
    return s.str.normalize("NFC")


def fold_text(c: Column) -> Column:
    """Key for comparing free text: NFC, lower case, every white-space run
    (space, tab, newline, no-break space, ...) made one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(nfc(c)), r"(?U)\s+", " "))


def words(c: Column) -> Column:
    """Array of lower-cased words: maximal runs of Unicode letters and digits."""
    parts = F.split(c, r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.lower(w))


def us_state(location: Column) -> Column:
    """Two-letter state code at the end of 'City, ST', or a bare 'ST'; else NULL."""
    code = F.regexp_extract(location, r"(?s)^(?:.*, )?([A-Z]{2})\z", 1)
    return F.when(code != "", code)


def is_blank(c: Column) -> Column:
    """True when the text is empty after trimming spaces (U+0020 only)."""
    return F.trim(c) == ""

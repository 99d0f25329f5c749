"""Words of a text as the corpus operators count them: runs of anything but ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def word_list(text: Column | str) -> Column:
    """Array of the text's words, in order; empty for a null text."""
    parts = F.split(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")), SPACE)
    return F.filter(parts, lambda w: w != "")


def word_count(text: Column | str) -> Column:
    return F.size(word_list(text)).cast("long")

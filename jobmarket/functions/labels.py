"""Code-to-label mappings used by the dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Company size code -> French size label, exactly as published (NFC text).
COMPANY_SIZE_LABELS = {
    0: "Très petite (< 10)",
    1: "Petite (10-50)",
    2: "Petite-Moyenne (50-200)",
    3: "Moyenne (200-500)",
    4: "Grande (500-1000)",
    5: "Très grande (1000-5000)",
    6: "Énorme (5000-10000)",
    7: "Géant (> 10000)",
}
# Label for a missing or unknown size code.
SIZE_UNKNOWN = "Non renseigné"


def label_codes(c: Column, mapping: dict, fallback: str) -> Column:
    """Map codes to labels; NULL and any code not in ``mapping`` give ``fallback``."""
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == code, F.lit(label)) if expr is None else expr.when(c == code, F.lit(label))
    return expr.otherwise(F.lit(fallback))


def company_size_label(c: Column) -> Column:
    return label_codes(c, COMPANY_SIZE_LABELS, SIZE_UNKNOWN)


def default_if_null(c: Column, default) -> Column:
    return F.coalesce(c, F.lit(default))

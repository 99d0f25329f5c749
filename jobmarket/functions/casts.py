"""Casting raw text to typed values.

Every cast is a JVM expression.  By default an unreadable value fails the job
with a clear message, whatever the session's ANSI setting; ``strict=False``
turns it into NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_TEXT = "1970-01-01 00:00:00"
# Last millisecond of the year 9999.
LAST_EPOCH_MS = 253_402_300_799_999

# Text accepted as a boolean, after trimming and lower-casing.
TRUE_TEXT = ["1", "true", "t", "yes", "y"]
FALSE_TEXT = ["0", "false", "f", "no", "n"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _checked(raw: Column, value: Column, what: str, strict: bool) -> Column:
    """``value``, failing the job when ``raw`` is present but ``value`` is not."""
    if not strict:
        return value
    message = F.concat(F.lit(f"cannot read as {what}: '"), raw, F.lit("'"))
    return F.when(raw.isNull(), F.lit(None)).otherwise(F.coalesce(value, F.raise_error(message)))


def to_double(c: Column | str, strict: bool = True) -> Column:
    """Decimal text to a double (e.g. '12.5', '-1.0', '1e3')."""
    raw = _col(c)
    return _checked(raw, raw.try_cast("double"), "a number", strict)


def to_integer(c: Column | str, strict: bool = True) -> Column:
    """Numeric text to a 64-bit integer, rounding halves away from zero.

    Goes through ``decimal(38,0)`` so that '1215629.0', ' 7 ' and '1.69E+12'
    are read; a direct cast to bigint rejects decimal text.
    """
    raw = _col(c)
    return _checked(raw, raw.try_cast("decimal(38,0)").try_cast("long"), "an integer", strict)


def to_boolean(c: Column | str, strict: bool = True) -> Column:
    """Flag text to a boolean, case-insensitive, ignoring surrounding white space.

    '1', 'true', 't', 'yes', 'y' are true; '0', 'false', 'f', 'no', 'n' false.
    """
    raw = _col(c)
    norm = F.lower(F.regexp_replace(raw, r"(?U)^\s+|\s+$", ""))
    value = F.when(norm.isin(TRUE_TEXT), F.lit(True)).when(norm.isin(FALSE_TEXT), F.lit(False))
    return _checked(raw, value, "a boolean", strict)


def decode_flag(c: Column | str) -> Column:
    """Exactly '1' is true, exactly '0' is false, anything else is NULL."""
    raw = _col(c)
    return F.when(raw == "1", F.lit(True)).when(raw == "0", F.lit(False))


def epoch_ms_to_timestamp(c: Column | str, strict: bool = True) -> Column:
    """Epoch milliseconds as text to a zone-free timestamp.

    1970-01-01 00:00:00 plus the integer value in milliseconds; values that
    were written in seconds therefore land in January 1970, on purpose.  A
    value beyond the year 9999 fails the job, or gives NULL when not strict.
    """
    whole = to_integer(c, strict)
    in_range = F.when(F.abs(whole.cast("decimal(20,0)")) <= LAST_EPOCH_MS, whole)
    millis = _checked(_col(c), in_range, "a time", strict)
    return F.timestamp_add("MILLISECOND", millis, F.lit(EPOCH_TEXT).cast("timestamp_ntz"))


def is_positive_or_null(c: Column | str, strict: bool = True) -> Column:
    """Keep-predicate: the text is missing or, read as a number, above zero.  When not strict, unreadable
    text counts as missing, as silver turns it into NULL."""
    value = to_double(c, strict)
    return value.isNull() | (value > 0)


def is_non_negative(c: Column | str, strict: bool = True) -> Column:
    """Keep-predicate: the text, read as a number, is at least zero (NULL fails)."""
    return to_double(c, strict) >= 0


def json_field(data: Column | str, key: str, kind: str = "string", strict: bool = True) -> Column:
    """A top-level key of a semi-structured value; absent keys and JSON null give NULL.

    ``kind`` is 'string' (text unchanged, numbers as their decimal text) or
    'integer' (a JSON number or numeric string, rounded half away from zero).
    Keys are case-sensitive.
    """
    text = F.variant_get(_col(data), f"$.{key}", "string")
    if kind == "string":
        return text
    if kind == "integer":
        return to_integer(text, strict)
    raise ValueError(f"unknown kind {kind!r}")

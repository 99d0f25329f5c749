"""Document fingerprints by context-triggered piecewise hashing.

A hash rolls over every seven bytes of a text.  Where it is low, a chunk ends,
so an edit moves only the ends near it and all other chunks stay the same.
Each chunk gives two characters of a signature.  The limit below which the
hash ends a chunk is a power of two, the greatest that leaves fewer than 64
ends, so chunks grow with the text and the signature stays short.

A fingerprint is ``block:signature:coarser``: the mean chunk size and the
signatures at this block size and at its double.  Two fingerprints compare
where they share a block size, by the edit distance of the signatures there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 7
MOST_ENDS = 63
# Chunks are at least this many bytes long on average (as a power of two), or single letters would match by chance.
LEAST_LEVEL = 3
PART = 1 << 20
DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
CODES = [a + b for a in DIGITS for b in DIGITS]


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of every seven successive bytes."""
    values = data.astype(np.uint32) + np.uint32(1)
    hashes = np.zeros(max(0, len(data) - WINDOW + 1), np.uint32)
    for i in range(WINDOW):
        hashes = hashes * np.uint32(0x01000193) + values[i : i + len(hashes)]
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x2C1B3C6D)
    return hashes ^ (hashes >> np.uint32(13))


def lowest_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The 64 lowest rolling hashes, fewer in a short text, and where their windows end."""
    whole = np.frombuffer(data, np.uint8)
    low, ends = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for at in range(0, len(whole), PART):
        found = rolling_hashes(whole[at : at + PART + WINDOW - 1])
        if len(found) > MOST_ENDS + 1:
            best = np.argpartition(found, MOST_ENDS)[: MOST_ENDS + 1]
        else:
            best = np.arange(len(found))
        low, ends = np.append(low, found[best]), np.append(ends, best + at + WINDOW)
        if len(low) > MOST_ENDS + 1:
            best = np.argpartition(low, MOST_ENDS)[: MOST_ENDS + 1]
            low, ends = low[best], ends[best]
    return low, ends


def signature(data: bytes, ends: np.ndarray) -> str:
    """Two characters for every chunk of ``data`` that one of the ``ends`` closes, and for what follows the last."""
    cuts = [0, *sorted(ends.tolist()), len(data)]
    return "".join(CODES[crc32(data[a:b]) & 4095] for a, b in pairwise(cuts) if a < b)


def fingerprint(text: str | None) -> str:
    """``block:signature:coarser`` of a text; a null text is empty and has no chunks."""
    data = (text or "").encode("utf-8", "replace")
    low, ends = lowest_hashes(data)
    level = LEAST_LEVEL
    if len(low) > MOST_ENDS:
        # Fewer than 64 hashes lie below the greatest power of two up to the 64th.
        level = max(level, 33 - int(low.max()).bit_length())
    finer, coarser = (signature(data, ends[low < (1 << 32 >> at)]) for at in (level, level + 1))
    return f"{1 << level}:{finer}:{coarser}"


def edits(a: list[str], b: list[str]) -> int:
    """Edit distance of two lists, a column of the table at a time, held in the bits of two numbers."""
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = full, 0, len(a)
    for y in b:
        same = places.get(y, 0)
        level = (((same & up) + up) ^ up) | same | down
        rises, falls = down | ~(level | up) & full, up & level
        distance += bool(rises & last) - bool(falls & last)
        rises, falls = rises << 1 | 1, falls << 1
        up, down = (falls | ~(level | rises)) & full, rises & level & full
    return distance


def signature_likeness(a: str, b: str) -> float:
    if a == b:
        return 1.0
    x, y = ([s[i : i + 2] for i in range(0, len(s), 2)] for s in (a, b))
    return 1 - edits(x, y) / max(len(x), len(y))


def likeness(a: str | None, b: str | None) -> float:
    """How much of two fingerprints' texts is alike, from 0 to 1; 0 if either is null or their block sizes
    are further apart than double."""
    if a is None or b is None:
        return 0.0
    (size_a, *signs_a), (size_b, *signs_b) = a.split(":"), b.split(":")
    sizes_a, sizes_b = ((int(size), 2 * int(size)) for size in (size_a, size_b))
    return max((signature_likeness(x, y) for m, x in zip(sizes_a, signs_a) for n, y in zip(sizes_b, signs_b) if m == n), default=0.0)


def fingerprint_of(text: Column | str) -> Column:
    """``fingerprint`` as a column."""

    @F.pandas_udf("string")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(fingerprint)

    return prints(text)


def likeness_of(a: Column | str, b: Column | str) -> Column:
    """``likeness`` as a column."""

    @F.pandas_udf("double")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(left, right)], dtype=float)

    return alike(a, b)

"""Packing documents into token sequences by cutting-stock column generation.

A document longer than a sequence first fills whole sequences; what is left of
every document is a piece to be packed.  The pieces' lengths form a histogram
of fixed size, whatever the corpus.  A pattern says how many pieces of each
length share a sequence.  A linear program finds how often to use which
pattern; new patterns are priced by a knapsack dynamic program until none
improves it.  Its solution is rounded down, the few pieces left over are
packed first-fit, and pieces take their places by their rank within a length.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.llm.storage import stored
from jobmarket.llm.tokens import encoder

# Lengths are rounded up to a multiple of this share of a sequence.
CLASSES = 128
# The linear program stops when it is this close to the fewest sequences possible.
TOLERANCE = 0.001
END_ID = 0
PIECE_SCHEMA = """doc_id long, start long, length long, doc_tokens long, ids binary, ids_crc32 long,
                  part int, size int, nth long"""


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """Unbounded knapsack: how many pieces of each size fill ``room`` with the highest value."""
    worth, took = np.zeros(room + 1), np.full(room + 1, -1)
    fits = np.searchsorted(sizes, np.arange(room + 1), "right")
    for space in range(1, room + 1):
        worth[space] = worth[space - 1]
        if fits[space]:
            gain = worth[space - sizes[: fits[space]]] + values[: fits[space]]
            k = int(gain.argmax())
            if gain[k] > worth[space] + 1e-12:
                worth[space], took[space] = gain[k], k
    pattern, space = np.zeros(len(sizes)), room
    while space > 0:
        if took[space] < 0:
            space -= 1
        else:
            pattern[took[space]] += 1
            space -= sizes[took[space]]
    return pattern


def cutting_stock(sizes: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often each is used, for the fewest sequences; fractions allowed.

    The simplex method over columns that are only made when they improve the
    solution.  It starts from sequences that hold a single size.  If the best
    new pattern is worth p sequences, p times fewer are a lower bound.
    """
    basis = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    used = inverse @ demand
    while True:
        prices = inverse.sum(0)
        column = best_pattern(prices, sizes, room)
        if prices @ column <= 1 + TOLERANCE:
            return basis, used
        change = inverse @ column
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        basis[:, out] = column
        used = np.maximum(used - ratios[out] * change, 0)
        used[out] = ratios[out]
        inverse[out] /= change[out]
        others = np.arange(len(sizes)) != out
        inverse[others] -= np.outer(change[others], inverse[out])


def plan_sequences(histogram: dict[int, int], room: int = CLASSES) -> list[tuple[dict[int, int], int]]:
    """(pieces of each size, number of sequences): together they hold exactly the histogram's pieces."""
    if not histogram:
        return []
    sizes = np.array(sorted(histogram))
    left = np.array([histogram[s] for s in sizes])
    plan = []
    patterns, used = cutting_stock(sizes, left.astype(float), room)
    for column, times in zip(patterns.T.round().astype(int), np.floor(used + 1e-6).astype(int)):
        # Rounding never takes more pieces than there are.
        held = column > 0
        times = min(int(times), int((left[held] // column[held]).min()))
        if times > 0:
            left = left - times * column
            plan.append(({int(s): int(n) for s, n in zip(sizes, column) if n}, times))
    spaces: list[int] = []
    contents: list[Counter] = []
    for size, count in zip(sizes[::-1].tolist(), left[::-1].tolist()):
        for _ in range(count):
            at = next((i for i, space in enumerate(spaces) if space >= size), len(spaces))
            if at == len(spaces):
                spaces.append(room)
                contents.append(Counter())
            spaces[at] -= size
            contents[at][size] += 1
    return plan + [(dict(c), 1) for c in contents]


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """Pieces of every document of ``docs(doc_id, text)``, by PIECE_SCHEMA.

    A document's tokens end with END_ID.  ``size`` is the piece's length in
    steps of ``capacity / CLASSES``, rounded up; ``nth`` numbers the pieces of
    one size within the task ``part`` that cut them.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, seen = encoder(vocabulary), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "")
                ids.append(END_ID)
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    size = -(-len(piece) * CLASSES // capacity)
                    data = _little_endian(piece)
                    rows.append((doc_id, start, len(piece), len(ids), data, zlib.crc32(data), part, size, seen[size]))
                    seen[size] += 1
                if len(rows) >= 4096:
                    yield _frame(rows)
                    rows = []
            yield _frame(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECE_SCHEMA)


def _little_endian(ids: array) -> bytes:
    return np.frombuffer(ids, np.uint32).astype("<u4", copy=False).tobytes()


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids", "ids_crc32", "part", "size", "nth"])
    return frame.astype({"doc_id": "Int64"})


def place_pieces(pieces: DataFrame, plan: list[tuple[dict[int, int], int]]) -> DataFrame:
    """``pieces(size, rank, ...)`` with ``sequence_id`` and ``slot``.

    Sequences are numbered through the plan.  Those of one pattern take the
    next pieces of each size, a few each, so a piece's rank tells its place.
    """
    steps: dict[int, list[tuple[int, int, int, int]]] = {}
    taken, sequence = Counter(), 0
    for held, times in plan:
        slot = 0
        for size, each in sorted(held.items(), reverse=True):
            steps.setdefault(size, []).append((taken[size], each, sequence, slot))
            taken[size] += each * times
            slot += each
        sequence += times
    tables = {size: np.array(rows).T for size, rows in steps.items()}

    @F.pandas_udf("sequence_id long, slot long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(size)), np.int64)
        for s in size.unique():
            own = (size == s).to_numpy()
            first, each, start, slot = tables[s]
            at = np.searchsorted(first, rank[own], "right") - 1
            beyond = rank[own].to_numpy() - first[at]
            out[:, own] = start[at] + beyond // each[at], slot[at] + beyond % each[at]
        return pd.DataFrame({"sequence_id": out[0], "slot": out[1]})

    return pieces.withColumn("_place", place("size", "rank")).select("*", "_place.*").drop("_place")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id, start, length, doc_tokens, sequence_id,
    offset, ids, ids_crc32``; ``start`` counts the document's tokens before the
    piece, ``offset`` the sequence's.  Every token is in exactly one piece.
    ``ids`` holds little-endian unsigned 32-bit ids.  A null or empty text is
    just END_ID; rows that repeat an id are packed like any others.
    ``vocabulary`` is a path that every executor can open.
    """
    pieces = stored(cut_documents(docs, vocabulary, capacity), "pieces")
    counts = pieces.groupBy("part", "size").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("part", "size", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    # At most CLASSES rows reach the driver.
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    ranked = pieces.join(firsts, ["part", "size"]).withColumn("rank", F.col("first") + F.col("nth"))
    placed = place_pieces(ranked, plan_sequences(histogram))
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids", "ids_crc32")

"""Near-duplicate documents by SimHash, found with pivot distance tables.

A document's fingerprint has 64 bits, each the majority vote of that bit over
the hashes of its word shingles.  Documents whose fingerprints differ in few
bits are linked, and linked documents form a group.

Work is done on distinct fingerprints, so exact copies cost nothing.  The 64
bits are cut into blocks; when at most d bits differ, all but d blocks agree,
so comparing only fingerprints that agree on some choice of blocks misses no
link.  Within such a bucket every fingerprint has a row in a table of its
distances to fixed pivots.  By the triangle inequality, two fingerprints
whose rows differ by more than d in any column cannot be linked; the others
are compared bit by bit.  A bucket returns the links of a spanning forest,
never all pairs, so thousands of near copies give thousands of links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.operators.graph import component_links
from jobmarket.session import reliable_checkpoint

HASH_SEED = 42
# Reference fingerprints of the distance tables: fixed and evenly spread over the bits.
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, np.uint64)
# Runs of up to this many fingerprints are compared side by side, longer ones one by one.
SHORT_RUN = 24


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority bits over the XXH64 hashes of the text's word shingles, repeats counted.

    Letters A-Z are lowered and words are separated by ASCII white space.  A
    text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    size = min(shingle, len(words))
    starts = [0, *ends[: len(words) - size]]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, ends[size - 1 :])]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = np.array(hashes[at : at + (1 << 16)], "<u8")
        votes += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_of(text: Column | str, shingle: int) -> Column:
    """``fingerprint`` as a column, its 64 bits held in a signed long."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in batch], np.uint64).view(np.int64))

    return prints(text)


def pivot_table(prints: np.ndarray) -> np.ndarray:
    """Hamming distance of every fingerprint to every pivot."""
    return np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)


def _near(prints: np.ndarray, table: np.ndarray, a: np.ndarray | int, b: np.ndarray, most: int) -> np.ndarray:
    """Which of the pairs (a, b) differ in at most ``most`` bits."""
    possible = np.flatnonzero(np.abs(table[a] - table[b]).max(1) <= most)
    left = prints[a] if np.ndim(a) == 0 else prints[a[possible]]
    return possible[np.bitwise_count(left ^ prints[b[possible]]) <= most]


def bucket_links(keys: np.ndarray, prints: np.ndarray, most: int) -> np.ndarray:
    """(n, 2) links between fingerprints that share a key; ``keys`` are sorted."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    alone = np.repeat(sizes == 1, sizes)
    if alone.any():
        return bucket_links(keys[~alone], prints[~alone], most) if not alone.all() else np.zeros((0, 2), np.uint64)
    table, found = pivot_table(prints), []
    ends = np.repeat(starts + sizes, sizes)
    short = np.repeat(sizes <= SHORT_RUN, sizes)
    for step in range(1, SHORT_RUN):
        a = np.flatnonzero(short & (np.arange(len(keys)) + step < ends))
        if not len(a):
            break
        hit = a[_near(prints, table, a, a + step, most)]
        found.append(np.stack([prints[hit], prints[hit + step]], 1))
    for start, size in zip(starts, sizes):
        if size > SHORT_RUN:
            found.append(forest(prints[start : start + size], table[start : start + size], most))
    return np.concatenate(found) if found else np.zeros((0, 2), np.uint64)


def forest(prints: np.ndarray, table: np.ndarray, most: int) -> np.ndarray:
    """Links of a spanning forest: what a fingerprint reaches is never compared again by others."""
    left, links = np.arange(len(prints)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            hit = _near(prints, table, x, left, most)
            reached = left[hit]
            links.append(np.stack([np.full(len(reached), prints[x]), prints[reached]], 1))
            queue += reached.tolist()
            left = np.delete(left, hit)
    return np.concatenate(links) if links else np.zeros((0, 2), np.uint64)


def near_fingerprints(prints: DataFrame, most: int, blocks: int = 0) -> DataFrame:
    """``prints(fingerprint)``, distinct -> links ``src, dst`` that connect all fingerprints which
    differ in at most ``most`` bits.  More ``blocks`` make smaller buckets, but more of them."""
    blocks = blocks or most + 3
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen) for chosen in combinations(range(blocks), blocks - most)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    buckets = F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)]))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch["bucket"].to_numpy()])
            values = np.concatenate([values, batch["fingerprint"].to_numpy().view(np.uint64)])
            # The last bucket may go on in the next batch.
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            found = bucket_links(keys[:whole], values[:whole], most) if whole else np.zeros((0, 2), np.uint64)
            keys, values = keys[whole:], values[whole:]
            yield pd.DataFrame(found.view(np.int64), columns=["src", "dst"])
        if len(keys):
            yield pd.DataFrame(bucket_links(keys, values, most).view(np.int64), columns=["src", "dst"])

    dealt = prints.select(buckets.alias("bucket"), "fingerprint").repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInPandas(links, "src long, dst long")


def group_near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """``docs(doc_id, text)`` -> ``doc_id, fingerprint, component_id``, one row per document.

    Documents whose fingerprints differ in at most ``most_bits`` bits are
    linked; ``component_id`` is the smallest id a document reaches.  Null and
    empty texts share the fingerprint 0.  A null id belongs to its group but
    never names it; a group without any id has a null name.
    """
    prints = reliable_checkpoint(docs.select("doc_id", fingerprint_of("text", shingle).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = component_links(near_fingerprints(distinct.select("fingerprint"), most_bits))
    # Alone, a fingerprint is its own group; linked ones take the first id of the whole group.
    groups = distinct.join(linked.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    names = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.select("fingerprint", "component").join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """The document of each near-duplicate group that names it, with all columns of ``docs``.

    Rows that repeat both id and text are one document, and one of them stays.
    """
    groups = group_near_duplicates(docs, shingle, most_bits)
    named = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy(F.col("doc_id").alias("_name")).agg(
        F.count(F.lit(1)).alias("_rows"))
    named = reliable_checkpoint(named)
    same = docs["doc_id"].eqNullSafe(F.col("_name"))
    # Only documents whose id repeats are compared with each other.
    repeated = docs.join(named.where("_rows > 1"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(named.where("_rows = 1"), same, "left_semi").unionByName(repeated)

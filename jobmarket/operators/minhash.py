"""Near-duplicate text pairs by MinHash locality-sensitive hashing.

1. Identical texts are collapsed first (grouped by a SHA-256 digest), so a
   text copied many times is processed once; pairs of its copies have
   similarity 1.
2. Each distinct text becomes its set of word 3-gram shingles (JVM
   expressions), hashed with xxhash64; a vectorized step computes the MinHash
   signature of ``bands * rows`` values and folds it into one key per band.
3. Texts whose signatures agree on all rows of some band are candidates;
   with 20 bands of 5 rows a pair of similarity 0.8 is found with
   probability 1 - (1 - 0.8^5)^20 > 0.999.
4. Every candidate is verified with its Jaccard index on the sets of 64-bit
   shingle hashes, so no pair below the threshold is returned.  Distinct
   shingles of two texts collide in 64 bits with negligible probability
   (about n^2 / 2^64 for n shingles), and hashed sets are several times
   smaller to store and compare than the shingle text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.functions.text import words
from jobmarket.session import reliable_checkpoint


def shingles(word_array: Column, n: int = 3) -> Column:
    """Distinct runs of ``n`` consecutive words of an array column (pass a column,
    not an expression, so the words are computed once per text)."""
    w = word_array
    grams = F.transform(
        F.sequence(F.lit(0), F.size(w) - n), lambda i: F.concat_ws(" ", *[w[i + j] for j in range(n)])
    )
    return F.when(F.size(w) >= n, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


# Odd multipliers and offsets of the universal hash family used for MinHash,
# fixed so signatures are reproducible across runs.
_RNG = np.random.default_rng(20240101)
_MAX_HASHES = 512
_A = (_RNG.integers(1, 2**61 - 1, size=_MAX_HASHES, dtype=np.uint64) | np.uint64(1))
_B = _RNG.integers(0, 2**61 - 1, size=_MAX_HASHES, dtype=np.uint64)


def _band_keys_udf(bands: int, rows: int):
    """Arrow-batched step: MinHash signature of each shingle-hash array, folded into
    one key per band.  Numpy does the (shingles x hashes) min in one vectorized call."""
    k = bands * rows
    a, b = _A[:k], _B[:k]

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def band_keys(hashes: pd.Series) -> pd.Series:
        out = []
        for h in hashes:
            if h is None or len(h) == 0:
                out.append([])
                continue
            x = np.asarray(h, dtype=np.int64).view(np.uint64)
            with np.errstate(over="ignore"):
                sig = (x[:, None] * a[None, :] + b[None, :]).min(axis=0)
                folded = sig.reshape(bands, rows)
                key = np.zeros(bands, dtype=np.uint64)
                for r in range(rows):
                    key = key * np.uint64(0x9E3779B97F4A7C15) + folded[:, r]
            out.append(key.view(np.int64).tolist())
        return pd.Series(out)

    return band_keys


def near_duplicate_pairs(
    docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.8, min_words: int = 10,
    bands: int = 20, rows: int = 5,
) -> DataFrame:
    """Pairs (id_a < id_b) of different ids whose texts have shingle Jaccard >= threshold,
    with the highest similarity over their texts."""
    base = docs.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).alias("_t"), F.unhex(F.sha2(text_col, 256)).alias("_h"))
    hashes = F.array_distinct(F.transform(shingles(F.col("_w")), lambda x: F.xxhash64(x)))
    # Texts and shingles stay where they are read; only digests and band keys are stored and dealt out.
    split = base.select(id_col, "_h", words(F.col("_t")).alias("_w")).where(F.size("_w") >= min_words)
    docs_keys = reliable_checkpoint(split.select(id_col, "_h", _band_keys_udf(bands, rows)(hashes).alias("_keys")))
    texts = docs_keys.groupBy("_h").agg(F.first("_keys").alias("_keys"))
    texts = reliable_checkpoint(texts.select("_h", "_keys", F.monotonically_increasing_id().alias("_n")))
    keyed = texts.select("_n", F.posexplode("_keys").alias("band", "bucket"))
    a = keyed.select(F.col("_n").alias("ha"), "band", "bucket")
    b = keyed.select(F.col("_n").alias("hb"), "band", "bucket")
    cands = a.hint("merge").join(b, ["band", "bucket"]).where(F.col("ha") < F.col("hb")).select("ha", "hb").distinct()
    cands = reliable_checkpoint(cands)
    # Only the candidates' texts are read again, for their shingles.
    needed = cands.select(F.col("ha").alias("_n")).union(cands.select("hb")).distinct().join(texts.select("_n", "_h"), "_n")
    again = base.select("_h", "_t").join(needed, "_h").groupBy("_n").agg(F.first("_t").alias("_t"))
    sets = reliable_checkpoint(again.select("_n", words(F.col("_t")).alias("_w")).select("_n", hashes.alias("_sh")))
    sa = sets.select(F.col("_n").alias("ha"), F.col("_sh").alias("sa"))
    sb = sets.select(F.col("_n").alias("hb"), F.col("_sh").alias("sb"))
    scored = cands.join(sa, "ha").join(sb, "hb").select(
        "ha", "hb",
        (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("similarity"),
    ).where(F.col("similarity") >= threshold)
    ids = docs_keys.select(id_col, "_h").distinct().join(texts.select("_h", "_n"), "_h")
    ia = ids.select(F.col(id_col).alias("ia"), F.col("_n").alias("ha"))
    ib = ids.select(F.col(id_col).alias("ib"), F.col("_n").alias("hb"))
    across = scored.join(ia, "ha").join(ib, "hb").select("ia", "ib", "similarity")
    same = ia.join(ib, F.col("ha") == F.col("hb")).where(F.col("ia") != F.col("ib")).select(
        "ia", "ib", F.lit(1.0).alias("similarity")
    )
    pairs = across.unionByName(same).where(F.col("ia") != F.col("ib")).select(
        F.least("ia", "ib").alias(f"{id_col}_a"), F.greatest("ia", "ib").alias(f"{id_col}_b"), "similarity"
    )
    return pairs.groupBy(f"{id_col}_a", f"{id_col}_b").agg(F.max("similarity").alias("similarity"))

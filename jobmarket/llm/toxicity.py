"""Toxicity scores from subword-bag embeddings.

Every character 3- to 5-gram of a word (word edges count as a character) owns
a learned vector.  A passage of a few words is the average of its n-gram
vectors, and a linear softmax over that average says how toxic it is; vectors
and softmax are trained together.  A misspelt or inflected insult that was
never labelled still shares most n-grams with the ones that were.

Labels are given per document, while a long document may be toxic in a single
sentence.  So a document scores as its most toxic passage, and training
alternates between picking that passage and fitting the model to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)
BUCKETS = 1 << 16
PASSAGE_WORDS = 8
# Texts are scanned together up to this many characters, longer ones in pieces that end between words.
PIECE = 1 << 17
# The n-grams of so many passages are weighed at a time.
BLOCK = 1 << 13

_LOWER: list[np.ndarray] = []


def _lower_table() -> np.ndarray:
    """Code point -> code point of its lower-case letter or digit, 0 for anything else."""
    if not _LOWER:
        table = np.zeros(1 << 16, np.uint32)
        for code in range(1 << 16):
            if chr(code).isalnum():
                table[code] = ord(chr(code).lower()[0])
        _LOWER.append(table)
    return _LOWER[0]


@dataclass
class Passages:
    """N-gram buckets of consecutive passages; ``starts`` and ``texts`` have one entry per passage."""

    buckets: np.ndarray
    starts: np.ndarray
    texts: np.ndarray

    def means(self, weights: np.ndarray) -> np.ndarray:
        """Mean weight of each passage's n-grams, for one weight per bucket.  Taken in blocks: the weights of
        all n-grams at once need several times the memory of the n-grams."""
        sums = [np.add.reduceat(weights[ids], starts) for _, ids, starts in self.blocks()]
        return np.concatenate(sums) / self.sizes() if sums else np.zeros(0, np.float32)

    def sizes(self) -> np.ndarray:
        return np.diff(np.append(self.starts, len(self.buckets)))

    def blocks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Which passages, their n-grams, and where each passage starts among these."""
        for i in range(0, len(self.starts), BLOCK):
            starts = self.starts[i : i + BLOCK + 1]
            end = starts[-1] if len(starts) > BLOCK else len(self.buckets)
            yield slice(i, i + BLOCK), self.buckets[starts[0] : end], starts[:BLOCK] - starts[0]

    def take(self, chosen: np.ndarray) -> Passages:
        """Only the ``chosen`` passages, in that order."""
        sizes = self.sizes()[chosen]
        buckets = np.empty(sizes.sum(), self.buckets.dtype)
        starts = np.cumsum(sizes) - sizes
        for to, at, size in zip(starts, self.starts[chosen], sizes):
            buckets[to : to + size] = self.buckets[at : at + size]
        return Passages(buckets, starts, self.texts[chosen])


def split_passages(texts: list[str]) -> Passages:
    """The passages of many texts at once; a text without a letter or digit has none."""
    joined = "\0" + "\0".join(texts) + "\0" * max(GRAMS)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = _lower_table()[np.where(codes < (1 << 16), codes, 0)]
    edge = chars == 0
    word_starts = np.flatnonzero(edge[:-1] & ~edge[1:])
    if not len(word_starts):
        return Passages(np.zeros(0, np.uint16), np.zeros(0, np.int64), np.zeros(0, np.int64))
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    text_of_word = np.searchsorted(text_starts, word_starts, "right") - 1
    first_word = np.searchsorted(text_of_word, text_of_word, "left")
    opens = (np.arange(len(word_starts)) - first_word) % PASSAGE_WORDS == 0
    n = len(chars) - max(GRAMS) + 1
    hashed, inner, grams, valid = chars[:n].copy(), np.zeros(n, bool), [], []
    for size in range(2, max(GRAMS) + 1):
        hashed = hashed * np.uint32(0x01000193) + chars[size - 1 : n + size - 1]
        if size > 2:
            inner |= edge[size - 2 : n + size - 2]
        if size in GRAMS:
            mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x9E3779B1)
            grams.append((mixed >> np.uint32(16)).astype(np.uint16))
            valid.append(~inner)
    keep = np.stack(valid, 1)
    per_char = np.concatenate([[0], np.cumsum(keep.sum(1))])
    return Passages(np.stack(grams, 1)[keep], per_char[word_starts[opens]], text_of_word[opens])


def split_many(texts: list[str]) -> Passages:
    """``split_passages`` in pieces, so that its working memory does not grow with the texts."""
    # One growing buffer: joining many arrays would hold all n-grams twice.
    buckets, starts, owners, waiting, first = bytearray(), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0, 0
    for i, text in enumerate(texts):
        waiting += len(text)
        if waiting >= PIECE or i == len(texts) - 1:
            part = split_passages(texts[first : i + 1])
            starts.append(part.starts + len(buckets) // part.buckets.itemsize)
            owners.append(part.texts + first)
            buckets += part.buckets.tobytes()
            waiting, first = 0, i + 1
    return Passages(np.frombuffer(buckets, np.uint16), np.concatenate(starts), np.concatenate(owners))


def pieces_of(text: str) -> Iterator[str]:
    """The text in pieces of at most PIECE characters.  Only a word longer than that is cut itself."""
    at = 0
    while len(text) - at > PIECE:
        end = at + PIECE
        while end > at and text[end - 1].isalnum():
            end -= 1
        end = end if end > at else at + PIECE
        yield text[at:end]
        at = end
    yield text[at:]


@dataclass
class ToxicityModel:
    """``weights``: the softmax's log-odds of toxic for each n-gram vector; ``bias``: of none."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of toxic for each text, that of its most toxic passage."""
        best = np.full(len(texts), -np.inf)
        pieces: list[str] = []
        owners: list[int] = []

        def flush() -> None:
            found = split_passages(pieces)
            np.maximum.at(best, np.asarray(owners)[found.texts], found.means(self.weights) + self.bias)
            pieces.clear()
            owners.clear()

        waiting = 0
        for i, text in enumerate(texts):
            for piece in pieces_of(text or ""):
                pieces.append(piece)
                owners.append(i)
                waiting += len(piece)
                if waiting >= PIECE:
                    flush()
                    waiting = 0
        if pieces:
            flush()
        best[np.isneginf(best)] = min(self.bias, -4.0)
        return 1 / (1 + np.exp(-np.clip(best, -30, 30)))


def train(texts: list[str], toxic: list[bool], dim: int = 8, rounds: int = 8, steps: int = 40, decay: float = 3e-6,
          seed: int = 7) -> ToxicityModel:
    """Fit vectors and softmax to labelled texts (in memory).  Without both labels nothing is toxic.

    A softmax over two classes depends on ``contrast``, the difference of its
    two weight vectors, alone.  So both gradients follow from one number per
    n-gram: how much more toxic the passages holding it should have scored.
    """
    labels = np.asarray(toxic, bool)
    if labels.all() or not labels.any():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -4.0)
    bags = split_many(texts)
    if not len(bags.starts):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -4.0)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, dim)).astype(np.float32)
    contrast = rng.normal(0, 0.5, dim).astype(np.float32)
    bias = np.zeros(1, np.float32)
    params = [vectors, contrast, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    t = 0
    for r in range(rounds):
        # First a few passages of each text, then the most toxic one, and of clean texts some more.
        noise = rng.random(len(bags.starts))
        by_text = np.lexsort((noise, bags.texts))
        nth = np.arange(len(by_text)) - np.searchsorted(bags.texts[by_text], bags.texts[by_text], "left")
        chosen = by_text[nth < 6]
        if r:
            logits = bags.means(vectors @ contrast)
            ranked = np.lexsort((-logits, bags.texts))
            toxic_text = labels[bags.texts[ranked]]
            chosen = np.concatenate([ranked[nth < np.where(toxic_text, 1, 3)], by_text[(nth < 2) & ~toxic_text]])
        taken = bags.take(chosen)
        sizes, y = taken.sizes(), labels[taken.texts]
        weight = np.where(y, 0.5 / max(y.sum(), 1), 0.5 / max((~y).sum(), 1))
        for _ in range(steps):
            t += 1
            logit = taken.means(vectors @ contrast) + bias
            error = weight * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y)
            pull = sum(np.bincount(ids, np.repeat((error / sizes)[at], sizes[at]), BUCKETS) for at, ids, _ in taken.blocks()).astype(np.float32)
            grads = (pull[:, None] * contrast + decay * vectors, pull @ vectors, error.sum())
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.05 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return ToxicityModel((vectors @ contrast).astype(np.float32), float(bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = 1500) -> ToxicityModel:
    """Train on ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most ``max_texts`` toxic and twice as many clean documents are used,
    picked by a hash of their id; they are the only rows that reach the driver.
    Rows without a label, an id or a text are left out; a document labelled
    twice counts as toxic if one label says so.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    pick = [F.xxhash64("doc_id", F.lit(1)), F.col("doc_id")]
    chosen = known.where("toxic = 1").orderBy(*pick).limit(max_texts).unionByName(
        known.where("toxic = 0").orderBy(*pick).limit(2 * max_texts))
    rows = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
    rows = sorted((r.doc_id, r.text, r.toxic) for r in rows.collect())
    return train([r[1] for r in rows], [r[2] == 1 for r in rows])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each text; null and empty texts get a low one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(batch.tolist()))

    return score(text)

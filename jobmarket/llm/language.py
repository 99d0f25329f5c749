"""Language identification with a convolutional network over UTF-8 bytes.

A text is cut into windows of fixed length that together cover all of it; the
network scores every window and the text's language is the one with the
highest mean score, each window weighing as much as the text it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.convnet import ByteConvNet, softmax
from jobmarket.operators.relational import top_k_per_group

WINDOW = 256
UNDETERMINED = "und"
WORD_SIGN = re.compile(r"[^\W\d_]")
# Windows scored at a time; a longer text is scored in several goes.
BLOCK = 4096


def has_letter(text: str) -> bool:
    """Whether a text has a letter; signs for numbers, such as fractions and Roman numerals, are none."""
    return any(m[0].isalpha() for m in WORD_SIGN.finditer(text))


@dataclass
class LanguageModel:
    languages: list[str]
    net: ByteConvNet

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text; 'und' with probability 0 where there is no letter."""
        totals = np.zeros((len(texts), max(len(self.languages), 1)))
        sizes = np.zeros(len(texts))
        parts: list[np.ndarray] = []
        owners: list[np.ndarray] = []

        def flush() -> None:
            windows, owner = np.concatenate(parts), np.concatenate(owners)
            weight = (windows != 0).sum(1)
            np.add.at(totals, owner, self.net.logits(windows) * weight[:, None])
            np.add.at(sizes, owner, weight)
            parts.clear()
            owners.clear()

        known = [bool(self.languages and text and has_letter(text)) for text in texts]
        waiting = 0
        for i, text in enumerate(texts):
            if not known[i]:
                continue
            data = text_bytes(text)
            for at in range(0, len(data), BLOCK * WINDOW):
                windows = cut_windows(data[at : at + BLOCK * WINDOW])
                parts.append(windows)
                owners.append(np.full(len(windows), i))
                waiting += len(windows)
                if waiting >= BLOCK:
                    flush()
                    waiting = 0
        if parts:
            flush()
        chances = softmax(totals / np.maximum(sizes, 1)[:, None])
        best = chances.argmax(1)
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
        return names, np.where(known, chances.max(1), 0.0)


def text_bytes(text: str) -> np.ndarray:
    """UTF-8 bytes of the text in lower case, so that headlines read like prose."""
    return np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)


def cut_windows(data: np.ndarray) -> np.ndarray:
    """All of ``data`` in rows of WINDOW bytes, the last one padded with zeros."""
    padded = np.zeros(-(-max(len(data), 1) // WINDOW) * WINDOW, np.uint8)
    padded[: len(data)] = data
    return padded.reshape(-1, WINDOW)


def train(texts: list[str], languages: list[str], windows_per_text: int = 4, seed: int = 3) -> LanguageModel:
    """Fit the network to labelled texts (in memory), on a few windows of each."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    parts, labels = [], []
    for text, language in zip(texts, languages):
        windows = cut_windows(text_bytes(text))
        windows = windows[rng.permutation(len(windows))[:windows_per_text]]
        parts.append(windows)
        labels += [names.index(language)] * len(windows)
    net = ByteConvNet(len(names))
    if len(names) > 1:
        y = np.asarray(labels)
        counts = np.bincount(y, minlength=len(names))
        net.fit(np.concatenate(parts), y, weights=(len(y) / len(names) / counts)[y])
    return LanguageModel(names, net)


def fit_language(docs: DataFrame, max_texts_per_language: int = 800) -> LanguageModel:
    """Train on ``docs(doc_id, text, lang)``; rows without text, a letter or a language are left out.

    At most ``max_texts_per_language`` documents of a language are used,
    picked by a hash of their id; only they reach the driver.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Ids are drawn first, so texts outside the sample are never sorted or sent.
    drawn = top_k_per_group(usable.select("doc_id", "lang"), ["lang"], [F.xxhash64("doc_id", F.lit(2)), F.col("doc_id")],
                            max_texts_per_language, salt_col="doc_id")
    rows = usable.select("doc_id", "text", "lang").join(F.broadcast(drawn.select("doc_id", "lang").distinct()), ["doc_id", "lang"])
    rows = sorted((r.doc_id, r.lang, r.text) for r in rows.collect() if has_letter(r.text))
    return train([r[2] for r in rows], [r[1] for r in rows])


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct ``lang_pred``, ``score`` for each text; 'und' and 0 for a null text or one without letters."""

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, chances = model.predict(batch.tolist())
            yield pd.DataFrame({"lang_pred": names, "score": chances})

    return identify(text)

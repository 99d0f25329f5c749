"""Token ids of texts, from the vocabulary file of a byte-level BPE tokenizer."""

from __future__ import annotations

import functools
import json
from array import array
from collections.abc import Callable

import regex
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE cuts a text before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG = 100_000
# The length of a run is counted, not written into the pattern: a pattern for 100,000 signs takes over 100 MB.
RUN = regex.compile(r"\s+|[^\s\p{L}\p{N}]+|\p{L}+|\p{N}+")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable ones for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str], array]:
    """Function from a text to its ids, for a vocabulary file in the JSON format of ``tokenizers``.

    The ids are those of that library, the file's added tokens included; they
    are computed with ``tiktoken``, which is about ten times as fast.  It
    merges in the order of the ids, so the file's merges must be in that
    order too.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters, vocab = _byte_letters(), spec["model"]["vocab"]
    added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    merges = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in spec["model"]["merges"]]
    if merges != sorted(merges):
        raise ValueError(f"{path}: merges are not in the order of their ids")
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in added}
    fast = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
    whole = functools.cache(lambda: Tokenizer.from_file(path))

    def encode(text: str) -> array:
        # The fast encoder's pattern runs out of stack on very long runs of white space or of one kind of sign.
        if len(text) >= LONG and any(run.end() - run.start() >= LONG for run in RUN.finditer(text)):
            return array("I", whole().encode(text, add_special_tokens=False).ids)
        if any(token in text for token in added):
            return array("I", fast.encode(text, allowed_special="all"))
        return array("I", fast.encode_ordinary(text))

    return encode

"""Finding secrets: exact patterns, and a network that reads what they miss.

Three patterns state what counts as a secret for certain.  Beside them, every
other long run of key-like characters is a candidate: a convolutional network
over the bytes of the candidate and the text around it says whether it looks
like the findings it was trained on.  Its threshold is calibrated on findings
kept out of training, as the highest one that still recalls a set share.

A corpus may hold few findings, and none of some kinds.  So the network also
learns from made-up ones: random keys in many alphabets, and harmless strings
such as UUIDs, timestamps, URLs and version names.
"""

from __future__ import annotations

import copy
import hashlib
import random
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.convnet import ByteConvNet, softmax
from jobmarket.llm.storage import stored

# The certain patterns in the order their findings are listed, each with the shortest secret it accepts.
KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED, MIN_ACCESS = 8, 16

# A candidate mixes letters and digits in one long run of key-like characters.
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
LETTER, DIGIT = re.compile(r"[A-Za-z]"), re.compile(r"[0-9]")
BEFORE, INSIDE, AFTER = 24, 64, 8

# Candidates known to be harmless: parts of e-mail addresses (but not of user:password@host) and file names.
EMAIL = re.compile(r"(?<![A-Za-z0-9+/_.=%:-])[A-Za-z0-9+_.=%-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
FILE = re.compile(r"[A-Za-z0-9+/_.-]+\.(?:html?|pdf|png|jpe?g|gif|svg|txt|csv|json|xml|ya?ml|md|py|js|css|java|zip|gz|docx?|xlsx?)\.?")

# Characters of keys, and ways to write a time, for made-up findings.
ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
)
TIMES = ("%Y%m%dT%H%M%SZ", "%Y%m%dT%H%M%S.%fZ", "%Y-%m-%dT%H.%M.%S", "%Y-%m-%dT%H-%M-%SZ", "%Y-%m-%dT%H%M%S.%f", "%d-%b-%Y-%H-%M-%S")

Span = tuple[int, int, str]


def certain_spans(text: str) -> list[Span]:
    """(start, end, kind) of every match of the patterns, by start and then kind."""
    found = []
    folded = text.lower()
    if any(word in folded for word in ("passw", "secret", "token", "api")):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    for run in RUN.finditer(text):
        if run.end() - run.start() >= 32:
            found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text, run.start(), run.end())]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in RUN.finditer(text) if DIGIT.search(m[0]) and LETTER.search(m[0])]


def context_window(text: str, start: int, end: int) -> bytes:
    """The candidate's first bytes at a fixed place between the text before and after it."""
    before = text[max(0, start - BEFORE) : start].encode("ascii", "replace").rjust(BEFORE, b"\0")
    inside = text[start : min(end, start + INSIDE)].encode("ascii", "replace").ljust(INSIDE, b"\0")
    return before + inside + text[end : end + AFTER].encode("ascii", "replace").ljust(AFTER, b"\0")


def as_windows(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, BEFORE + INSIDE + AFTER)


@dataclass
class SecretModel:
    """Without a network only the certain patterns report."""

    net: ByteConvNet | None
    threshold: float

    def spans(self, texts: list[str | None]) -> list[list[Span]]:
        """Certain and learned spans of each text; a null text has none."""
        found = [certain_spans(text or "") for text in texts]
        if self.net is None:
            return found
        windows, places = [], []
        for i, text in enumerate(texts):
            taken = found[i]
            for start, end in candidates(text or ""):
                if not any(s < end and start < e for s, e, _ in taken):
                    # A long run is read in overlapping parts, the last one up to its end.
                    for at in [*range(start, max(start, end - INSIDE), INSIDE // 2), max(start, end - INSIDE)]:
                        windows.append(context_window(text, at, end))
                        places.append((i, start, end))
        if windows:
            chance = softmax(self.net.logits(as_windows(windows)))[:, 1]
            for i, start, end in dict.fromkeys(place for place, p in zip(places, chance) if p >= self.threshold):
                found[i].append((start, end, "learned"))
            for i in {place[0] for place in places}:
                found[i].sort(key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
        return found


def without_name(text: str, start: int) -> bytes:
    """The window of the assigned secret at ``start`` as if the text did not name it."""
    found = ASSIGN.match(text, start)
    before = text[max(0, start - BEFORE) : start]
    return context_window(before + text[found.start(2) : found.end() + AFTER], len(before), len(before) + len(found[2]))


def label_candidates(texts: list[str]) -> tuple[list[bytes], list[int], list[int]]:
    """Labelled findings of texts: a candidate is a secret if a certain span touches it, and
    harmless if it belongs to an e-mail address or names a file.  Others may be keys that no
    pattern knows, so they teach nothing.

    Each finding also appears with the text before it blanked out, and each
    named secret without its name, so that the network learns the look of a
    secret and not only of its label.  The third list tells findings apart:
    windows of one key have the same number, wherever it stands.
    """
    windows, labels, findings = [], [], []
    for text in texts:
        certain = certain_spans(text)
        emails = [m.span() for m in EMAIL.finditer(text)] if "@" in text else []
        for start, end in candidates(text):
            secret = any(s < end and start < e for s, e, _ in certain)
            # A full stop may follow an address.
            if not secret and not FILE.fullmatch(text, start, end) and not any(s <= start and end <= e + 1 for s, e in emails):
                continue
            window = context_window(text, start, end)
            windows.append(window)
            labels.append(int(secret))
            named = [s for s, e, kind in certain if kind == "assign" and s < end and start < e]
            bare = [without_name(text, s) for s in named] or [window]
            for w in bare:
                windows += [w] * (w != window) + [b"\0" * BEFORE + w[BEFORE:]]
            labels += [int(secret)] * (len(windows) - len(labels))
            findings += [zlib.crc32(bare[0][BEFORE : BEFORE + INSIDE])] * (len(windows) - len(findings))
    return windows, labels, findings


def made_up_findings(count: int = 6000, seed: int = 17) -> tuple[list[bytes], list[int], list[int]]:
    """Findings like those of ``label_candidates``: half are random keys, half harmless strings, all between random words."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
    words = lambda by, least, most: by.join(word() for _ in range(rng.randint(least, most)))
    number = lambda: str(rng.randrange(10 ** rng.randint(1, 6)))
    harmless = (
        lambda: str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        lambda: (datetime(1990, 1, 1) + timedelta(seconds=rng.random() * 1.5e9)).strftime(rng.choice(TIMES)),
        lambda: f"https://{words('.', 2, 3)}/{words('/', 1, 3)}/{number()}{rng.choice(['', '/', '.html'])}",
        lambda: f"{words('-', 1, 3)}-{number()}.{number()}.{rng.randrange(30)}{rng.choice(['', '-rc1', '-beta.2', '.tar.gz'])}",
        lambda: f"{words('/', 2, 4)}_{number()}/{words('_', 1, 3)}",
    )
    windows, labels, findings = [], [], []
    for i in range(count):
        secret = i % 2
        found = "".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(20, 64))) if secret else rng.choice(harmless)()
        text = f"{words(' ', 0, 5)} {found}{rng.choice([' ', '. ', ', ', chr(10)])}{words(' ', 0, 2)}"
        for start, end in candidates(text):
            windows.append(context_window(text, start, end))
            labels.append(secret)
            findings.append(i)
    return windows, labels, findings


def train(windows: list[bytes], labels: list[int], findings: list[int], recall: float = 0.95) -> SecretModel:
    """Fit the network to labelled findings (in memory) and calibrate its threshold.

    A fifth of the ``findings``, with all their windows, is kept for
    calibration, so the threshold is set on keys that the network has never
    seen.  It is the highest one that recalls ``recall`` of their secrets.  If one of the two
    labels is missing, there is nothing to learn from and no network.
    """
    y = np.asarray(labels, int)
    held = np.asarray(findings, int) % 5 == 0
    if not len(y) or min(np.bincount(y[~held], minlength=2)) < 5 or not y[held].any():
        return SecretModel(None, 2.0)
    x = as_windows(windows)
    counts = np.bincount(y[~held], minlength=2)
    net = ByteConvNet(2, seed=13).fit(x[~held], y[~held], weights=(len(y[~held]) / 2 / counts)[y[~held]], epochs=10)
    chance = softmax(net.logits(x[held]))[:, 1]
    ranked = np.sort(chance[y[held] == 1])[::-1]
    return SecretModel(net, float(ranked[int(np.ceil(recall * len(ranked))) - 1]))


def fit_secrets(docs: DataFrame, recall: float = 0.95, part: int = 10_000, epochs: int = 10) -> SecretModel:
    """Train on all candidates of ``docs(text)``, labelled by the certain patterns, and on made-up findings.

    Null and empty texts hold none, and a finding that repeats counts once; an
    empty table leaves the made-up ones.  The findings are dealt into parts of
    about ``part``.  In every epoch each part trains a copy of the network, and
    the copies are averaged.  The threshold is calibrated as in ``train``, to a
    thousandth of the log-odds.
    """
    found = docs.select(F.explode(labelled_findings("text")).alias("f")).select("f.*")
    made_up = docs.sparkSession.createDataFrame(list(zip(*made_up_findings())), found.schema)
    found = stored(found.unionByName(made_up).distinct(), "findings")
    held = F.col("finding") % 5 == 0
    taught = found.where(~held)
    counts = {r.secret: r["count"] for r in taught.groupBy("secret").count().collect()}
    total = sum(counts.values())
    parts = taught.withColumn("part", F.pmod(F.xxhash64("window", "secret", "finding"), F.lit(-(-total // part))))
    net = ByteConvNet(2, seed=13)
    for epoch in range(epochs):
        net.resume(_average_state(parts, net, {label: total / 2 / n for label, n in counts.items()}, epoch))

    @F.pandas_udf("double")
    def log_odds(windows: pd.Series) -> pd.Series:
        logits = net.logits(as_windows(windows.tolist())).astype(float)
        return pd.Series(logits[:, 1] - logits[:, 0])

    steps = found.where(held & (F.col("secret") == 1)).groupBy(F.floor(log_odds("window") * 1000).alias("at")).count().collect()
    left = int(np.ceil(recall * sum(r["count"] for r in steps)))
    for step in sorted(steps, reverse=True):
        left -= step["count"]
        if left <= 0:
            break
    return SecretModel(net, float(1 / (1 + np.exp(-step["at"] / 1000))))


def _average_state(parts: DataFrame, net: ByteConvNet, weights: dict[int, float], epoch: int) -> np.ndarray:
    """The mean state of copies of ``net`` after one more epoch, each over one part of the findings."""

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["window", "secret", "finding"], ignore_index=True)
        own = copy.deepcopy(net).fit(as_windows(rows["window"].tolist()), rows["secret"].to_numpy(int), epochs=1,
                                     weights=rows["secret"].map(weights).to_numpy(), seed=epoch)
        return pd.DataFrame({"part": rows["part"].iloc[:1], "state": [own.state().tobytes()]})

    # In the order of the parts, so that the mean does not depend on which is done first.
    learned = sorted(parts.groupBy("part").applyInPandas(learn, "part long, state binary").collect())
    return np.mean([np.frombuffer(r.state) for r in learned], axis=0)


def labelled_findings(text: Column | str) -> Column:
    """Array of ``window``, ``secret`` (0 or 1) and ``finding`` of each text's candidates."""

    @F.pandas_udf("array<struct<window: binary, secret: int, finding: long>>")
    def findings(batch: pd.Series) -> pd.Series:
        return pd.Series([[{"window": w, "secret": s, "finding": f} for w, s, f in zip(*label_candidates([t or ""]))] for t in batch])

    return findings(text)


def joined_spans(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def secret_report(text: Column, model: SecretModel) -> Column:
    """Struct of each text's findings: counts per certain kind, ``base_sha256`` (a digest of the
    certain spans) and ``spans`` (all spans).  A span reads kind:start:end in code points."""

    @F.pandas_udf("n_assign long, n_access long, n_hex long, n_learned long, base_sha256 string, spans string")
    def report(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for spans in model.spans(batch.tolist()):
                kinds = [kind for _, _, kind in spans]
                certain = joined_spans([s for s in spans if s[2] != "learned"])
                rows.append([*(kinds.count(k) for k in KINDS), hashlib.sha256(certain.encode()).hexdigest(), joined_spans(spans)])
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_learned", "base_sha256", "spans"])

    return report(text)


def redact(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """The text with every span replaced by ``mark``; touching or overlapping spans become one."""
    out, at = [], 0
    for start, end, _ in sorted(spans):
        if start > at or (start == at and not out):
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])

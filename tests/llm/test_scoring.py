"""Toxicity, secrets, language, quality and mixing on small made-up rows."""

from __future__ import annotations

import random
import re
import tracemalloc
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobmarket.llm import language, secrets, toxicity
from jobmarket.llm.convnet import ByteConvNet
from jobmarket.llm.mixing import mix_sources, repeat_documents, source_targets
from jobmarket.llm.quality import COUNTS, judge_quality, robust_estimates, text_counts
from jobmarket.llm.words import word_count

DOCS = "doc_id long, text string, lang string, source string, score int"
# Made-up insults and filler words.
RUDE, PLAIN = ["grumbolt", "snarfwit", "dolkhead"], ["river", "stone", "walks", "under", "seven", "lamps", "quiet", "paper"]


def sentences(rng: random.Random, n: int, rude: bool) -> str:
    words = [rng.choice(PLAIN) for _ in range(n)]
    if rude:
        words[rng.randrange(n)] = rng.choice(RUDE)
    return " ".join(words)


def test_toxicity_finds_one_insult_and_its_misspelling():
    rng = random.Random(1)
    labels = [i % 3 == 0 for i in range(300)]
    model = toxicity.train([sentences(rng, 40, y) for y in labels], labels)
    long_text = sentences(rng, 4000, False)
    scores = model.score([long_text, long_text + " grumbolt", "the grumbolts walks under paper", None, "", "?!"])
    assert (scores[[0, 3, 4, 5]] < 0.5).all() and (scores[[1, 2]] >= 0.5).all()


def test_long_texts_are_cut_between_words():
    rng = random.Random(6)
    text = " ".join(rng.choice(PLAIN + RUDE) for _ in range(60_000)) + "x" * (2 * toxicity.PIECE)
    pieces = list(toxicity.pieces_of(text))
    assert "".join(pieces) == text and max(map(len, pieces)) <= toxicity.PIECE
    assert all(a[-1] == " " or len(a) == toxicity.PIECE for a in pieces[:-1])
    labels = [i % 3 == 0 for i in range(300)]
    model = toxicity.train([sentences(rng, 40, y) for y in labels], labels)
    # The insult would straddle a cut at a fixed place.
    quiet = "river " * (toxicity.PIECE // 6)
    assert (model.score([quiet + "grumbolt walks", quiet + "stone walks"]) >= 0.5).tolist() == [True, False]


def test_toxicity_matches_a_plain_reading_of_every_passage():
    rng = random.Random(9)
    model = toxicity.ToxicityModel(np.random.default_rng(1).normal(0, 2, toxicity.BUCKETS).astype(np.float32), -0.5)

    def bucket(gram: str) -> int:
        h = ord(gram[0])
        for c in gram[1:]:
            h = (h * 0x01000193 + ord(c)) % 2**32
        return ((h ^ h >> 15) * 0x9E3779B1 % 2**32) >> 16

    def plain(text: str) -> float:
        words = re.findall(r"[^\W_]+", text.lower())
        best = -np.inf
        for at in range(0, len(words), 8):
            marked = [f"\0{w}\0" for w in words[at : at + 8]]
            grams = [w[i : i + n] for w in marked for n in (3, 4, 5) for i in range(len(w) - n + 1)]
            best = max(best, np.mean([model.weights[bucket(g)] for g in grams]) + model.bias)
        return 1 / (1 + np.exp(-best))

    texts = [" ".join(rng.choice(PLAIN + RUDE) for _ in range(rng.randint(1, 40))) for _ in range(30)]
    assert model.score(texts) == pytest.approx([plain(t) for t in texts], abs=1e-5)


def test_network_matches_plain_loops():
    rng = np.random.default_rng(4)
    net = ByteConvNet(3)
    windows = rng.integers(0, 256, (5, 21)).astype(np.uint8)
    windows[0, 9:] = 0
    for window, got in zip(windows, net.logits(windows)):
        pooled = []
        for width, kernel in zip(net.widths, net.kernels):
            for f in range(net.filters):
                at = [sum(net.embedding[window[p + i]] @ kernel[i * net.dim : (i + 1) * net.dim, f] for i in range(width))
                      for p in range(len(window) - width + 1)]
                pooled.append(max(0.0, *at))
        assert got == pytest.approx(np.array(pooled) @ net.dense + net.bias, abs=1e-4)


def test_toxicity_without_both_labels_finds_nothing():
    assert (toxicity.train(["a b"], [True]).score(["a b", None]) < 0.5).all()


def plain_spans(text: str) -> list:
    found = [(m.start(), m.end(), "assign") for m in re.finditer(secrets.ASSIGN.pattern, text, re.A | re.I) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda s: (s[0], secrets.KINDS.index(s[2])))


def test_certain_secrets_match_the_plain_patterns():
    # Made-up credentials and noise.
    rng = random.Random(2)
    bits = ["Password", "api_key", "token", " = ", ":", '"', "AKIA", "ABCDEFGH12345678", "0af3" * 9, "é", " ", "xyz=short", "\n"]
    for _ in range(500):
        text = "".join(rng.choice(bits) for _ in range(12))
        assert secrets.certain_spans(text) == plain_spans(text)


def test_many_keys_without_a_label_are_still_found():
    # Made-up keys and addresses.
    rng = random.Random(8)
    key = lambda: "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz23456789") for _ in range(32))
    name = lambda: "".join(rng.choice(["anna", "river", "stone", "paper", "."]) for _ in range(5)) + "person" + str(rng.randrange(100))
    around = lambda x: f"{sentences(rng, 4, False)} {x} {sentences(rng, 2, False)}"
    texts = [around(f"token={key()}") for _ in range(200)] + [around(f"{name()}@example.org") for _ in range(200)]
    texts += [around(key()) for _ in range(400)]
    model = secrets.train(*secrets.label_candidates(texts))
    learned = lambda rows: sum(any(kind == "learned" for _, _, kind in spans) for spans in model.spans(rows))
    assert learned([around(key()) for _ in range(100)]) >= 80
    assert learned([around(f"{name()}@example.org") for _ in range(100)]) <= 5


def test_made_up_findings_teach_keys_and_harmless_strings(spark):
    # Made-up keys, UUIDs, timestamps and URLs; the table itself holds nothing to learn from.
    docs = spark.createDataFrame([(1, None, None, None, 0), (2, "", None, None, 0)], DOCS)
    rng = random.Random(12)
    model = secrets.fit_secrets(docs)
    share = lambda make: sum(bool(s) for s in model.spans([f"{sentences(rng, 4, False)} {make()} {sentences(rng, 3, False)}" for _ in range(300)])) / 300
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    mixed = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    assert share(lambda: "".join(rng.choice(mixed) for _ in range(32))) >= 0.9
    assert share(lambda: str(uuid.UUID(int=rng.getrandbits(128)))) <= 0.05
    assert share(lambda: f"20{digits(2)}-0{rng.randint(1, 9)}-1{digits(1)}T1{digits(1)}:2{digits(1)}:3{digits(1)}.{digits(6)}Z") <= 0.05
    assert share(lambda: f"20{digits(2)}0{rng.randint(1, 9)}1{digits(1)}T1{digits(1)}2{digits(1)}3{digits(1)}Z") <= 0.05
    assert share(lambda: f"https://www.{rng.choice(PLAIN)}.org/{rng.choice(PLAIN)}/{rng.choice(PLAIN)}-{digits(4)}") <= 0.05


def test_every_finding_teaches_in_parts(spark, monkeypatch):
    # Made-up keys of one odd form that only this table has: letters and digits in turn, with a dot after each four.
    rng = random.Random(14)
    odd = lambda: ".".join("".join(rng.choice("qxz") + rng.choice("789") for _ in range(2)) for _ in range(6))
    name = lambda: "".join(rng.choice(["anna", "river", "stone"]) for _ in range(5)) + str(rng.randrange(10**6))
    texts = [f"see token={odd()} there" for _ in range(1500)] + [f"see {name()}@example.org there" for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], DOCS).repartition(3)
    dealt = []
    average = secrets._average_state
    monkeypatch.setattr(secrets, "_average_state", lambda parts, *rest: (dealt.append(parts), average(parts, *rest))[1])
    model = secrets.fit_secrets(docs, part=2500)
    own = {(w, s, f) for w, s, f in zip(*secrets.label_candidates(texts)) if f % 5}
    assert own <= {(bytes(r.window), r.secret, r.finding) for r in dealt[0].collect()}
    assert dealt[0].select("part").distinct().count() > 2
    learned = lambda make: sum(bool(s) for s in model.spans([f"see {make()} there" for _ in range(200)]))
    assert learned(odd) >= 180 and learned(lambda: f"{name()}@example.org") <= 10


def test_a_key_at_the_end_of_a_long_run_is_found():
    class Capitals:
        """Stands in for a trained network: only windows with a capital K score high."""

        def logits(self, windows):
            return np.array([[0.0, 9.0 if ord("K") in w else -9.0] for w in windows])

    # A made-up path that ends in a made-up key.
    run = "some/long/path1/" * 9 + "K7K7K7K7"
    model = secrets.SecretModel(Capitals(), 0.5)
    assert model.spans([f"see {run} there", "see some/long/path1/ there"]) == [[(4, 4 + len(run), "learned")], []]


def test_redaction_and_null_texts():
    text = "token=" + "a1" * 10 + " end"
    assert secrets.redact(text, secrets.certain_spans(text)) == "[secret] end"
    assert secrets.SecretModel(None, 2.0).spans([None, ""]) == [[], []]


def test_language_of_held_out_texts():
    rng = random.Random(3)
    stems = {"xx": ["kala", "vesi", "talo"], "yy": ["drzwi", "szcz", "krzak"]}
    make = lambda lang: " ".join(rng.choice(stems[lang]) for _ in range(60))
    langs = ["xx", "yy"] * 60
    model = language.train([make(x) for x in langs], langs)
    names, chances = model.predict([make("xx"), make("yy").upper(), None, "", "12 + 3", make("yy") * 400])
    assert names == ["xx", "yy", "und", "und", "und", "yy"]
    assert ((chances >= 0) & (chances <= 1)).all()


def brute_counts(text: str | None) -> tuple:
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))


def test_text_counts_match_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a", "a a a a a", "x y z x y z"] + [
        "".join(rng.choice(["a", "b", " ", "\n", "\t", "#", "é", " a b c", "|"]) for _ in range(60)) for _ in range(80)]
    rows = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: tuple(r[c] for c in COUNTS) for r in text_counts(rows).collect()}
    assert got == {i: brute_counts(t) for i, t in enumerate(texts)}


def test_quality_rejects_an_outlier_and_keeps_the_rest(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9)))
    rows = [(i, " ".join(word() for _ in range(rng.randint(80, 200))), "en", None, 0) for i in range(60)]
    rows += [(60, " ".join(word() + "###" for _ in range(120)), "en", None, 0), (61, None, None, None, 0)]
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert not kept[60] and not kept[61] and all(kept[i] for i in range(60))
    assert judge_quality(spark.createDataFrame([], DOCS)).count() == 0


def test_quality_keeps_columns_named_like_inner_ones(spark):
    rows = [(i, f"{'word ' * 30}{'other ' * i}", "en", "s", i, i, i) for i in range(1, 40)]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, lang string, source string, scale int, m0 int, kept int")
    judged = judge_quality(docs)
    assert judged.columns == ["doc_id", "lang", "source", "scale", "m0", *COUNTS, "base_failed", "distance", "kept"]
    assert sorted((r.doc_id, r.scale, r.m0) for r in judged.collect()) == sorted((i, i, i) for i in range(1, 40) for _ in "ab")


def test_covariance_steps_match_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(0, 1, (400, 5)) * [1, 0.5, 2, 1, 0.3]
    x[:60] += 6
    rows = spark.createDataFrame([("en", None, *map(float, r)) for r in x], "lang string, source string, " + ", ".join(f"x{i} double" for i in range(5)))
    r = robust_estimates(rows).first()
    d2 = np.abs(x - np.median(x, 0)).sum(1)
    for _ in range(50):
        near = x[d2 <= np.sort(d2)[299]]
        centre, spread = near.mean(0), np.cov(near.T, bias=True)
        d2 = np.einsum("ij,jk,ik->i", x - centre, np.linalg.inv(spread), x - centre)
    assert [r[f"m{i}"] for i in range(5)] == pytest.approx(centre, abs=0.05)


@pytest.mark.parametrize("seed", range(3))
def test_covariance_steps_end_with_many_small_groups(spark, seed):
    rng = np.random.default_rng(seed)
    rows = [(None, str(i % 40), *map(float, r.round(1))) for i, r in enumerate(rng.normal(0, 0.2, (1200, 5)))]
    groups = robust_estimates(spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"x{i} double" for i in range(5))))
    assert groups.count() == 40


def brute_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    fixed: dict = {}
    while True:
        free = [s for s in order if s not in fixed]
        rest = sum(sizes.values()) - sum(fixed.values())
        share = {s: rest * weights[s] / sum(weights[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: 3 * sizes[s] for s in over}


@pytest.mark.parametrize("seed", range(4))
def test_source_targets_match_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {s: int(10 ** rng.uniform(0, 5)) for s in ["a", "b", "ç", "d", "e", None]}
    got = source_targets(spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long"))
    want = brute_targets(sizes)
    assert {r.source: r.target for r in got.collect()} == pytest.approx(want)


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 40), "en", "ab"[i % 2] if i % 7 else None, 1) for i in range(4000)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("size", word_count("text"))
    mixed = mix_sources(docs)
    for r in mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("size") * F.col("copies")).alias("n")).collect():
        assert r.n == pytest.approx(r.t, rel=0.1)
    assert repeat_documents(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mix_sources(docs.limit(0)).count() == 0


def test_weighing_many_passages_needs_little_memory():
    rng = np.random.default_rng(3)
    starts = np.arange(0, 4_000_000, 100)
    bags = toxicity.Passages(rng.integers(0, toxicity.BUCKETS, 4_000_000).astype(np.uint16), starts, starts // 1000)
    weights = rng.normal(size=toxicity.BUCKETS).astype(np.float32)
    tracemalloc.start()
    means = bags.means(weights)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * bags.buckets.nbytes
    assert np.allclose(means, weights[bags.buckets].reshape(-1, 100).mean(1), atol=1e-5)

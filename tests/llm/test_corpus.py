"""Line and document deduplication, packing, sharding and neighbours against plain versions."""

from __future__ import annotations

import os
import random
import subprocess
import sys
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobmarket.llm.lines import drop_repeated_lines, find_lines, shared_buckets
from jobmarket.llm.neighbours import nearest_neighbours
from jobmarket.llm.packing import pack_documents, plan_sequences
from jobmarket.llm.sharding import assign_shards
from jobmarket.llm.simhash import bucket_links, fingerprint, group_near_duplicates, keep_one_per_group
from jobmarket.llm.tokens import LONG, encoder

DOCS = "doc_id long, text string, shard string"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_repeated_and_similar_lines_stay_once(spark):
    rng = random.Random(1)
    line = " ".join(f"word{rng.randrange(10**6)}" for _ in range(300))
    typo = line.replace("word", "wore", 1)
    rows = [(1, f"only here and nowhere else\n{line}\nok", "x"), (2, f"{line.upper()}\nok", None), (3, typo, None), (4, None, None), (5, "", None)]
    out = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(out) == 5 and out[4].text is None and out[5].text == ""
    assert sum(r.dropped_lines for r in out.values()) == 3
    assert out[1].text.startswith("only here and nowhere else") and sum("ok" in (r.text or "") for r in out.values()) == 1
    assert drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_odd_lines_and_rows_are_deduplicated(spark):
    chinese = "这是一个没有空格的长句子用来测试重复的行"
    rows = [(i, chinese, "x") for i in range(3)] + [(3, "short\n--\n--", "y"), (4, "Short", "y"), (5, "Same row here", "z"), (5, "Same row here", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string").withColumn("at", F.lit(1)).withColumn("line", F.lit("l"))
    out = drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "dropped_lines"] and out.count() == len(rows)
    assert sorted(r.text for r in out.collect()) == sorted([chinese, "", "", "short\n--\n--", "", "Same row here", ""])


def test_a_line_of_a_million_characters_is_compared(spark):
    rng = random.Random(8)
    words = [f"w{rng.randrange(10**5)}" for _ in range(170_000)]
    other = [*words[:1000], "inserted", *words[1000:]]
    docs = spark.createDataFrame([(1, " ".join(words), None), (2, " ".join(other), None)], DOCS)
    assert drop_repeated_lines(docs).agg(F.sum("dropped_lines")).first()[0] == 1


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_with_a_few_other_words_are_found(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 11)))
    rows, similar = [], 0
    for n in range(10, 51):
        for share in (0.05, 0.1, 0.15, 0.2):
            line = [word() for _ in range(n)]
            other = list(line)
            for at in rng.sample(range(n), max(1, int(n * share))):
                other[at] = word()
            a, b = " ".join(line), " ".join(other)
            similar += edits(a, b) <= 0.2 * max(len(a), len(b))
            rows += [(len(rows), a, None), (len(rows) + 1, b, None)]
    dropped = drop_repeated_lines(spark.createDataFrame(rows, DOCS)).agg(F.sum("dropped_lines")).first()[0]
    assert similar > 100 and 0.98 * similar <= dropped <= similar


def test_similar_lines_are_found_among_many_with_the_same_long_words(spark):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abcdefghijklmnop") for _ in range(n))
    shared, rows = [word(16) for _ in range(3)], []
    for _ in range(20):
        long, short = [word(12) for _ in range(3)], [word(5) for _ in range(20)]
        rows += [(len(rows) + i, " ".join([*shared, *[w + end for w in long], *short]), None) for i, end in enumerate("xy")]
    assert drop_repeated_lines(spark.createDataFrame(rows, DOCS)).agg(F.sum("dropped_lines")).first()[0] == 20


def test_only_buckets_of_several_lines_are_kept(spark):
    texts = ["some quite different words stand here", "alpha bravo charlie delta echo foxtrot", "alpha bravo charlie delta echo foxtrot",
             "alpha bravo charlie delta echo hotels"]
    found = find_lines(spark.createDataFrame(list(enumerate(texts)), "row long, text string"))
    shared = shared_buckets(found).join(found.select("line", "row"), "line")
    assert {r.row for r in shared.collect()} == {1, 2, 3}
    # Five of the six words are common to both lines, and three of them make a bucket.
    assert shared.select("bucket").distinct().count() == 10


def test_long_lines_may_differ_as_much_as_short_ones(spark):
    rng = random.Random(7)
    line = [f"word{rng.randrange(10**6)}" for _ in range(900)]
    other = ["x" * len(w) if i % 7 == 0 else w for i, w in enumerate(line)]
    far = ["y" * len(w) if i % 3 == 0 else w for i, w in enumerate(line)]
    docs = spark.createDataFrame([(i, " ".join(words), None) for i, words in enumerate([line, other, far])], DOCS)
    dropped = {r.doc_id: r.dropped_lines for r in drop_repeated_lines(docs).collect()}
    assert dropped[0] + dropped[1] == 1 and dropped[2] == 0


def test_fingerprint_of_odd_texts():
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0
    assert fingerprint("A b", 4) == fingerprint("a\tB", 4) != 0


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(2)
    base = [[f"w{rng.randrange(500)}" for _ in range(200)] for _ in range(12)]
    texts = [None, "", "same", "same"]
    for words in base:
        for _ in range(6):
            changed = list(words)
            changed[rng.randrange(200)] = "new"
            texts.append(" ".join(changed))
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.component_id for r in group_near_duplicates(docs).collect()}
    prints, want = [fingerprint(t, 4) for t in texts], list(range(len(texts)))
    for _ in texts:
        want = [min(want[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    assert got == dict(enumerate(want))
    assert {r.doc_id for r in keep_one_per_group(docs).collect()} == set(want)


def test_a_dense_bucket_gives_a_forest():
    rng = np.random.default_rng(3)
    ball = np.unique([np.uint64(sum(1 << int(b) for b in rng.choice(20, 3, replace=False))) for _ in range(5000)])
    assert len(bucket_links(np.zeros(len(ball)), ball, 4)) == len(ball) - 1


@pytest.mark.parametrize("pieces", [{}, {128: 3}, {1: 5, 127: 5, 64: 7, 43: 100}])
def test_plan_holds_every_piece_once(pieces):
    plan, held = plan_sequences(pieces), {}
    for sizes, times in plan:
        assert sum(s * n for s, n in sizes.items()) <= 128
        for s, n in sizes.items():
            held[s] = held.get(s, 0) + n * times
    assert held == pieces


def test_packing_is_an_exact_round_trip(spark):
    rng = random.Random(4)
    texts = [None, "", "a  b\n\n c", "a <|endoftext|> b", "a" + " " * 1_000_000 + "b"] + ["".join(rng.choice("ab c\n1é.") for _ in range(rng.randrange(6000))) for _ in range(40)]
    rows = pack_documents(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS), VOCABULARY).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(zlib.crc32(bytes(r.ids)) == r.ids_crc32 for r in own)
    for s in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024


def test_shards_are_even_even_with_a_hot_group(spark):
    rows = [(i, "copy" if i % 3 == 0 else f"text {i % 2000}", "old") for i in range(6000)]
    docs = spark.createDataFrame(rows, DOCS)
    out = assign_shards(docs, F.col("text"), F.length("text")).toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert len(out) == 6000 and len(sizes) == 16 and sizes.max() < 1.1 * sizes.min()
    for _, own in out.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert assign_shards(docs.limit(0), F.col("text"), F.length("text")).count() == 0


def test_shards_keep_equal_texts_together_and_all_columns(spark):
    rows = [(i, f"text {i % 1500}", str(i), i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group_key string, own_key int")
    out = assign_shards(docs, F.col("text"), F.length("text"))
    assert out.columns == ["doc_id", "text", "group_key", "own_key", "size", "shard", "slot"]
    assert {(r.doc_id, r.text, r.group_key, r.own_key) for r in out.collect()} == set(rows)
    assert out.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() <= 15


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 16)).round(3)
    vectors[::3] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [None] * 16)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    got: dict = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    norms = np.linalg.norm(vectors, axis=1)
    for q in range(0, 400, 20):
        cosine = (vectors @ vectors[q] / norms / norms[q]).round(12)
        assert got[q] == [i for i in np.lexsort((np.arange(400), -cosine)).tolist() if i != q][:5]
    assert set(got) == set(range(0, 400, 20))


def test_the_tokenizer_takes_little_memory_before_its_first_text():
    pages = "int(open('/proc/self/statm').read().split()[1])"
    code = f"import regex, tiktoken, tokenizers; before = {pages}; import jobmarket.llm.tokens; print({pages} - before)"
    grown = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True, env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})
    assert int(grown.stdout) * os.sysconf("SC_PAGE_SIZE") < 30 << 20


def test_very_long_runs_are_encoded_like_the_tokenizer_does():
    encode, whole = encoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    for run in ("a", "7", "-", " ", "\n"):
        for text in (f"so {run * LONG} ends", f"so {run * (LONG - 1)} ends"):
            assert list(encode(text)) == whole.encode(text, add_special_tokens=False).ids

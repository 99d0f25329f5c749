"""Every corpus job and the whole pipeline over small made-up tables with odd rows."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobmarket.llm import jobs

# Made-up insults and filler words.
RUDE = ["grumbolt", "snarfwit", "dolkhead"]
WORDS = {"en": ["river", "stone", "walks", "under", "seven", "lamps"], "fi": ["kala", "vesi", "talo", "joki", "metsä", "kivi"]}
DOCUMENTS = "doc_id long, text string, lang string, source string, url string"


def made_documents(n: int) -> tuple[list, list]:
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(n):
        lang = "en" if i % 2 else "fi"
        words = [f"{rng.choice(WORDS[lang])}{rng.choice(['', '', 's', 'x'])}" for _ in range(rng.randint(60, 160))]
        if i % 5 == 0:
            words[rng.randrange(60)] = rng.choice(RUDE)
        rows.append((i, " ".join(words), lang, ["hot", "hot", "a", None][i % 4], None))
        labels.append((i, int(i % 5 == 0)))
    rows += [(n, None, None, None, None), (n + 1, "", "en", "a", "u"), (n + 2, "½ ²", None, "b", "u"), (n + 3, rows[1][1], "en", "hot", "u")]
    return rows, labels + [(n + 9, 1), (1, None)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root, empty = str(tmp_path_factory.mktemp("corpus")), str(tmp_path_factory.mktemp("empty"))
    rows, labels = made_documents(400)
    rng = random.Random(4)
    vectors = [(i, [rng.gauss(0, 1) for _ in range(8 if i % 7 else 4)]) for i in range(300)] + [(300, None)]
    made = {
        "documents": spark.createDataFrame(rows, DOCUMENTS),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "embeddings": spark.createDataFrame(vectors, "vec_id long, embedding array<double>"),
        "benchmark": spark.createDataFrame([(1, "river stone"), (2, None), (3, "?")], "item_id long, text string"),
    }
    for name, df in made.items():
        df.write.parquet(f"{root}/{name}.parquet")
        df.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return root, empty, rows


PER_DOCUMENT = {
    jobs.score_toxicity: ["doc_id", "held_out", "score", "predicted"],
    jobs.mix_documents: ["doc_id", "size", "source_size", "target", "taken"],
    jobs.find_secrets: ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
    jobs.check_quality: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    jobs.deduplicate_lines: ["doc_id", "text"],
    jobs.find_near_duplicates: ["doc_id", "fingerprint", "component_id"],
    jobs.shard_documents: ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"],
    jobs.identify_language: ["doc_id", "held_out", "lang_pred", "score"],
}


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda job: job.__name__)
def test_every_document_has_one_row(spark, tables, job):
    root, empty, rows = tables
    out = job(spark, root)
    assert out.columns[: len(PER_DOCUMENT[job])] == PER_DOCUMENT[job]
    assert sorted(r.doc_id for r in out.select("doc_id").collect()) == [r[0] for r in rows]
    assert job(spark, empty).count() == 0


def test_held_out_documents_are_judged_well(spark, tables):
    root, _, rows = tables
    toxic = {r.doc_id: r for r in jobs.score_toxicity(spark, root).collect()}
    named = {r.doc_id: r for r in jobs.identify_language(spark, root).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in toxic.items())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in named.items())
    unseen = [r for i, r in toxic.items() if r.held_out and i < 400]
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in unseen) >= 0.9 * len(unseen)
    assert all(named[i].lang_pred == ("en" if i % 2 else "fi") for i in range(400))
    assert [named[i].lang_pred for i in (400, 401, 402)] == ["und"] * 3


def test_searches_and_packing_of_odd_and_empty_tables(spark, tables):
    root, empty, rows = tables
    assert {r.query_id for r in jobs.search_neighbours(spark, root).collect()} == {0, 50, 100, 150, 200, 250}
    assert {r.item_id for r in jobs.search_documents(spark, root).collect()} == {1}
    assert {r.doc_id for r in jobs.pack_sequences(spark, root).collect()} == {r[0] for r in rows}
    for job in (jobs.search_neighbours, jobs.search_documents, jobs.pack_sequences):
        assert job(spark, empty).count() == 0


def test_stages_keep_columns_and_clean_documents(spark, tables):
    root, empty, rows = tables
    docs = jobs.read(spark, root, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert out.columns == docs.columns, name
        assert stage(spark, docs.limit(0), root).count() == 0, name
    clean = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, root).collect()}
    assert sum(i in clean for i in range(400) if i % 5) >= 310 and sum(i in clean for i in range(0, 400, 5)) <= 8
    once = corpus_pipeline.drop_near_duplicates(spark, docs.union(docs), root)
    assert once.groupBy("doc_id").count().where("count > 1").isEmpty() and once.where("doc_id in (1, 403)").count() == 1


def test_pipeline_packs_what_is_left(spark, tables):
    root, _, _ = tables
    packed = corpus_pipeline.run(spark, root)
    toxic = packed.where((F.col("doc_id") < 400) & (F.col("doc_id") % 5 == 0)).select("doc_id").distinct().count()
    assert packed.count() > 100 and toxic <= 8

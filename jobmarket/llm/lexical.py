"""Ranked lexical search: the documents that share the weightiest words with a query.

``index_documents`` turns a corpus into segments of bounded size.  A segment
lists, for each of its terms, the documents that hold it and how often.

``search`` scores whole segments at a time and never compares a query with a
document that cannot be among its best.  Every list has a greatest impact.
For the longest lists of a segment, joint maxima of term pairs are computed
once and serve all queries: two common words are rarely both at their best in
one document, so a pair's bound is tighter than the sum of its terms' bounds.
A query reads its strongest lists in full.  Once the bounds of all other lists
together stay below its k-th best score so far, only documents seen by then
can win, and the other lists are merely looked up for them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.storage import stored
from jobmarket.operators.relational import top_k_per_group

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lowered.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
FOLD = bytes.maketrans(SEPARATORS + bytes(range(65, 91)), b" " * len(SEPARATORS) + bytes(range(97, 123)))
# A segment ends with the document that brings it to this many terms.
SEGMENT_TERMS = 1 << 21
# Pair bounds are kept for this many of a segment's longest lists.
PAIRED = 32
# So many queries are answered together.
QUERY_BLOCK = 1000
# A vocabulary of up to this many query terms is sent to every executor; a longer one is shuffled.
SMALL_VOCABULARY = 200_000

INDEX_SCHEMA = pa.schema([
    ("segment", pa.int64()), ("term", pa.string()), ("holders", pa.int64()), ("terms", pa.int64()),
    ("docs", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())), ("ids", pa.list_(pa.int64()))])
INDEX_DDL = "segment long, term string, holders long, terms long, docs array<int>, counts array<int>, ids array<long>"


class Index(NamedTuple):
    """``lists`` has a row per segment and term, and one without a term for the segment's documents."""

    lists: DataFrame
    documents: int
    terms: int


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8; none for a null text."""
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


def segment_lists(segment: int, ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
    """Index rows of one segment; its documents are numbered in the order of ``ids``."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    lengths = np.array([len(t) for t in texts], np.int32)
    found = np.fromiter((numbers[w] for t in texts for w in t), np.int64, int(lengths.sum()))
    both, times = np.unique(found * len(ids) + np.repeat(np.arange(len(ids)), lengths), return_counts=True)
    docs = (both % len(ids)).astype(np.int32)
    starts = np.searchsorted(both, np.arange(len(numbers) + 1) * len(ids))
    n = len(numbers) + 1
    # The first row lists the documents: their lengths as counts, and their ids.
    ends = np.append([0, 0], starts[1:] + 0).astype(np.int32)
    columns = [
        pa.array(np.full(n, segment)),
        pa.array([None, *(w.decode("utf-8", "replace") for w in numbers)], pa.string()),
        pa.array(np.append(len(ids), np.diff(starts))),
        pa.array(np.append(lengths.sum(), np.zeros(n - 1, np.int64)), pa.int64()),
        pa.ListArray.from_arrays(ends, docs),
        pa.ListArray.from_arrays(np.append(0, starts + len(ids)).astype(np.int32), np.concatenate([lengths, times.astype(np.int32)])),
        pa.ListArray.from_arrays(np.append(0, np.full(n, len(ids))).astype(np.int32), np.array(ids, np.int64)),
    ]
    return pa.RecordBatch.from_arrays(columns, schema=INDEX_SCHEMA)


def index_documents(docs: DataFrame) -> Index:
    """Index of ``docs(doc_id, text)``, stored in the shared folder.

    Null texts and texts without terms are not in it; rows that repeat an id
    are documents of their own.  Other columns are ignored.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = count(TaskContext.get().partitionId() << 24)
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                terms = terms_of(text.as_py())
                if terms:
                    ids.append(doc_id)
                    texts.append(terms)
                    size += len(terms)
                if size >= SEGMENT_TERMS:
                    yield segment_lists(next(segments), ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield segment_lists(next(segments), ids, texts)

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, INDEX_DDL)
    lists = stored(rows, "lexical-index")
    totals = lists.where("term is null").agg(F.sum("holders"), F.sum("terms")).first()
    return Index(lists, totals[0] or 0, totals[1] or 0)


class Lists:
    """The lists of one segment with their impacts, greatest impacts and pair bounds."""

    def __init__(self, size: int, docs: list[np.ndarray], impacts: list[np.ndarray]):
        self.size, self.docs, self.impacts = size, docs, impacts
        self.best = [int(i.max()) for i in impacts]
        longest = sorted(range(len(docs)), key=lambda t: -len(docs[t]))[:PAIRED]
        dense = np.zeros((len(longest), size), np.int64)
        for row, t in enumerate(longest):
            dense[row, docs[t]] = impacts[t]
        self.joint = {}
        for row, t in enumerate(longest[:-1]):
            # Documents with only one of the two count as well, so this bounds every document.
            for u, most in zip(longest[row + 1 :], (dense[row] + dense[row + 1 :]).max(1).tolist()):
                self.joint[t, u] = self.joint[u, t] = most

    def pair_bound(self, t: int, u: int, times_t: int, times_u: int) -> int:
        """Most that two terms, repeated as in the query, add to one document."""
        shared = min(times_t, times_u)
        joint = self.joint.get((t, u), self.best[t] + self.best[u])
        return shared * joint + (times_t - shared) * self.best[t] + (times_u - shared) * self.best[u]

    def rest_bounds(self, terms: list[int], times: list[int]) -> list[int]:
        """For each position, the most that the terms from there on add to one document."""
        rest = [0] * (len(terms) + 1)
        for i in range(len(terms) - 1, -1, -1):
            rest[i] = rest[i + 1] + times[i] * self.best[terms[i]]
            if i + 1 < len(terms):
                rest[i] = min(rest[i], rest[i + 2] + self.pair_bound(terms[i], terms[i + 1], times[i], times[i + 1]))
        return rest

    def top(self, terms: list[int], times: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the k best, with their exact scores; all with the k-th score are there."""
        order = sorted(range(len(terms)), key=lambda i: -times[i] * self.best[terms[i]])
        terms, times = [terms[i] for i in order], [times[i] for i in order]
        rest, scores, sure, at = self.rest_bounds(terms, times), np.zeros(self.size, np.int64), 0, 0
        kth = lambda s: int(np.partition(s, len(s) - k)[len(s) - k]) if len(s) > k else 0
        while at < len(terms) and rest[at] >= sure:
            scores[self.docs[terms[at]]] += times[at] * self.impacts[terms[at]]
            at += 1
            sure = kth(scores)
        docs = np.flatnonzero((scores > 0) & (scores + rest[at] >= sure))
        scores = scores[docs]
        for i in range(at, len(terms)):
            listed = self.docs[terms[i]]
            place = np.minimum(np.searchsorted(listed, docs), len(listed) - 1)
            scores = scores + np.where(listed[place] == docs, times[i] * self.impacts[terms[i]][place], 0)
            left = scores + rest[i + 1] >= kth(scores)
            docs, scores = docs[left], scores[left]
        return docs, scores


def impacts_of(counts: np.ndarray, lengths: np.ndarray, weight: int, index_docs: int, index_terms: int) -> np.ndarray:
    """What a term adds to the scores of documents that hold it ``counts`` times, in whole numbers."""
    norm = 75 + 25 * lengths.astype(np.int64) * index_docs // index_terms
    return weight * (1_000_000_000 * counts.astype(np.int64) // (1000 * counts.astype(np.int64) + 12 * norm))


def search(index: Index, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents of every query: ``item_id, rank, doc_id, score``.

    ``queries(item_id, text)``: rows that repeat both are one query.  A term
    counts as often as the query repeats it.  Only scores above 0 are
    returned, the highest first, equal ones by ascending ``doc_id``; a query
    without terms, or whose terms no document holds, has no rows.
    """
    documents, total = index.documents, index.terms
    if not documents:
        return queries.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [w.decode("utf-8", "replace") for w in terms_of(t)])

    asked = queries.select("item_id", "text").distinct().withColumn("query", F.xxhash64("item_id", "text"))
    asked = stored(asked.select("query", "item_id", split("text").alias("terms")), "queries")
    blocks = asked.count() // QUERY_BLOCK + 1
    words = asked.select("query", F.explode("terms").alias("term")).groupBy("query", "term").agg(F.count(F.lit(1)).alias("times"))
    vocabulary = words.groupBy(F.pmod("query", F.lit(blocks)).alias("block"), "term").agg(
        F.collect_list(F.struct("query", "times")).alias("askers"))
    vocabulary = stored(vocabulary, "query-terms")
    small = vocabulary.count() <= SMALL_VOCABULARY
    near = F.broadcast if small else (lambda df: df)
    holders = index.lists.select("term", "holders").join(near(vocabulary.select("term").distinct()), "term").groupBy("term").agg(
        F.sum("holders").alias("holders"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("holders") + 1))).cast("long")
    weighted = vocabulary.join(holders.select("term", weight.alias("weight")), "term")
    lists = index.lists.where("term is not null").select("segment", "term", "docs", "counts").join(near(weighted), "term").select(
        "segment", "block", "weight", "docs", "counts", F.col("askers.query").alias("askers"), F.col("askers.times").alias("times"))
    # Every block of queries needs each segment's document lengths and ids.
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    lengths = index.lists.where("term is null").select(
        "segment", every, F.lit(None).cast("long").alias("weight"), "docs", "counts", F.col("ids").alias("askers"), F.lit(None).cast("array<long>").alias("times"))

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        head = rows["weight"].isna()
        own, terms = rows[head].iloc[0], rows[~head]
        sizes, ids = np.asarray(own["counts"]), np.asarray(own["askers"])
        impacts = [impacts_of(np.asarray(c), sizes[d], int(w), documents, total) for c, d, w in zip(terms["counts"], terms["docs"], terms["weight"])]
        if not impacts:
            return pd.DataFrame({"query": [], "doc_id": [], "score": []})
        lists = Lists(len(ids), [np.asarray(d) for d in terms["docs"]], impacts)
        asks = defaultdict(lambda: ([], []))
        for term, (askers, times) in enumerate(zip(terms["askers"], terms["times"])):
            for query, n in zip(askers, times):
                asks[query][0].append(term)
                asks[query][1].append(int(n))
        found = []
        for query, (query_terms, times) in asks.items():
            docs, scores = lists.top(query_terms, times, k)
            best = np.lexsort((ids[docs], -scores))[:k]
            found.append(pd.DataFrame({"query": query, "doc_id": ids[docs[best]], "score": scores[best]}))
        return pd.concat(found)

    best = lists.unionByName(lengths).groupBy("segment", "block").applyInPandas(answer, "query long, doc_id long, score long")
    ranked = top_k_per_group(best.where("score > 0"), ["query"], [F.desc("score"), F.asc("doc_id")], k)
    return ranked.join(asked.select("query", "item_id"), "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")

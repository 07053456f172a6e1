"""Ranked lexical search: the best documents for each query text, by exact integer scores.

A score is the inner product of a query's term weights and a document's impact vector. Only
terms that a query has can add to it, so documents are kept as vectors over these alone. Each
task orders its vectors by length and cuts them into buckets:

* a bucket whose longest vector can't reach the query's threshold is skipped (Cauchy-Schwarz);
* inside a bucket, the largest impact of each coordinate bounds what the common terms can still
  add, so only documents that hold enough of the rare ones are looked at;
* what is left is scored again in 64-bit integers.

The threshold of a query is the lowest score among the best found so far. A first round over
the longest vectors of every task sets it for all, so the second sends little beyond the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read, saved
from .words import ALPHANUMERIC, slices, split_words

TOP = 50
#: Query terms that are sent to every task at once (some 30 bytes each); more queries go in turns.
BLOCK_TERMS = 1_000_000
#: Vectors of the first, longest bucket; each further one holds twice as many.
FIRST_BUCKET = 256
#: Entries of vectors that a task searches at a time.
HELD_ENTRIES = 4_000_000

_COUNTED = "doc_id long, n long, terms array<int>, times array<long>, holders array<long>"


@dataclass
class _Queries:
    """Distinct terms of each query, as rows of a sparse matrix over ``vocabulary``."""

    ids: list
    vocabulary: np.ndarray  # sorted word hashes
    first: np.ndarray  # where each query's terms begin; one more entry closes the last
    terms: np.ndarray  # numbers of the terms in the vocabulary


def _query_blocks(queries: DataFrame):
    """The queries in blocks of bounded size, one at a time on the driver."""
    def words(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                split = split_words(part.column("text"), ALPHANUMERIC, lower=True)
                cells = [np.unique(split.hash[a:b]).view(np.int64) for a, b in zip(split.first, split.first[1:])]
                yield pa.RecordBatch.from_arrays([part.column("item_id"), pa.array(cells, pa.list_(pa.int64()))], ["item_id", "words"])

    texts = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(words, "item_id long, words array<long>")
    one_each = texts.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_set("words"))).alias("words")).where(F.size("words") > 0)
    total = one_each.agg(F.sum(F.size("words"))).first()[0] or 0
    n_blocks = -(-total // BLOCK_TERMS)
    for k in range(n_blocks):
        rows = one_each.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == k).toArrow()
        found = [np.array(w.as_py(), np.int64).view(np.uint64) for w in rows["words"]]
        if found:
            vocabulary, terms = np.unique(np.concatenate(found), return_inverse=True)
            yield _Queries(rows["item_id"].to_pylist(), vocabulary, np.cumsum([0, *map(len, found)]), terms)


def _vectors(block):
    """How often each text has each query term; at the end, how many texts of the task have it."""
    def run(batches):
        known = block.value
        size = len(known)
        holders = np.zeros(size, np.int64)
        names = ["doc_id", "n", "terms", "times", "holders"]
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), ALPHANUMERIC, lower=True)
                slot = np.minimum(np.searchsorted(known, words.hash), size - 1)
                hit = np.flatnonzero(known[slot] == words.hash)
                text = np.searchsorted(words.first, hit, "right") - 1
                entry, times = np.unique(text * size + slot[hit], return_counts=True)
                terms = entry % size
                holders += np.bincount(terms, minlength=size)
                offsets = pa.array(np.searchsorted(entry // size, np.arange(part.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.counts(), pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64())), pa.nulls(part.num_rows, pa.list_(pa.int64()))], names)
        nothing = [pa.nulls(1, t) for t in (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([*nothing, pa.array([holders], pa.list_(pa.int64()))], names)
    return run


@dataclass
class _Best:
    """The best documents that a task has found for one query, best first."""

    score: np.ndarray
    doc: np.ndarray
    known: np.ndarray  # whether the document has an id

    def add(self, score, doc, known, top: int) -> "_Best":
        score, doc, known = (np.concatenate(x) for x in ((self.score, score), (self.doc, doc), (self.known, known)))
        order = np.lexsort((doc, ~known, -score))[:top]
        return _Best(score[order], doc[order], known[order])


class _Bucket:
    """Impact vectors of similar length, by document and by term."""

    def __init__(self, rows: np.ndarray, first: np.ndarray, terms: np.ndarray, impact: np.ndarray, length: np.ndarray, size: int):
        counts = first[rows + 1] - first[rows]
        self.first = np.concatenate(([0], np.cumsum(counts)))
        at = np.repeat(first[rows] - self.first[:-1], counts) + np.arange(self.first[-1])
        self.rows, self.terms, self.impact = rows, terms[at], impact[at]
        self.longest = float(length[rows[0]])
        order = np.argsort(self.terms, kind="stable")
        self.holder, self.by_term = np.repeat(np.arange(len(rows)), counts)[order], self.impact[order]
        self.edge = np.searchsorted(self.terms[order], np.arange(size + 1))
        self.largest = np.zeros(size, np.int64)  # impact of each term in this bucket
        np.maximum.at(self.largest, self.terms, self.impact)

    def reach(self, terms: np.ndarray, weight: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may score ``least`` or more for a query, and their exact scores."""
        w = weight[terms]
        if math.sqrt(float(w.sum())) * self.longest * (1 + 1e-9) < least:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        terms = terms[np.argsort(-w, kind="stable")]
        adds = weight[terms] * self.largest[terms]
        rest = np.append(np.cumsum(adds[::-1])[::-1], 0)  # what the terms from here on can add at most
        needed = int(np.argmax(rest < least))
        rare = terms[:needed]
        n = self.edge[rare + 1] - self.edge[rare]
        at = np.repeat(self.edge[rare] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(int(n.sum()))
        so_far = np.bincount(self.holder[at], self.by_term[at] * np.repeat(weight[rare], n), minlength=len(self.rows))
        near = np.flatnonzero((so_far > 0) & ((so_far + rest[needed]) * (1 + 1e-9) >= least))
        asked = np.zeros(len(weight), np.int64)
        asked[terms] = weight[terms]
        counts = self.first[near + 1] - self.first[near]
        begin = np.concatenate(([0], np.cumsum(counts)))
        at = np.repeat(self.first[near] - begin[:-1], counts) + np.arange(begin[-1])
        score = np.add.reduceat(asked[self.terms[at]] * self.impact[at], begin[:-1]) if len(near) else counts
        return near[score >= least], score[score >= least]


def _search(block, stats, top: int, longest_only: bool):
    """Each query's best documents of the task, with ``longest_only`` those of its first bucket."""
    def run(batches):
        queries, (weight, n_docs, n_terms, floor) = block.value, stats.value
        best = [_Best(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)) for _ in queries.ids]

        def search(held):
            column = lambda name: pa.chunked_array([b.column(name) for b in held]).combine_chunks()
            doc, n, lists, times = column("doc_id"), column("n").to_pylist(), column("terms"), column("times").flatten().to_numpy()
            first = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))))
            terms = lists.flatten().to_numpy()
            norm = np.array([50 + 50 * k * n_docs // n_terms for k in n], np.int64)  # grows with a text's length
            impact = 1_000_000_000 * times // (1000 * times + 20 * np.repeat(norm, np.diff(first)))
            square = np.concatenate(([0.0], np.cumsum(weight[terms] * impact.astype(float) ** 2)))
            length = np.sqrt(np.maximum(square[first[1:]] - square[first[:-1]], 0) + square[-1] * 1e-12)
            order = np.argsort(-length, kind="stable")
            known = doc.is_valid().to_numpy(zero_copy_only=False)
            ids = doc.fill_null(0).to_numpy()
            begin, size = 0, FIRST_BUCKET
            while begin < len(order):
                bucket = _Bucket(order[begin : begin + size], first, terms, impact, length, len(weight))
                for q, found in enumerate(best):
                    least = max(1, int(floor[q]), int(found.score[top - 1]) if len(found.score) >= top else 0)
                    near, score = bucket.reach(queries.terms[queries.first[q] : queries.first[q + 1]], weight, least)
                    if len(near):
                        rows = bucket.rows[near]
                        best[q] = found.add(score, ids[rows], known[rows], top)
                if longest_only:
                    return
                begin, size = begin + size, size * 2

        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += len(batch.column("terms").flatten())
            if entries > HELD_ENTRIES:
                search(held)
                held, entries = [], 0
                if longest_only:
                    break
        if held:
            search(held)
        for q, found in enumerate(best):
            if len(found.score):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([q] * len(found.score), pa.int32()), pa.array(found.doc, mask=~found.known), pa.array(found.score)],
                    ["query", "doc_id", "score"])
    return run


def _ranked(found: DataFrame, top: int) -> DataFrame:
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)


def best_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores for each query: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other columns are
    ignored. Terms are runs of letters and digits, lower-cased (A-Z). A term weighs more the fewer
    documents hold it, and adds more the more often a document has it for its length. A query's
    terms count once each. Equal scores rank by ascending ``doc_id``; only scores above 0 count.

    Null and empty texts hold no terms: as documents they are never found, as queries they find
    nothing. Repeated documents rank each, those without an id last among equals. Rows of one ``item_id``
    make one query. Without documents or queries there are no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    empty = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    out = None
    for queries_now in _query_blocks(queries):
        block = spark.sparkContext.broadcast(queries_now)
        vocabulary = spark.sparkContext.broadcast(queries_now.vocabulary)
        both = saved(docs.mapInArrow(_vectors(vocabulary), _COUNTED), "term-vectors")
        size = both.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms"), F.count("holders").alias("tasks")).first()
        if not size.docs:
            return empty
        holders = both.where("holders is not null").select(F.posexplode("holders").alias("term", "n")).groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        weight = np.zeros(len(queries_now.vocabulary), np.int64)
        weight[holders["term"].to_numpy()] = [
            math.floor(1000 * math.log((2 * size.docs + 2) / (2 * n + 1))) for n in holders["n"].to_pylist()]

        vectors = both.where(F.size("terms") > 0).select("doc_id", "n", "terms", "times")
        search = lambda floor, n, first: vectors.mapInArrow(
            _search(block, spark.sparkContext.broadcast((weight, size.docs, size.terms, floor)), n, first), "query int, doc_id long, score long")
        floor = np.zeros(len(queries_now.ids), np.int64)
        share = max(2, -(-4 * top // size.tasks))  # scores that each task adds to the first round
        for row in _ranked(search(floor, min(top, share), True), top).where(F.col("rank") == top).collect():
            floor[row.query] = row.score
        names = spark.createDataFrame(list(enumerate(queries_now.ids)), "query int, item_id long")
        found = _ranked(search(floor, top, False), top).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.union(found)
    return empty if out is None else out


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents nearest to every benchmark item, to look for leaks that are not verbatim."""
    return best_documents(read(spark, root, "documents"), read(spark, root, "benchmark"))

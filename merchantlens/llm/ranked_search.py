"""Ranked lexical search: the best documents for each of many queries, exactly.

A first pass over the documents keeps, for each of them, its length and how often it holds
each term that some query asks for.  Document frequencies and the average length follow from this table.

A second pass reads the table in segments of neighbouring documents.  Each segment gets a posting list per
term with the impact that the term has on each document's score, and a sparse table that finds the
largest impact in any range of a list with two look-ups.  A search starts with one interval that spans the
segment.  The sum of the largest impacts within an interval bounds the score of all its documents.  The intervals with the
highest bounds are opened first: the document with the largest single impact is scored, and what lies to its left and
right becomes two smaller intervals.  The search ends when no bound reaches the worst of the best documents
so far, which are carried over from one segment of a task to the next.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchantlens.llm.byte_blocks import BLOCK_BYTES, LOWER, Tokens, blocks, utf8_bytes
from merchantlens.llm.steps import written

TERM_BYTES = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
# Terms of all queries that one pass over the documents serves: 16 bytes each in every task.
TERMS_PER_PASS = 1_000_000
POSTINGS_PER_SEGMENT = 1_000_000
INTERVALS_AT_ONCE = 64
NO_ID = (1 << 63) - 1


def _whole_term_pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """``(first row, end row, first byte, end byte)`` of blocks; long rows are cut between terms."""
    for first, end in blocks(offsets):
        low, high = int(offsets[first]), int(offsets[end])
        size = 4 * BLOCK_BYTES
        while high - low > size:
            gaps = np.flatnonzero(~TERM_BYTES[data[low : low + size]])
            if len(gaps):
                yield first, end, low, low + int(gaps[-1]) + 1
                low += int(gaps[-1]) + 1
                size = 4 * BLOCK_BYTES
            else:
                size *= 2
        yield first, end, low, high


def term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(row, hash)`` of every term, block by block: runs of digits, letters and characters beyond ASCII, A-Z in lower case."""
    data, offsets = utf8_bytes(texts)
    for first, end, low, high in _whole_term_pieces(data, offsets):
        begins = np.maximum(offsets[first:end], low) - low
        ends = np.minimum(offsets[first + 1 : end + 1], high) - low
        if high > low:
            terms = Tokens(LOWER[data[low:high]], begins, ends, TERM_BYTES)
            yield terms.row + first, terms.hashes()


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64)), *term_hashes(batch.column("text"))]
        rows, hashes = (np.concatenate(part) for part in zip(*found))
        yield pa.RecordBatch.from_arrays(
            [batch.column("item").take(pa.array(rows)), pa.array(hashes.view(np.int64))], ["item", "term"]
        )


def _document_terms(vocabulary):
    """Each document's number of terms, and the queries' terms in it with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            sizes = np.zeros(len(batch), np.int64)
            keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for rows, hashes in term_hashes(batch.column("text")):
                sizes += np.bincount(rows, minlength=len(batch))
                at = np.searchsorted(known, hashes)
                at[at == len(known)] = 0
                hit = known[at] == hashes
                key, n = np.unique(rows[hit] * len(known) + at[hit], return_counts=True)
                keys.append(key)
                times.append(n)
            # A long document comes in several blocks, whose counts are added up here.
            key, part = np.unique(np.concatenate(keys), return_inverse=True)
            n = np.bincount(part, np.concatenate(times), minlength=len(key)).astype(np.int64)
            ends = np.searchsorted(key, np.arange(len(batch) + 1) * len(known)).astype(np.int32)
            terms = pa.ListArray.from_arrays(pa.array(ends), pa.array((key % len(known)).astype(np.int32)))
            counts = pa.ListArray.from_arrays(pa.array(ends), pa.array(n))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), terms, counts], ["id", "size", "terms", "counts"]
            )

    return count


@dataclass
class Queries:
    """The queries of one pass: their terms as positions in the vocabulary, and every term's weight."""

    terms: list[np.ndarray]
    weights: np.ndarray
    documents: int
    all_terms: int


class Segment:
    """Posting lists of some documents, with a range-maximum table over their impacts."""

    def __init__(self, size: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray, queries: Queries):
        self.documents = len(size)
        document = np.repeat(np.arange(len(size)), np.diff(ends))
        order = np.lexsort((document, terms))
        document, terms, counts = document[order], terms[order].astype(np.int64), counts[order]
        self.document = document
        self.place = terms * self.documents + document
        norm = 10 + (90 * size * queries.documents) // max(queries.all_terms, 1)
        self.impact = queries.weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * norm[document]))
        longest = int(np.bincount(terms).max()) if len(terms) else 1
        self.largest = np.zeros((longest.bit_length(), len(terms) + 1), np.int32)
        self.largest[0, :-1] = np.arange(len(terms))
        for level in range(1, len(self.largest)):
            half = 1 << (level - 1)
            left, right = self.largest[level - 1, : -2 * half], self.largest[level - 1, half:-half]
            self.largest[level, : len(left)] = np.where(self.impact[left] >= self.impact[right], left, right)
        self.impact = np.append(self.impact, 0)
        self.document = np.append(self.document, self.documents)

    def maxima(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The posting with the largest impact in each range of postings; the empty last posting for an empty range."""
        level = np.frexp(np.maximum(high - low, 1).astype(np.float64))[1] - 1
        empty = high <= low
        low, last = np.where(empty, 0, low), np.where(empty, 0, high - (1 << level))
        left, right = self.largest[level, low], self.largest[level, last]
        return np.where(empty, len(self.impact) - 1, np.where(self.impact[left] >= self.impact[right], left, right))

    def search(self, terms: np.ndarray, best: list[tuple[int, int]], ids: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best ``(-score, id)`` of ``best`` and this segment's documents; ``ids`` ascend."""
        base = terms.astype(np.int64) * self.documents
        low = np.searchsorted(self.place, base)[None, :]
        high = np.searchsorted(self.place, base + self.documents)[None, :]
        kept = (high > low)[0]
        base, low, high = base[kept], low[:, kept], high[:, kept]
        if not len(base):
            return best
        top = self.maxima(low, high)
        bound, begin = self.impact[top].sum(axis=1), np.zeros(1, np.int64)
        while True:
            # A document with the score of the worst kept one displaces it only by a smaller id.
            least, worst = (-best[-1][0], best[-1][1]) if len(best) == k else (0, NO_ID)
            alive = np.flatnonzero((bound > least) | ((bound == least) & (least > 0) & (ids[begin] < worst)))
            if not len(alive):
                return best
            first = alive[np.lexsort((begin[alive], -bound[alive]))] if len(alive) > 1 else alive
            chosen, rest = first[:INTERVALS_AT_ONCE], first[INTERVALS_AT_ONCE:]
            lows, highs, tops = low[chosen], high[chosen], top[chosen]
            widest = self.impact[tops].argmax(axis=1)
            document = self.document[tops[np.arange(len(chosen)), widest]]
            at = np.searchsorted(self.place, base[None, :] + document[:, None])
            holds = (at < highs) & (self.document[at] == document[:, None])
            scores = (self.impact[at] * holds).sum(axis=1)
            found = zip((-scores).tolist(), ids[document].tolist())
            best = sorted([*best, *(pair for pair in found if pair[0] < 0)])[:k]

            low = np.concatenate([low[rest], lows, at + holds])
            high = np.concatenate([high[rest], at, highs])
            top = np.concatenate([top[rest], self.maxima(low[len(rest) :], high[len(rest) :])])
            bound = np.concatenate([bound[rest], self.impact[top[len(rest) :]].sum(axis=1)])
            begin = np.concatenate([begin[rest], begin[chosen], np.minimum(document + 1, self.documents - 1)])


def _best_documents(shared, k: int):
    """The best documents of a task for every query of the pass."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries.terms]
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column("id")))
            ids, size = batch.column("id").to_numpy(), batch.column("size").to_numpy()
            ends = batch.column("terms").offsets.to_numpy().astype(np.int64)
            terms, counts = batch.column("terms").flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
            ends -= ends[0]
            for a, b in blocks(ends, POSTINGS_PER_SEGMENT):
                part = slice(ends[a], ends[b])
                segment = Segment(size[a:b], ends[a : b + 1], terms[part], counts[part], queries)
                for i, asked in enumerate(queries.terms):
                    best[i] = segment.search(asked, best[i], ids[a:b], k)
        rows = [(i, -score, key) for i, pairs in enumerate(best) for score, key in pairs]
        columns = np.array(rows, np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.T], ["query", "score", "id"])

    return search


def best_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, *, key: str = "doc_id", text: str = "text", item: str = "item_id", query: str = "text"
) -> DataFrame:
    """``item``, ``rank``, ``key`` and ``score``: the ``k`` documents with the highest score above 0 for each item.

    Terms are runs of digits, letters and characters beyond ASCII; only A-Z are lower-cased.  A term held by ``df`` of ``N``
    documents weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``, and its impact saturates with its count in the
    document, the sooner the shorter the document is.  All sums are whole numbers, so scores and ranks are exact.

    ``key`` is a whole number; equal scores go by ascending ``key``, null last.  Repeated documents are ranked each for itself.  Null
    and empty texts hold no term.  Rows with the same ``item`` (null is one) make up one query; items without a
    document that shares a term have no row.  Other columns are ignored.  Queries with more than ``TERMS_PER_PASS`` terms in all are served in several passes.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(item).alias("item"), F.col(query).alias("text"))
    item_type = asked.schema["item"].dataType.simpleString()
    terms = asked.mapInArrow(_query_terms, f"item {item_type}, term long").distinct()
    terms = written(terms, "query-terms")
    passes = terms.count() // TERMS_PER_PASS + 1
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).alias("text"))

    found = None
    for nth in range(passes):
        part = terms.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == nth).groupBy("item").agg(F.collect_list("term").alias("terms"))
        rows = part.collect()
        vocabulary = np.unique(np.array([t for row in rows for t in row.terms], np.int64).view(np.uint64))
        if not len(vocabulary):
            continue
        counted = texts.mapInArrow(
            _document_terms(spark.sparkContext.broadcast(vocabulary)), "id long, size long, terms array<int>, counts array<long>"
        )
        counted = written(counted.where("size > 0"), "document-terms")
        documents, all_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
        weights = np.zeros(len(vocabulary), np.int64)
        for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
        positions = [np.searchsorted(vocabulary, np.array(row.terms, np.int64).view(np.uint64)) for row in rows]
        shared = spark.sparkContext.broadcast(Queries(positions, weights, documents, all_terms))
        best = counted.mapInArrow(_best_documents(shared, k), "query long, score long, id long")
        names = spark.createDataFrame([(i, row["item"]) for i, row in enumerate(rows)], f"query long, item {item_type}")
        best = best.join(names, "query").drop("query")
        found = best if found is None else found.union(best)
    if found is None:
        found = spark.createDataFrame([], f"score long, id long, item {item_type}")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        F.col("item").alias(item), "rank", F.when(F.col("id") != NO_ID, F.col("id")).alias(key), F.col("score")
    )

"""Approximate nearest neighbours by beam search over robustly pruned graphs.

Distinct vectors are dealt to shards by a hash, and every shard links its vectors in a directed graph.  A new
vector is placed by a greedy search for itself: all vectors met on the way are proposed as its neighbours.  Pruning takes
the nearest of them and drops those that this one is nearer to than the new vector, by a margin that leaves some long edges;
then the next nearest, until the list is full.  So a few edges lead in every direction.  Neighbours get an edge back under the same rule.

A query walks each shard's graph from its centre with a beam of the nearest vectors met so far.  The cosines of
what the beam ends with are then computed in double precision.

Copies of a vector are one node that remembers its smallest ids, so thousands of copies cost
nothing and cannot fill each other's neighbour lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchantlens.llm.steps import written

# A larger table gets larger shards, since each of them answers every query; the most bounds a task's memory.
LEAST_SHARD = 8_192
MOST_SHARD = 262_144
SHARDS = 256
DEGREE = 64
BEAM = 64
QUERY_BEAM = 96
SLACK = 1.2
STEP = 512
EXPANDED_AT_ONCE = 4
QUERIES_PER_BLOCK = 65_536


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors in double precision; the shorter ones are padded with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(lists.offsets.to_numpy())
    vectors = np.zeros((len(lists), int(sizes.max(initial=1))))
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Graph:
    """A directed graph over unit vectors; ``edges`` holds each vector's neighbours, -1 where there are fewer."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None):
        self.vectors = vectors.astype(np.float32)
        self.centre = int(np.argmax(self.vectors @ self.vectors.mean(axis=0)))
        self.edges = np.full((len(vectors), DEGREE), -1, np.int32) if edges is None else edges
        if edges is None:
            self._link_all()

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """For each query, the nearest vectors met, nearest first, and all vectors whose edges were followed; -1 fills up."""
        near = np.full((len(queries), beam), -1, np.int32)
        like = np.full((len(queries), beam), -np.inf, np.float32)
        done = np.ones((len(queries), beam), bool)
        near[:, 0], like[:, 0], done[:, 0] = self.centre, queries @ self.vectors[self.centre], False
        followed = []
        rows = np.arange(len(queries))
        while len(rows):
            pick = np.argsort(done[rows], axis=1, kind="stable")[:, :EXPANDED_AT_ONCE]
            fresh = ~np.take_along_axis(done[rows], pick, axis=1)
            going = fresh.any(axis=1)
            rows, pick, fresh = rows[going], pick[going], fresh[going]
            if not len(rows):
                break
            at = np.where(fresh, near[rows[:, None], pick], -1)
            done[rows[:, None], pick] = True
            step = np.full((len(queries), EXPANDED_AT_ONCE), -1, np.int32)
            step[rows] = at
            followed.append(step)
            met = np.where(at[:, :, None] >= 0, self.edges[at], -1).reshape(len(rows), -1)
            likeness = np.matmul(self.vectors[met], queries[rows][:, :, None])[:, :, 0]
            likeness[met < 0] = -np.inf
            # The beam comes first, so that of two equal entries the one that may be done stays.
            both = np.concatenate([near[rows], met], axis=1)
            likeness = np.concatenate([like[rows], likeness], axis=1)
            finished = np.concatenate([done[rows], met < 0], axis=1)
            order = np.argsort(both, axis=1, kind="stable")
            ordered = np.take_along_axis(both, order, axis=1)
            again = np.zeros_like(finished)
            np.put_along_axis(again, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], axis=1)
            likeness[again] = -np.inf
            best = np.argsort(-likeness, axis=1, kind="stable")[:, :beam]
            near[rows] = np.take_along_axis(both, best, axis=1)
            like[rows] = np.take_along_axis(likeness, best, axis=1)
            done[rows] = np.take_along_axis(finished, best, axis=1) | np.isneginf(like[rows])
        near[np.isneginf(like)] = -1
        return near, np.concatenate(followed, axis=1)

    def _prune(self, nodes: np.ndarray, proposed: np.ndarray) -> np.ndarray:
        """Up to ``DEGREE`` of the proposed neighbours of each node that lie in different directions."""
        proposed = np.sort(proposed, axis=1)
        bad = (proposed < 0) | (proposed == nodes[:, None])
        bad[:, 1:] |= proposed[:, 1:] == proposed[:, :-1]
        there = self.vectors[proposed]
        away = 1 - np.matmul(there, self.vectors[nodes][:, :, None])[:, :, 0]
        apart = 1 - np.matmul(there, there.transpose(0, 2, 1))
        away[bad] = np.inf
        kept = np.full((len(nodes), DEGREE), -1, np.int32)
        every = np.arange(len(nodes))
        for slot in range(DEGREE):
            nearest = away.argmin(axis=1)
            some = np.isfinite(away[every, nearest])
            if not some.any():
                break
            kept[some, slot] = proposed[every, nearest][some]
            # Squared distances grow with one minus the cosine.
            away[SLACK**2 * apart[every, nearest] <= away] = np.inf
            away[every, nearest] = np.inf
        return kept

    def _link(self, nodes: np.ndarray, proposed: np.ndarray) -> None:
        """Give the nodes their pruned neighbours, and these an edge back."""
        self.edges[nodes] = self._prune(nodes, np.concatenate([proposed, self.edges[nodes]], axis=1))
        ends = self.edges[nodes]
        back, source = ends[ends >= 0], np.repeat(nodes, (ends >= 0).sum(axis=1))
        order = np.argsort(back, kind="stable")
        back, source = back[order], source[order]
        nth = np.arange(len(back)) - np.searchsorted(back, back)
        for turn in range(int(nth.max(initial=-1)) // DEGREE + 1):
            now = nth // DEGREE == turn
            targets, row = np.unique(back[now], return_inverse=True)
            new = np.full((len(targets), int((nth[now] % DEGREE).max()) + 1), -1, np.int32)
            new[row, nth[now] % DEGREE] = source[now]
            for at in range(0, len(targets), STEP):
                part = targets[at : at + STEP]
                self._add(part, new[at : at + STEP])

    def _add(self, nodes: np.ndarray, new: np.ndarray) -> None:
        """Append neighbours where there is room, and prune where there is none."""
        both = np.concatenate([self.edges[nodes], new], axis=1)
        both = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), axis=1)
        ordered = np.sort(both, axis=1)
        repeated = ((ordered[:, 1:] == ordered[:, :-1]) & (ordered[:, 1:] >= 0)).any(axis=1)
        full = repeated | ((both >= 0).sum(axis=1) > DEGREE)
        self.edges[nodes[~full]] = both[~full, :DEGREE]
        if full.any():
            self.edges[nodes[full]] = self._prune(nodes[full], both[full])

    def _link_all(self) -> None:
        """Place the vectors in random order, in steps no larger than what is already there."""
        order = np.random.default_rng(0).permutation(len(self.vectors))
        order = np.concatenate([[self.centre], order[order != self.centre]])
        at = 1
        while at < len(order):
            nodes = order[at : at + min(at, STEP)]
            self._link(nodes, self.search(self.vectors[nodes])[1])
            at += len(nodes)
        self._reach_all()

    def _reach_all(self) -> None:
        """Hang vectors that no path leads to on the nearest ones that can be reached, in lists that grow for them."""
        while True:
            reached = np.zeros(len(self.vectors), bool)
            edge = np.array([self.centre])
            while len(edge):
                reached[edge] = True
                ends = np.unique(self.edges[edge])
                edge = ends[(ends >= 0) & ~reached[np.maximum(ends, 0)]]
            lost = np.flatnonzero(~reached)[:STEP]
            if not len(lost):
                return
            host = self.search(self.vectors[lost])[0][:, 0]
            order = np.argsort(host, kind="stable")
            lost, host = lost[order], host[order]
            nth = np.arange(len(host)) - np.searchsorted(host, host)
            used = (self.edges >= 0).sum(axis=1)
            wide = int((used[host] + nth).max()) + 1
            if wide > self.edges.shape[1]:
                more = np.full((len(self.edges), wide - self.edges.shape[1]), -1, np.int32)
                self.edges = np.concatenate([self.edges, more], axis=1)
            self.edges[host, used[host] + nth] = lost


def _build(rows: pa.Table) -> pa.Table:
    edges = Graph(_matrix(rows.column("vector"))).edges
    sizes = (edges >= 0).sum(axis=1)
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(edges[edges >= 0]))
    return rows.append_column("place", pa.array(np.arange(len(rows), dtype=np.int32))).append_column("edges", lists)


def _nearest(k: int, beam: int):
    """The best ids of one shard for each query of a block."""

    def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
        kinds = [("query", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]
        if not len(shard) or not len(queries):
            return pa.table({name: pa.array([], kind) for name, kind in kinds})
        shard = shard.sort_by("place")
        vectors, asked = _matrix(shard.column("vector")), _matrix(queries.column("vector"))
        width = max(vectors.shape[1], asked.shape[1])
        vectors, asked = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (vectors, asked))
        lists = shard.column("edges").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        edges = np.full((len(shard), int(sizes.max(initial=1))), -1, np.int32)
        edges[np.arange(edges.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
        graph = Graph(vectors, edges)
        ids = shard.column("ids").combine_chunks()
        first, held = ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py(), np.diff(ids.offsets.to_numpy())
        ids, names = ids.flatten().to_numpy(), queries.column("node").to_numpy()
        found = []
        for at in range(0, len(asked), STEP):
            part = asked[at : at + STEP]
            near = graph.search(part.astype(np.float32), beam)[0]
            score = np.einsum("qnd,qd->qn", vectors[near], part)
            score[near < 0] = -np.inf
            least = -np.sort(-score, axis=1)[:, min(k, score.shape[1] - 1)]
            query, place = np.nonzero((score >= least[:, None]) & (near >= 0))
            node = near[query, place]
            times = held[node]
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            members = ids[np.repeat(first[node], times) + nth]
            found.append((np.repeat(names[at + query], times), members, np.repeat(score[query, place], times)))
        return pa.table({name: np.concatenate(part) for (name, _), part in zip(kinds, zip(*found))})

    return search


def graph_index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", copies: int = 6) -> DataFrame:
    """The searchable index of a table of vectors: ``shard``, ``place``, ``node``, ``vector``, ``edges``, ``ids``.

    Every usable vector is in it: those that are null, empty or zero, or hold null or non-finite numbers, are left
    out, and so are null keys.  Equal vectors share a row, whose ``ids`` are the ``copies`` smallest of their keys.
    """
    rows = usable_vectors(vectors, key, vector)
    order = Window.partitionBy("node", "check").orderBy("id")
    few = rows.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= copies)
    distinct = few.groupBy("node", "check").agg(F.first("vector").alias("vector"), F.array_sort(F.collect_list("id")).alias("ids"))
    distinct = written(distinct.drop("check"), "distinct-vectors")
    count = distinct.count()
    size = min(max(LEAST_SHARD, count // SHARDS), MOST_SHARD)
    shards = -(-count // size)
    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(max(shards, 1))).cast("int"))
    schema = "node long, vector array<double>, ids array<long>, shard int, place int, edges array<int>"
    return written(dealt.groupBy("shard").applyInArrow(_build, schema), "vector-graph")


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``id``, ``vector`` in double precision and its hashes ``node`` and ``check``, for vectors that have a direction."""
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.coalesce(F.exists("vector", lambda v: v != 0) & ~bad, F.lit(False)))
    return rows.withColumns({"node": F.xxhash64("vector"), "check": F.hash("vector")})


def nearest_vectors(
    index: DataFrame, queries: DataFrame, k: int = 5, *, key: str = "vec_id", vector: str = "embedding", beam: int = QUERY_BEAM
) -> DataFrame:
    """``query_id``, ``rank``, ``key`` and ``score``: the ``k`` vectors of ``index`` with the largest cosine to each query.

    A query never finds its own key.  Equal scores go by ascending key.  ``index`` must keep at least ``k + 1`` copies.  Queries
    without a usable vector or key have no rows.  Equal queries are searched once.
    """
    asked = written(usable_vectors(queries, key, vector), "vector-queries")
    distinct = asked.groupBy("node").agg(F.first("vector").alias("vector"))
    blocks = asked.count() // QUERIES_PER_BLOCK + 1
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    distinct = distinct.withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), F.lit(blocks)).cast("int"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    placed = index.select("shard", "place", "vector", "edges", "ids", every_block)
    sent = distinct.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = placed.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block"))
    found = found.applyInArrow(_nearest(k, beam), "query long, id long, score double")

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
    best = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("nth", "id", "score"))).alias("best"))
    own = asked.select(F.col("id").alias("query_id"), F.col("node").alias("query")).join(best, "query")
    others = F.slice(F.filter("best", lambda b: b["id"] != F.col("query_id")), 1, k)
    rows = own.select("query_id", F.posexplode(others).alias("rank", "hit"))
    return rows.select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("hit.id").alias(key), F.col("hit.score").alias("score")
    )

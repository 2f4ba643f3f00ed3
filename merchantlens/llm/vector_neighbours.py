"""Near-duplicate vectors by sorted projection passes.

Each pass draws random directions and gives every vector the string of rounded values it has along them.  Sorted by
label and these strings, similar vectors stand close together, and each is compared with a block of neighbours or more, so
the strings need to tell apart only what a block cannot hold, however crowded the place.

A pass tears some pairs apart, the more the larger or denser the label.  So passes with other directions follow in
turns, until a whole turn joins no further groups.  A pair that a pass finds with probability p is then missed
with probability (1 - p) to the power of all passes.

Equal vectors are one row throughout, so thousands of copies cost nothing.  A block returns one link per vector that
joins its groups, not every pair.  All links are counted afterwards, and exactly:
within each component, every vector is compared with every other in blocks, and only
the counts leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlens.llm.components import connected_components
from merchantlens.llm.steps import written

PASSES_PER_TURN = 6
BLOCK = 1024
DIRECTIONS = 32
ROWS_PER_TASK = 20_000
BLOCK_VECTORS = 2048


def _units(rows: pd.Series) -> np.ndarray:
    """Unit vectors in double precision, the shorter ones padded with zeros."""
    width = max(map(len, rows), default=0)
    vectors = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        vectors[i, : len(row)] = row
    vectors /= np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-300)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _sort_keys(seed: int):
    """Projections onto random directions, coarsely rounded and joined in order of direction."""

    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            if not len(rows):
                yield pd.Series([], dtype=object)
                continue
            vectors = _units(rows)
            directions = np.random.default_rng(seed).normal(size=(vectors.shape[1], DIRECTIONS))
            shift = np.random.default_rng(seed + 1).random(DIRECTIONS)
            steps = np.floor(vectors @ directions + shift).clip(-100, 100).astype(np.int8).view(np.uint8) ^ 0x80
            yield pd.Series([row.tobytes() for row in steps])

    return F.pandas_udf(keys, "binary")


def _joined(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """At most one link per group that connects the same groups as all the links ``a`` to ``b``."""
    names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(ends, 2)
    root = np.arange(len(names))
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = least[least]
        if (least == root).all():
            break
        root = least
    hung = np.flatnonzero(root != np.arange(len(names)))
    return pd.DataFrame({"a": names[hung], "b": names[root[hung]]})


def _neighbour_links(least: float, block: int):
    """Links between the groups of sorted vectors, each compared with its own block and the one before it."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            kept = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            while len(kept) >= block:
                yield kept.iloc[:block]
                kept = kept.iloc[block:]
        if kept is not None and len(kept):
            yield kept

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for rows in blocks(batches):
            own = _units(rows["vector"]), rows["label"].to_numpy(), rows["group"].to_numpy()
            for vectors, label, group in [own] if before is None else [own, before]:
                width = min(own[0].shape[1], vectors.shape[1])
                like = own[0][:, :width] @ vectors[:, :width].T >= least
                a, b = np.nonzero(like & (own[1][:, None] == label) & (own[2][:, None] != group))
                yield _joined(own[2][a], group[b])
            before = own

    return links


def _count_links(least: float):
    """Links of the vectors of one block to those of another, from their rows ``(side, node, copies, vector)``."""

    def count(group: pd.DataFrame) -> pd.DataFrame:
        own, other = group[group["own"]], group[group["other"]]
        like = _units(own["vector"]) @ _units(other["vector"]).T >= least
        same = own["node"].to_numpy()[:, None] == other["node"].to_numpy()
        links = (like & ~same) @ other["copies"].to_numpy()
        return pd.DataFrame({"node": own["node"].to_numpy(), "links": links})

    return count


def _linked_groups(distinct: DataFrame, least: float, block: int) -> DataFrame:
    """``(node, component)`` of all linked vectors among the distinct ones."""
    find = _neighbour_links(least, block)
    distinct = distinct.select("node", "label", "vector")
    tasks = distinct.count() // ROWS_PER_TASK + 1
    found, groups, grouped, nth = None, None, distinct.withColumn("group", F.col("node")), 0
    while True:
        turn = None
        for _ in range(PASSES_PER_TURN):
            placed = grouped.withColumn("place", _sort_keys(2 * nth)("vector"))
            placed = placed.repartitionByRange(tasks, "label", "place", "node").sortWithinPartitions("label", "place", "node")
            links = placed.select("label", "vector", "group").mapInPandas(find, "a long, b long")
            turn = links if turn is None else turn.union(links)
            nth += 1
        turn = written(turn, "vector-links")
        if groups is not None and turn.isEmpty():
            return groups
        found = turn if found is None else found.union(turn)
        groups = written(connected_components(found), "vector-groups")
        grouped = distinct.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")


def near_duplicate_vectors(
    rows: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    least_cosine: float = 0.98,
    block: int = BLOCK,
) -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked when their labels are equal and their cosine, in double precision, is ``least_cosine`` or more.
    ``n_links`` counts linked vectors, ``component_id`` is the smallest key that links lead
    to, and ``kept`` marks the vector that has it.  Vectors that are null, empty or zero, or
    hold null or non-finite numbers, and those with a null label, are linked with nothing.
    """
    vectors = rows.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(F.exists("vector", lambda v: v != 0) & ~bad & F.col("label").isNotNull(), F.lit(False))
    vectors = vectors.withColumn("node", F.when(usable, F.xxhash64("vector", "label")))
    distinct = vectors.where("node is not null").groupBy("node").agg(
        F.first("vector").alias("vector"), F.first("label").alias("label"), F.count(F.lit(1)).alias("copies"), F.min("key").alias("first")
    )
    distinct = written(distinct, "vectors")
    groups = _linked_groups(distinct, least_cosine, block)

    members = distinct.select("node", "vector", "copies").join(groups, "node")
    blocks = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    members = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    duties = F.array_distinct(
        F.concat(
            F.transform(every, lambda i: F.struct(F.col("block").alias("x"), i.alias("y"))),
            F.transform(every, lambda i: F.struct(i.alias("x"), F.col("block").alias("y"))),
        )
    )
    members = members.withColumn("duty", F.explode(duties)).select(
        "component", "duty", "node", "copies", "vector",
        (F.col("duty.x") == F.col("block")).alias("own"), (F.col("duty.y") == F.col("block")).alias("other"),
    )
    counted = members.groupBy("component", "duty").applyInPandas(_count_links(least_cosine), "node long, links long")
    counted = counted.groupBy("node").agg(F.sum("links").alias("links"))

    named = distinct.select("node", "copies", "first").join(groups, "node", "left").join(counted, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    named = written(named, "vector-links")
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(firsts, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    component = F.coalesce("component_id", "key")
    return vectors.select("key", "node").join(named, "node", "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("key") == component, F.lit(False)).alias("kept"),
    )

"""Shards of nearly equal size by k-d tree partitioning.

The tree splits the documents again and again, at the weighted median along the
metadata dimension in which they are most spread out, until every leaf holds one
shard's bytes.  Documents of one source, language or length thus tend to share a shard.

Medians are found by counting: weights are summed per bin of the dimension, the bin
that holds the median is divided into finer bins, and so on.  Nothing is sorted as a
whole, and no more than one row per shard and bin leaves the aggregations.

Documents with equal text share one position, so a split keeps them together.  Only where a group
weighs more than a tenth of a shard does the split pass through it, by document id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchantlens.llm.steps import with_text_key, written

# A position: 26 bits of the dimension, 24 of the text's hash, 12 of the document's.
DIMENSION_BITS, TEXT_BITS, DOCUMENT_BITS = 26, 24, 12
BIN_BITS = 16
TOLERANCE = 0.02
WHOLE_GROUP = 0.1
SLOT_ROWS = 1_000_000


def _hash_position(column: Column) -> Column:
    """Values of a category spread over the dimension; equal values stay together, nulls too."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(column.cast("string"), F.lit(""))), 64 - DIMENSION_BITS)


def _length_position(size: Column) -> Column:
    """Lengths on a logarithmic scale, up to 2 GB."""
    return F.least(F.ln(size + 1) / F.lit(22.0), F.lit(1.0)) * F.lit(float((1 << DIMENSION_BITS) - 1))


def _points(docs: DataFrame, key: str, text: str, categories: list[str]) -> DataFrame:
    """One row per document: key, size, text checksum and its group's place in each dimension."""
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    columns = [F.col(key).alias("key"), F.col(text).alias("text"), size.alias("size")]
    columns += [_hash_position(F.col(c)).alias(f"place{i + 1}") for i, c in enumerate(categories)]
    rows = with_text_key(docs.select(columns)).drop("text")
    rows = written(rows, "shard-documents")
    places = [f"place{i + 1}" for i in range(len(categories))]
    groups = rows.groupBy("text_hash", "text_crc").agg(
        _length_position(F.first("size")).cast("long").alias("place0"), *[F.min(p).alias(p) for p in places]
    )
    # Written first, so that both sides of the join are shuffled anew and Spark can split a text with many copies.
    return rows.drop(*places).join(written(groups, "shard-groups"), ["text_hash", "text_crc"])


def _cuts(points: DataFrame, nodes: DataFrame, tolerated: float, whole_group: float) -> DataFrame:
    """``(node, cut)``: positions below ``cut`` hold ``goal`` of the node's weight, as nearly as bins of ``tolerated`` allow.

    A single text's bin may weigh up to ``whole_group``.
    """
    bits = DIMENSION_BITS + TEXT_BITS + DOCUMENT_BITS
    state = nodes.select("node", "goal", "total", F.lit(0).cast("long").alias("bin"), F.lit(0.0).alias("below"))
    state = state.withColumn("inside", F.col("total").cast("double")).withColumn("shift", F.lit(bits))
    state = written(state, "shard-medians")
    heaviest = tolerated
    for shift in (*range(bits - BIN_BITS, DOCUMENT_BITS, -BIN_BITS), DOCUMENT_BITS, 0):
        open_nodes = state.where(F.col("inside") > heaviest)
        inside = points.join(open_nodes, "node").where(F.expr("shiftright(position, shift)") == F.col("bin"))
        bins = inside.groupBy("node", F.shiftright("position", shift).alias("finer")).agg(F.sum("weight").alias("inside"))
        running = Window.partitionBy("node").orderBy("finer").rowsBetween(Window.unboundedPreceding, -1)
        bins = bins.join(open_nodes.select("node", "goal", "total", F.col("below").alias("start")), "node")
        bins = bins.withColumn("below", F.col("start") + F.coalesce(F.sum("inside").over(running), F.lit(0)))
        reached = bins.where(F.col("below") <= F.col("goal")).groupBy("node").agg(
            F.max(F.struct("finer", "goal", "total", "below", "inside")).alias("b")
        )
        finer = reached.select(
            "node", "b.goal", "b.total", F.col("b.finer").alias("bin"), F.col("b.below").cast("double").alias("below"),
            F.col("b.inside").cast("double").alias("inside"), F.lit(shift).alias("shift"),
        )
        state = written(state.where(F.col("inside") <= heaviest).unionByName(finer), "shard-medians")
        heaviest = whole_group if shift == DOCUMENT_BITS else tolerated
        if shift == 0 or state.where(F.col("inside") > heaviest).isEmpty():
            break
    # The cut is whichever end of the last bin comes closer to the goal.
    return state.selectExpr("node", "shiftleft(bin + int(2 * goal > 2 * below + inside), shift) AS cut")


def kd_tree_shards(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    categories: tuple[str, ...] = ("source", "lang"),
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """One row per document: ``key``, ``size``, ``text_crc``, ``shard`` and ``slot``.

    Give either the number of shards or the ``target_bytes`` of each.  ``size`` is the text's UTF-8 bytes plus one.
    Documents with equal text share a shard unless together they weigh more than a tenth of one.  Shards are numbered from 0, and so are the slots within each, without gaps.  Null
    texts count as empty, null categories as one value; repeated rows are documents of their own.
    """
    points = written(_points(docs, key, text, list(categories)), "shard-points")
    tree_bytes = points.agg(F.sum("size")).first()[0] or 1
    if shards is None:
        shards = max(1, -(-tree_bytes // target_bytes))
    places = [f"place{i}" for i in range(len(categories) + 1)]
    text_part = F.shiftrightunsigned("text_hash", 64 - TEXT_BITS)
    own_part = F.shiftrightunsigned(F.xxhash64("key", F.lit("own")), 64 - DOCUMENT_BITS)
    tree = points.withColumns({"node": F.lit(0), "leaves": F.lit(shards)})
    while shards > 1:
        spread = tree.where("leaves > 1").groupBy("node", "leaves").agg(
            F.sum("size").alias("total"), *[(F.max(p) - F.min(p)).alias(f"{p}_spread") for p in places]
        )
        if spread.isEmpty():
            break
        widest = F.greatest(*[F.col(f"{p}_spread") for p in places])
        axis = F.coalesce(*[F.when(F.col(f"{p}_spread") == widest, F.lit(i)) for i, p in enumerate(places)])
        left = F.floor(F.col("leaves") / 2).cast("int")
        nodes = spread.select("node", "total", axis.alias("axis"), (F.col("total") * left / F.col("leaves")).alias("goal"))
        nodes = written(nodes, "shard-nodes")
        position = F.element_at(F.array(*places), F.col("axis") + 1)
        position = F.shiftleft(F.shiftleft(position, TEXT_BITS).bitwiseOR(text_part), DOCUMENT_BITS).bitwiseOR(own_part)
        placed = tree.join(nodes.select("node", "axis"), "node", "left").withColumn("position", position).drop("axis")
        placed = written(placed, "shard-tree")
        leaf_bytes = tree_bytes / shards
        cuts = _cuts(placed.select("node", "position", F.col("size").alias("weight")), nodes, TOLERANCE * leaf_bytes, WHOLE_GROUP * leaf_bytes)
        right = F.coalesce(F.col("position") >= F.col("cut"), F.lit(False))
        split = F.col("cut").isNotNull()
        tree = placed.join(cuts, "node", "left").select(
            "key", "size", "text_hash", "text_crc", *places,
            F.when(split & right, F.col("node") + left).otherwise(F.col("node")).alias("node"),
            F.when(split & right, F.col("leaves") - left).when(split, left).otherwise(F.col("leaves")).alias("leaves"),
        )
    return _numbered(tree.select("key", "size", "text_crc", F.col("node").alias("shard")), key)


def _numbered(rows: DataFrame, key: str) -> DataFrame:
    """Number the documents of each shard, in parts that stay small however large a shard is."""
    rows = written(rows, "shard-leaves")
    parts = rows.count() // SLOT_ROWS + 16
    rows = rows.withColumn("part", F.pmod(F.xxhash64("key", F.lit("part")), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "part").count()
    offsets = offsets.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "text_crc")) - 1
    return rows.withColumn("place", place).join(offsets, ["shard", "part"]).select(
        F.col("key").alias(key), "size", "text_crc", "shard", (F.col("first") + F.col("place")).cast("long").alias("slot")
    )

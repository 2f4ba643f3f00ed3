"""Mixing sources to target weights.

Each source gets a target number of words.  Document rates come from entropy
balancing: of all rates that meet the targets, take those closest to the prior
rates in relative entropy, weighed by words.  They have the form
``prior * exp(tilt)`` with one tilt per source, which Newton's method finds in the
convex dual.  Each iteration is one aggregation over the documents.  A step that would leave the
range in which the tilt must lie is replaced by the middle of that range, so the iterations always end.

Rates become whole copies by sequential Poisson sampling: every document gets the
whole part of its rate, and those first in a random order weighed by the fractions get one
more, until the source's words reach the target.  The order depends on the document alone, so reruns agree.
What leaves the aggregations is one row per source: the documents never shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchantlens.llm.steps import free_name, written

WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096
TOLERANCE = 1e-9
MAX_ITERATIONS = 100
MOST_SWAPS = 4
CLOSE_ENOUGH = 0.001


def word_count(text: str) -> Column:
    """Number of words, runs of anything but blanks, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """``target`` words for each row of ``(source, source_size)``.

    Sources in code point order, null last, weigh ``weights`` in turn and share the
    sum of all sizes.  Where a share exceeds ``max_repeats`` times the source, it stops
    there and the others share the excess by weight.  The table has one row per source.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1)))
    weighed = weighed.withColumn("most", F.col("source_size") * float(max_repeats))
    # Sources fill up in the order of most / weight; the level is fixed by the first that does not.
    filling = everything.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levels = weighed.withColumn("level", level)
    open_level = F.when(F.col("most") / F.col("weight") >= F.col("level"), F.col("level"))
    levels = levels.withColumn("level", F.max(open_level).over(everything))
    target = F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return levels.select("source", "source_size", target.alias("target"))


def _rate(max_repeats: float) -> Column:
    return F.least(F.lit(float(max_repeats)), F.col("prior") * F.exp("tilt"))


def balance(rows: DataFrame, targets: DataFrame, max_repeats: float) -> DataFrame:
    """``targets`` plus the ``tilt`` of each source, for ``rows`` of ``(source, size, prior)``.

    Raises ``RuntimeError`` if the iterations end without a solution.
    """
    start = F.when((F.col("target") > 0) & (F.col("source_size") > 0), F.ln(F.col("target") / F.col("source_size")))
    state = targets.withColumns({"tilt": F.coalesce(start, F.lit(0.0)), "low": F.lit(-math.inf), "high": F.lit(math.inf)})
    state = written(state, "source-tilts")
    for _ in range(MAX_ITERATIONS):
        rate = _rate(max_repeats)
        rated = rows.join(state, rows.source.eqNullSafe(state.source)).select(state.source, "size", rate.alias("rate"))
        sums = rated.groupBy("source").agg(
            F.sum(F.col("size") * F.col("rate")).alias("words"),
            F.sum(F.when(F.col("rate") < max_repeats, F.col("size") * F.col("rate")).otherwise(0.0)).alias("slope"),
        )
        joined = state.join(sums.withColumnRenamed("source", "s"), state.source.eqNullSafe(F.col("s")), "left")
        lacking = F.col("target") - F.col("words")
        step = F.when(F.col("slope") > 0, lacking / F.col("slope")).otherwise(2 * F.signum(lacking))
        miss = F.when(F.col("target") > 0, F.abs(lacking) / F.col("target")).otherwise(0.0)
        low = F.when(F.col("words") <= F.col("target"), F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("words") >= F.col("target"), F.col("tilt")).otherwise(F.col("high"))
        moved = joined.select(
            state.source, "source_size", "target", "tilt", low.alias("low"), high.alias("high"), step.alias("step"), miss.alias("miss")
        )
        moved = written(moved, "source-tilts")
        if (moved.agg(F.max("miss")).first()[0] or 0.0) <= TOLERANCE:
            return moved.select("source", "source_size", "target", "tilt")
        aim = F.col("tilt") + F.greatest(F.lit(-2.0), F.least(F.lit(2.0), F.col("step")))
        outside = (aim < F.col("low")) | (aim > F.col("high"))
        aim = F.when(F.col("miss") <= TOLERANCE, F.col("tilt")).when(outside, (F.col("low") + F.col("high")) / 2).otherwise(aim)
        state = moved.select("source", "source_size", "target", aim.alias("tilt"), "low", "high")
    raise RuntimeError(f"no mix meets the targets after {MAX_ITERATIONS} iterations")


def _lot(rate: Column, draw: Column) -> Column:
    """Place in the order of extra copies: a uniform draw over the fraction of the rate; null without a fraction."""
    uniform = (F.shiftrightunsigned(draw, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.when(rate > F.floor(rate), uniform / (rate - F.floor(rate)))


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    max_repeats: int = 3,
    prior: Callable[[Column], Column] | None = None,
    output: str = "mix",
) -> DataFrame:
    """``docs`` plus ``output``, a struct of ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` of each document.

    ``size`` counts words.  ``copies`` is between 0 and ``max_repeats``; within each source,
    copies times sizes add up to the target, give or take about half of one document.
    The rates, of which ``copies`` are the rounded form, meet the targets exactly and otherwise stay close to ``prior``: positive rates, made from the
    size and any columns of ``docs``; 1 by default and for nulls.  Null sources form one source; null
    texts have size 0; repeated rows share their fate.  An input column named ``output`` is replaced.
    """
    size = word_count(text)
    rate_before = F.coalesce(prior(size).cast("double"), F.lit(1.0)) if prior else F.lit(1.0)
    slim = docs.select(
        F.col(source).cast("string").alias("source"),
        size.alias("size"),
        rate_before.alias("prior"),
        F.xxhash64(F.col(key)).alias("draw"),
    )
    rows = written(slim, "source-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    state = balance(rows, source_targets(sizes, weights, max_repeats), max_repeats)

    rated = rows.join(state, rows.source.eqNullSafe(state.source)).select(
        state.source, "size", "draw", "target", _rate(max_repeats).alias("rate")
    )
    rated = rated.withColumn("lot", _lot(F.col("rate"), F.col("draw")))
    bins = rated.groupBy("source", F.least(F.floor(F.col("lot") * BINS), F.lit(2 * BINS)).alias("bin"), "target").agg(
        F.sum(F.col("size") * F.floor("rate")).alias("whole"), F.sum("size").alias("words")
    )
    per_source = Window.partitionBy("source")
    running = per_source.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = bins.withColumn("missing", F.col("target") - F.sum("whole").over(per_source)).where("bin is not null")
    bins = bins.withColumn("until", F.sum("words").over(running))
    last = bins.where("until >= missing").groupBy("source").agg(
        F.min("bin").alias("bin"), F.min(F.struct("bin", F.col("missing") - F.col("until") + F.col("words"))).alias("rest")
    )
    last = last.select(F.col("source").alias("s"), F.col("bin").alias("last_bin"), F.col("rest.col2").alias("rest"))
    tight = rated.join(last, rated.source.eqNullSafe(F.col("s")))
    tight = tight.where(F.least(F.floor(F.col("lot") * BINS), F.lit(2 * BINS)) == F.col("last_bin"))
    running = per_source.orderBy("lot").rowsBetween(Window.unboundedPreceding, 0)
    tight = tight.withColumn("until", F.sum("size").over(running) - F.col("size") / 2)
    chosen = tight.where(F.col("until") <= F.col("rest")).groupBy("source").agg(F.max("lot").alias("cut"))
    edge = last.join(chosen, F.col("s").eqNullSafe(chosen.source), "left").select(
        "s", F.coalesce("cut", F.col("last_bin") / F.lit(float(BINS))).alias("cut")
    )
    edge = written(edge, "source-cuts")
    drawn = rated.join(edge, rated.source.eqNullSafe(edge.s)).withColumn("extra", F.col("lot") <= F.col("cut"))
    taken = drawn.groupBy("source").agg(
        F.sum(F.col("size") * (F.floor("rate") + F.coalesce(F.col("extra").cast("int"), F.lit(0)))).alias("taken")
    )
    gaps = state.join(taken.withColumnRenamed("source", "t"), state.source.eqNullSafe(F.col("t"))).select(
        state.source.alias("g"), "target", (F.col("target") - F.col("taken")).alias("gap"), F.array().cast("array<double>").alias("swapped")
    )
    swapped = _swaps(drawn.drop("target"), written(gaps, "source-gaps"))
    plan = state.join(edge, state.source.eqNullSafe(edge.s), "left").join(swapped, state.source.eqNullSafe(F.col("g")), "left")
    place, terms = free_name(docs, "_source"), free_name(docs, "_plan")
    plan = plan.select(
        F.struct(state.source.alias("source")).alias(place),
        F.struct("source_size", state.target.alias("target"), "tilt", "cut", "swapped").alias(terms),
    )
    plan = written(plan, "source-plan")

    rate = F.least(F.lit(float(max_repeats)), rate_before * F.exp(f"{terms}.tilt"))
    lot = _lot(rate, F.xxhash64(F.col(key)))
    swap = F.coalesce(F.array_contains(f"{terms}.swapped", lot), F.lit(False))
    extra = F.coalesce((lot <= F.col(f"{terms}.cut")) != swap, F.lit(False))
    copies = (F.floor(rate) + extra.cast("int")).cast("int")
    mix = F.struct(
        size.alias("size"), f"{terms}.source_size", f"{terms}.target", rate.alias("rate"), copies.alias("copies")
    )
    placed = docs.withColumn(place, F.struct(F.col(source).cast("string").alias("source")))
    return placed.join(plan, place).withColumn(output, mix).drop(place, terms)


def _swaps(drawn: DataFrame, gaps: DataFrame) -> DataFrame:
    """``gaps`` with the lots of up to ``MOST_SWAPS`` documents per source that change sides to bring it closer to its target.

    Each is the document whose size comes closest to what is missing, or too much.
    """
    for _ in range(MOST_SWAPS):
        off = F.abs(F.abs("gap") - F.col("size"))
        movable = drawn.join(gaps, drawn.source.eqNullSafe(gaps.g)).where((F.col("gap") < 0) == F.col("extra"))
        movable = movable.where((off < F.abs("gap")) & (F.abs("gap") > CLOSE_ENOUGH * F.col("target")))
        movable = movable.where(~F.array_contains("swapped", F.col("lot")))
        best = movable.groupBy("source").agg(F.min(F.struct(off.alias("off"), "lot", "size")).alias("best"))
        best = written(best, "source-swaps")
        if best.isEmpty():
            break
        moved = F.coalesce(F.signum("gap") * F.col("best.size"), F.lit(0.0))
        lots = F.when(F.col("best").isNull(), F.col("swapped")).otherwise(F.concat("swapped", F.array("best.lot")))
        gaps = gaps.join(best, gaps.g.eqNullSafe(best.source), "left").select(
            "g", "target", (F.col("gap") - moved).alias("gap"), lots.alias("swapped")
        )
        gaps = written(gaps, "source-gaps")
    return gaps.drop("target", "gap")

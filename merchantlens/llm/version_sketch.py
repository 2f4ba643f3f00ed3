"""Fingerprints that tell how much two versions of a document differ.

A fingerprint is an invertible Bloom lookup table of the text's paragraphs.  Every
paragraph digest is added to three of its cells; a cell holds a count, the exclusive or
of its digests and that of their checksums.  Subtracting the tables of two versions
cancels what they share.  Cells that hold a single digest then give it away, which
opens further cells, until the differing paragraphs are all recovered.

A difference can be larger than a fingerprint holds.  Then a row of further tables divides the digests among them.
Those that cannot be emptied have their digests dealt out anew, more finely.  What even then stays closed is counted
by comparing the digests themselves, so the result is exact for texts of any length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchantlens.llm.steps import with_text_key

THIRD = 7
CELLS = 3 * THIRD
DIGESTS_PER_PART = 6
ROUNDS = 8

OPENING_CHARS = 600
MOST_RANGES = 4096
DOCUMENTS_PER_RANGE = 1000


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of a text's lines.

    Long lines are cut every 250 characters, and every 50 in the first 600 characters, so that short texts too have several.
    """
    opening = F.regexp_extract_all(F.substring(text, 1, OPENING_CHARS), F.lit(r"[^\n]{1,50}\n?|\n"), F.lit(0))
    rest = F.substring(text, OPENING_CHARS + 1, 2**31 - 1)
    rest = F.regexp_extract_all(rest, F.lit(r"[^\n]{1,250}\n?|\n"), F.lit(0))
    return F.array_distinct(F.transform(F.concat(opening, rest), lambda p: F.xxhash64(p)))


def _cells_of(digest: Column) -> Column:
    """Bit mask of the cells a digest belongs to, one in each third of the table."""

    def bit(shift: int, third: int) -> Column:
        place = F.shiftrightunsigned(digest, shift).bitwiseAND(0xFFFF) % THIRD + third * THIRD
        return F.call_function("shiftleft", F.lit(1), place.cast("int"))

    return bit(0, 0).bitwiseOR(bit(16, 1)).bitwiseOR(bit(32, 2))


def _signed(digests: Column, n: int) -> Column:
    """``digests`` with how often each is to be added, and to which cells."""
    return F.transform(
        digests, lambda d: F.struct(F.lit(n).alias("n"), d.alias("digest"), _cells_of(d).alias("cells"))
    )


def _add(cells: Column, signed: Column) -> Column:
    """``cells`` with the digests of ``signed`` added."""

    def put(c: Column, x: Column) -> Column:
        return F.struct(
            (c["n"] + x["n"]).alias("n"),
            c["digest"].bitwiseXOR(x["digest"]).alias("digest"),
            c["check"].bitwiseXOR(F.hash(x["digest"])).alias("check"),
        )

    def filled(signed: Column, cell: Column, i: Column) -> Column:
        here = F.call_function("shiftleft", F.lit(1), i)
        mine = F.filter(signed, lambda x: x["cells"].bitwiseAND(here) != 0)
        return F.aggregate(mine, cell, put)

    return _bound(signed, lambda s: F.transform(cells, lambda cell, i: filled(s, cell, i)))


def _empty() -> Column:
    cell = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("digest"), F.lit(0).alias("check"))
    return F.array_repeat(cell, CELLS)


def sketch(digests: Column) -> Column:
    """``digests`` and the ``cells`` of their table, which is the fingerprint."""
    return _bound(digests, lambda d: F.struct(d.alias("digests"), _add(_empty(), _signed(d, 1)).alias("cells")))


def _subtracted(a: Column, b: Column) -> Column:
    """The table of what two tables do not share."""
    return F.zip_with(
        a,
        b,
        lambda x, y: F.struct(
            (x["n"] - y["n"]).alias("n"),
            x["digest"].bitwiseXOR(y["digest"]).alias("digest"),
            x["check"].bitwiseXOR(y["check"]).alias("check"),
        ),
    )


def fingerprint(sketch: Column) -> Column:
    """The table of a sketch as hexadecimal text: per cell the count, the digests and the checksums."""
    return F.array_join(
        F.transform(
            sketch["cells"],
            lambda c: F.concat(
                F.lpad(F.hex(c["n"]), 4, "0"),
                F.lpad(F.hex(c["digest"]), 16, "0"),
                F.lpad(F.substring(F.hex(c["check"]), -8, 8), 8, "0"),
            ),
        ),
        "",
    )


def _peeled(cells: Column) -> Column:
    """How many digests a difference table holds, or -1 if it cannot be emptied."""

    def turn(state: Column, _: Column) -> Column:
        single = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (F.hash(c["digest"]) == c["check"]))
        single = F.transform(
            single,
            lambda c: F.struct((-c["n"]).alias("n"), c["digest"].alias("digest"), _cells_of(c["digest"]).alias("cells")),
        )
        next_state = _bound(
            F.array_distinct(single),
            lambda s: F.struct(
                F.when(F.size(s) > 0, _add(state["cells"], s)).otherwise(state["cells"]).alias("cells"),
                (state["found"] + F.size(s)).alias("found"),
                (F.size(s) > 0).alias("going"),
            ),
        )
        return F.when(state["going"], next_state).otherwise(state)

    start = F.struct(cells.alias("cells"), F.lit(0).alias("found"), F.lit(True).alias("going"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        start,
        turn,
        lambda s: F.when(F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["digest"] != 0)), -1).otherwise(s["found"]),
    )


def _dealt(signed: Column, parts: Column, turn: int) -> Column:
    """``signed`` divided among up to ``parts`` arrays by all bits of the digests, in another way each ``turn``."""

    def groups(placed: Column) -> Column:
        first = F.filter(
            F.sequence(F.lit(1), F.size(placed)),
            lambda i: (i == 1) | (F.get(placed, i - 1)["part"] != F.get(placed, i - 2)["part"]),
        )
        return _bound(
            F.concat(first, F.array(F.size(placed) + 1)),
            lambda at: F.transform(
                F.sequence(F.lit(1), F.size(at) - 1),
                lambda i: F.slice(placed, F.get(at, i - 1), F.get(at, i) - F.get(at, i - 1)),
            ),
        )

    placed = F.transform(
        signed,
        lambda x: F.struct(F.pmod(F.xxhash64(x["digest"], F.lit(turn)), parts).alias("part"), x["n"], x["digest"], x["cells"]),
    )
    return _bound(F.sort_array(placed), groups)


def _compared(signed: Column) -> Column:
    """How many digests of ``signed`` have no counterpart of the other sign, by comparing them all."""

    def of(n: int) -> Column:
        return F.transform(F.filter(signed, lambda x: x["n"] == n), lambda x: x["digest"])

    return F.size(F.array_except(of(1), of(-1))) + F.size(F.array_except(of(-1), of(1)))


def _recovered(signed: Column, parts: Column, turn: int, otherwise: Callable[[Column], Column]) -> Column:
    """How many digests of ``signed`` do not cancel, by one table per part; ``otherwise`` counts parts that stay closed."""

    def count(part: Column) -> Column:
        return _bound(_peeled(_add(_empty(), part)), lambda found: F.when(found >= 0, found).otherwise(otherwise(part)))

    return F.aggregate(F.transform(_dealt(signed, parts, turn), count), F.lit(0), lambda x, y: x + y)


def differing_paragraphs(a: Column, b: Column) -> Column:
    """Number of digests in one of two sketches only, recovered by subtracting one fingerprint from the other.

    Where that leaves too much to recover, larger tables are made of the digests.
    Pass stored columns: Spark would compute other expressions anew for every cell.
    """
    found = _peeled(_subtracted(a["cells"], b["cells"]))
    return _bound(found, lambda n: F.when(n >= 0, n).otherwise(_by_larger_tables(a["digests"], b["digests"])))


def _by_larger_tables(a: Column, b: Column) -> Column:
    """Number of digests in one of two arrays only, by as many tables as they may need."""

    def again(part: Column) -> Column:
        return _recovered(part, F.size(part), 1, _compared)

    signed = F.concat(_signed(a, 1), _signed(b, -1))
    parts = F.ceil((F.size(a) + F.size(b)) / DIGESTS_PER_PART).cast("int")
    return F.when(F.size(a) + F.size(b) == 0, 0).otherwise(_bound(signed, lambda s: _recovered(s, parts, 0, again)))


def likeness(a: Column, b: Column) -> Column:
    """Share of common paragraphs among all of two sketches; 1 for two empty texts."""
    total = F.size(a["digests"]) + F.size(b["digests"])
    return _bound(
        differing_paragraphs(a, b),
        lambda d: F.when(total == 0, 1.0).otherwise((total - d) / (total + d)),
    )


def with_next_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``text`` and ``next_text``, that of the document with the next higher key; the first follows the last.

    The documents are dealt out by ranges of the key and sorted within each.  The first document of a range also goes to the
    range before it.  Null keys come first, equal keys in the order of a hash of their text; null texts count as empty.
    """
    rows = with_text_key(docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")))
    ranges = min(MOST_RANGES, 1 << (max(docs.count() // DOCUMENTS_PER_RANGE, 1)).bit_length())
    bounds = rows.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []
    bounds = F.array(*[F.lit(b).cast("long") for b in bounds + [2**63 - 1] * (ranges - 1 - len(bounds))])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(ranges.bit_length() - 1))])
    search = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.element_at(bounds, at + step) < F.col("key"), at + step).otherwise(at)
    )
    rows = rows.withColumn("range", F.when(F.col("key").isNull(), 0).otherwise(search))
    place = F.struct("key", "text_hash", "text_crc")
    firsts = rows.groupBy("range").agg(F.min(place).alias("place"))
    before = Window.partitionBy().orderBy("range")  # one row per range
    last = F.max("range").over(Window.partitionBy())
    firsts = firsts.select("place", F.coalesce(F.lag("range").over(before), last).alias("also"))
    shown = rows.withColumn("place", place).join(F.broadcast(firsts), "place", "left")
    own = F.struct(F.col("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("also").alias("range"), F.lit(True).alias("guest"))
    spots = F.when(F.col("also").isNull(), F.array(own)).otherwise(F.array(own, guest))
    shown = shown.select("key", "text", "place", F.explode(spots).alias("spot")).select("key", "text", "place", "spot.*")
    following = F.lead("text").over(Window.partitionBy("range").orderBy("guest", "place"))
    return shown.withColumn("next_text", following).where(~F.col("guest")).select(F.col("key").alias(key), "text", "next_text")

"""Near-duplicate documents by SimHash fingerprints.

A fingerprint takes, bit by bit, the majority of the hashes of a text's word
shingles.  Documents whose fingerprints differ in few bits are linked, and linked
documents form a group.

Links are found by meeting in the middle.  If two fingerprints differ in at most
three bits, then some value lies within one bit of one of them and within two of
the other.  So each fingerprint emits the variants around it, and a shuffle
brings together those that share a variant.

* A first round looks at the two 32-bit halves.  One half of a linked pair differs in at
  most one bit.  Fingerprints that meet nobody there are alone and leave.
* In the second round, each remaining fingerprint emits itself and its one-bit variants.
  Those with an even number of ones also emit two-bit variants with both bits in the
  same half; of any three differing bits, two lie in the same half.
* All fingerprints that share a variant belong to one group as soon as one of them is
  within one bit of it.  A chain to the smallest of them replaces the pairs.  Distinct
  fingerprints around one variant number at most 1 + 64 + 992, whatever the input.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlens.llm.components import connected_components
from merchantlens.llm.steps import free_name, with_text_key, written

MAX_DISTANCE = 3
SHINGLE_SEED = 42
HASHES_AT_ONCE = 1 << 16
VARIANTS_PER_TASK = 2_000_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _ones(hashes: list[int]) -> np.ndarray:
    """How many of the hashes have each bit set, least significant bit first."""
    raw = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(raw, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def simhash(text: bytes, shingle_words: int) -> int:
    """Unsigned 64-bit fingerprint of a UTF-8 text; zero for a text without words."""
    words = _WORD.findall(text.translate(_LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    begins = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()
    k = min(shingle_words, len(words))
    total, n = np.zeros(64, np.int64), len(words) - k + 1
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, HASHES_AT_ONCE):
        to = min(at + HASHES_AT_ONCE, n)
        total += _ones([digest(joined[a:b], SHINGLE_SEED) for a, b in zip(begins[at:to], ends[at + k - 1 : to + k - 1])])
    return int(np.packbits(total * 2 > n, bitorder="little").view("<u8")[0])


def with_simhash(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` plus ``fingerprint``, the SimHash of the lower-cased text as a long.

    Words are runs of anything but blanks, tabs and line ends; A-Z are lowered.  Shingles count as often as
    they occur.  A text with fewer words than a shingle is one shingle; null or wordless texts have fingerprint 0.
    """

    @F.pandas_udf("long")
    def fingerprint(texts):
        signed = (np.uint64(simhash(bytes(t), shingle_words)).astype(np.int64) if t is not None else 0 for t in texts)
        return texts.__class__(np.fromiter(signed, np.int64, len(texts)))

    return docs.withColumn("fingerprint", fingerprint(F.col(text).cast("binary")))


def _variants(tables: dict[bool, np.ndarray], near: dict[bool, int]):
    """Emit ``(variant, fingerprint, close)`` for each fingerprint.

    ``tables`` holds the flips of fingerprints with an odd (True) and an even number of ones;
    the first ``near`` of them flip at most one bit.
    """

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            odd = np.bitwise_count(values) % 2 == 1
            for parity, flips in tables.items():
                mine = values[odd == parity]
                for part in np.array_split(mine, len(mine) * len(flips) // 1_000_000 + 1):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array((part[:, None] ^ flips).ravel().view(np.int64)),
                            pa.array(np.repeat(part, len(flips)).view(np.int64)),
                            pa.array(np.tile(np.arange(len(flips)) < near[parity], len(part))),
                        ],
                        names=["variant", "fingerprint", "close"],
                    )

    return emit


def _flips(max_distance: int) -> tuple[dict[bool, np.ndarray], dict[bool, int]]:
    """Bit flips for both parities, those of the close variants first.

    Close variants lie within half of the distance, rounded down, so all fingerprints
    close to one variant are linked; an odd distance needs one more flip on one side.
    """
    one = [1 << i for i in range(64)]
    two = [1 << i | 1 << j for i in range(64) for j in range(i + 1, 64) if i // 32 == j // 32]
    close = [0, *one] if max_distance >= 2 else [0]
    further = {0: [], 1: one, 2: [], 3: two}[max_distance]
    tables = {True: np.array(close, np.uint64), False: np.array(close + further, np.uint64)}
    return tables, {True: len(close), False: len(close)}


def _with_company(fingerprints: DataFrame) -> DataFrame:
    """Fingerprints one half of which lies within one bit of the same half of another."""
    halves = F.array(
        F.struct(F.lit(0).alias("half"), F.col("fingerprint").bitwiseAND(0xFFFFFFFF).alias("bits")),
        F.struct(F.lit(1).alias("half"), F.shiftrightunsigned("fingerprint", 32).alias("bits")),
    )
    split = fingerprints.select("fingerprint", F.explode(halves).alias("h")).select("fingerprint", "h.*")
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i).cast("long") for i in range(32)])
    # Values one bit apart differ in parity, so it is enough that the even ones emit variants.
    odd = F.bit_count("bits") % 2 == 1
    spots = F.when(odd, F.array("bits")).otherwise(F.transform(flips, lambda f: F.col("bits").bitwiseXOR(f)))
    emitted = split.select("fingerprint", "half", F.explode(spots).alias("spot"))
    met = emitted.groupBy("half", "spot").count().where("count > 1").select("half", "spot")
    return emitted.join(met, ["half", "spot"], "left_semi").select("fingerprint").distinct()


def fingerprint_groups(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(node, component)`` of the distinct longs in ``fingerprint`` that others reach by links.

    Two fingerprints are linked when at most ``max_distance`` (0 to 3) of their bits differ.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be between 0 and 3")
    distinct = written(fingerprints.select("fingerprint").where("fingerprint is not null").distinct(), "fingerprints")
    tables, near = _flips(max_distance)
    company = written(_with_company(distinct), "fingerprints-met")
    tasks = company.count() * len(tables[False]) // VARIANTS_PER_TASK + 1
    emitted = company.repartition(tasks).mapInArrow(_variants(tables, near), "variant long, fingerprint long, close boolean")
    met = emitted.groupBy("variant").agg(
        F.collect_list("fingerprint").alias("members"), F.bool_or("close").alias("close")
    )
    chains = met.where("close and size(members) > 1").select(
        F.array_min("members").alias("a"), F.explode("members").alias("b")
    )
    return connected_components(chains.where("a <> b").distinct())


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: ``key``, ``text_hash``, ``text_crc``, ``fingerprint``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``key`` of the document's group, null only if no member has one.
    ``kept`` marks the first document of each group, by key with nulls last and then by text.
    Documents with equal fingerprints are always in one group, texts without words included.
    """
    rows = with_text_key(docs.select(F.col(key).alias("key"), F.col(text).alias("text")))
    prints = with_simhash(rows, "text", shingle_words).drop("text")
    prints = written(prints, "document-fingerprints")
    first = F.struct(F.col("key").isNull().alias("unnamed"), "key", "text_hash", "text_crc")
    distinct = prints.groupBy("fingerprint").agg(F.min(first).alias("first"))
    groups = fingerprint_groups(prints, max_distance).select(F.col("node").alias("fingerprint"), "component")
    placed = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    placed = written(placed, "fingerprint-groups")
    chosen = placed.groupBy("component").agg(F.min("first").alias("chosen"))
    labels = placed.join(chosen, "component").select("fingerprint", "chosen")
    return prints.join(labels, "fingerprint").select(
        F.col("key").alias(key),
        "text_hash",
        "text_crc",
        "fingerprint",
        F.col("chosen.key").alias("component_id"),
        (first == F.col("chosen")).alias("kept"),
    )


def one_of_each_group(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """The documents that ``near_duplicate_groups`` keeps, with all their columns; repeated rows count once."""
    kept = near_duplicate_groups(docs, key, text, shingle_words, max_distance).where("kept")
    name = free_name(docs, "_document")
    kept = kept.select(F.struct(key, "text_hash", "text_crc").alias(name)).distinct()
    value = F.coalesce(F.col(text), F.lit(""))
    document = F.struct(F.col(key), F.xxhash64(value).alias("text_hash"), F.crc32(value).alias("text_crc"))
    rows = docs.withColumn(name, document).join(kept, name, "left_semi")
    return rows.dropDuplicates([name]).drop(name)

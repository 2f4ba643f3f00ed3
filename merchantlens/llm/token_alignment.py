"""Aligning two tokenizers over a corpus, and counting which of their tokens meet.

Both tokenizers cut a text into tokens that cover the same bytes.  Where tokens of both end at one byte, a group
ends.  Two tokens are linked when their bytes overlap.  Neither tokenizer has a token that runs from a word into the
blank behind it, so each task aligns every distinct word, with the blanks before it, once, and puts documents together from these.
Where no token runs from a letter into a punctuation mark or digit either, what follows the letters of a word is a word of its
own.  So a word is aligned once, whatever marks stand behind it.

How often two tokens are linked in the whole corpus takes two passes.

* The first pass aligns all documents and keeps the pairs that each task has met, with their counts.  A minimal perfect hash numbers
  the distinct pairs without gaps.  Every task turns its counts into a dense vector in this order, and the vectors are
  added up slice by slice along a tree.
* The second pass aligns the documents again and looks up the count of each link.  The hash gives any pair a number, so the
  pair stored under that number is compared before its count is used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from merchantlens.llm.byte_blocks import blocks, mix, utf8_bytes
from merchantlens.llm.piece_tokens import MARK, PieceEncoder
from merchantlens.llm.steps import written

BLOCK_BYTES = 2 << 20
WORDS_AT_ONCE = 256
REMEMBERED_WORDS = 400_000
REMEMBERED_BYTES = 16 << 20
# Distinct pairs whose counts one pass looks up; 17 bytes each in every task.
PAIRS_PER_PASS = 4_000_000
SLICE = 1 << 14
FAN_IN = 32
BLANK = 0x20
# The characters that ``word_starts`` takes for no white space.
SOLID_END = re.compile("[!-~\u00c0-\u0fff\u4000-\ud7ff\ue000-\U0010ffff]\\Z")
# A letter with a mark or digit behind it, where ``tail_starts`` cuts a word.
TAIL_START = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff][!-@\\[-`{-~]")
# Stands before the tail of a word while that is encoded.
LEAD = " a"

OUTCOME = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def byte_level_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1 as it is, then U+0100 and on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where a blank follows a character that is surely no white space: both tokenizers begin a token there."""
    before = np.concatenate([np.zeros(4, np.uint8), data])[: len(data) + 3]
    one, two, three, four = (before[3 - n : 3 - n + len(data)] for n in range(4))
    tail = (one >= 0x80) & (one < 0xC0)
    solid = (one > 0x20) & (one < 0x7F)
    solid |= tail & (two >= 0xC3) & (two < 0xE0)
    tail &= (two >= 0x80) & (two < 0xC0)
    solid |= tail & ((three == 0xE0) | ((three >= 0xE4) & (three < 0xF0)))
    solid |= tail & (three >= 0x80) & (three < 0xC0) & (four >= 0xF0)
    return (data == BLANK) & solid


def without_first(ids: np.ndarray, counts: np.ndarray, drop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` in groups of ``counts``, less the first ``drop`` of each group, and the new counts."""
    drop = np.minimum(drop, counts)
    nth = np.arange(len(ids)) - np.repeat(np.cumsum(counts) - counts, counts)
    return ids[nth >= np.repeat(drop, counts)], counts - drop


def tail_starts(data: np.ndarray) -> np.ndarray:
    """Where an ASCII punctuation mark or digit follows an ASCII or Latin-1 letter."""
    ascii_letter = (data | 0x20) - np.uint8(0x61) < 26
    letter = ascii_letter.copy()
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    starts = (data > BLANK) & (data < 0x7F) & ~ascii_letter
    starts[1:] &= letter[:-1]
    starts[:1] = False
    return starts


class Aligner:
    """Aligned words of two tokenizers, remembered up to a bound, and documents made of them."""

    def __init__(self, byte_file: str, piece_file: str, with_groups: bool = False):
        self.with_groups = with_groups
        self.first = Tokenizer.from_file(byte_file)
        self.first.encode_special_tokens = True
        letters = byte_level_letters()
        size = self.first.get_vocab_size()
        self.first_bytes = [bytes(letters.get(c, 0) for c in self.first.id_to_token(i) or "") for i in range(size)]
        self.second = PieceEncoder(piece_file)
        model = self.second.model
        self.second_bytes = [
            bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace(MARK, " ").encode()
            for i in range(model.get_piece_size())
        ]
        self.first_size = np.array([len(b) for b in self.first_bytes])
        self.second_size = np.array([len(b) for b in self.second_bytes])
        special = self.first.get_added_tokens_decoder()
        tokens = [self.first_bytes[i] for i in range(size) if i not in special]
        tokens += [b for i, b in enumerate(self.second_bytes) if not model.is_control(i) and not model.is_unknown(i)]
        self.with_tails = not TAIL_START.search(b"\n".join(tokens).decode(errors="replace"))
        self.lead = [len(ids) for ids in self._encode([LEAD])[:2]]
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.bytes = 0
        self.sizes = np.zeros((0, 4), np.int64)
        self.groups: list[str] = []
        self.pairs = np.zeros(0, np.int64)

    @property
    def full(self) -> bool:
        return len(self.places) > REMEMBERED_WORDS or self.bytes > REMEMBERED_BYTES

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers for words in a row, and how many each word has; none where a tokenizer changes the word."""
        raw = "".join(words).encode()
        a = self.first.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids
        b = self.second.segment(words)[0] if len(words) == 1 else self.second.model.encode("".join(words)[1:])
        same = raw == b"".join(map(self.first_bytes.__getitem__, a)) == b"".join(map(self.second_bytes.__getitem__, b))
        if not same and len(words) > 1:
            return tuple(map(np.concatenate, zip(*(self._encode([word]) for word in words))))
        if not same:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        ends = np.cumsum([len(word.encode()) for word in words])
        counts = (np.searchsorted(np.cumsum(size[ids]), ends) + 1 for size, ids in ((self.first_size, a), (self.second_size, b)))
        return a, b, *(np.diff(count, prepend=0) for count in counts)

    def _learn(self, words: list[str], open_ended: set[str]) -> None:
        """Align new words and append them to what is remembered.

        Words are encoded many at a time, since both tokenizers begin anew with each of them.  Those of ``open_ended``, which end in
        white space that the next word could change, and those with the mark that stands for a blank are encoded alone.  Tails are
        encoded behind a letter, whose tokens are then dropped.
        """
        alone = [MARK in word or word in open_ended for word in words]
        words = [w for w, odd in zip(words, alone) if not odd] + [w for w, odd in zip(words, alone) if odd]
        usual = len(words) - sum(alone)
        whole = [word if word[0] == " " else LEAD + word for word in words]
        runs = [whole[at : min(at + WORDS_AT_ONCE, usual)] for at in range(0, usual, WORDS_AT_ONCE)]
        encoded = [self._encode(run) for run in [*runs, *([word] for word in whole[usual:])]]
        a, b, n_a, n_b = (np.concatenate(part) for part in zip(*encoded))
        tail = np.array([word[0] != " " for word in words])
        (a, n_a), (b, n_b) = (without_first(*part, tail * lead) for part, lead in zip([(a, n_a), (b, n_b)], self.lead))
        a_ends, b_ends = np.cumsum(self.first_size[a]), np.cumsum(self.second_size[b])
        # Every stretch between two neighbouring token ends, of either tokenizer, is one link.
        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        twice = ends[1:] == ends[:-1]
        shared = ends[1:][twice]
        ends = ends[np.append(~twice, True)[: len(ends)]]
        at_a, at_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        a_word = np.repeat(np.arange(len(words)), n_a)
        group_a, group_b = np.searchsorted(a_ends, shared) + 1, np.searchsorted(b_ends, shared) + 1
        n_links, n_groups = (np.bincount(a_word[at], minlength=len(words)) for at in (at_a, group_a - 1))
        if self.with_groups:
            a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
            texts, from_a, from_b = [], 0, 0
            for until_a, until_b in zip(group_a.tolist(), group_b.tolist()):
                texts.append(f"{','.join(a_text[from_a:until_a])}|{','.join(b_text[from_b:until_b])}")
                from_a, from_b = until_a, until_b
            cuts = np.concatenate([[0], np.cumsum(n_groups)]).tolist()
            self.groups += [";".join(texts[x:y]) for x, y in zip(cuts, cuts[1:])]

        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.bytes += sum(map(len, words))
        self.sizes = np.concatenate([self.sizes, np.column_stack([n_a, n_b, n_groups, n_links])])
        self.pairs = np.concatenate([self.pairs, b[at_b] << 32 | a[at_a]])

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words of all texts in a row, and where each text's words begin and end.

        A text that a tokenizer does not give back byte by byte has no words, like a null or empty one.
        """
        filled = pc.if_else(pc.equal(texts.fill_null(""), ""), "", pc.binary_join_element_wise("", texts.fill_null(""), " "))
        data, offsets = utf8_bytes(filled)
        flat = np.ascontiguousarray(data[offsets[0] : offsets[-1]])
        if not len(flat):
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        offsets = offsets - offsets[0]
        starts = word_starts(flat)
        if self.with_tails:
            starts |= tail_starts(flat)
        starts[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(starts)
        ends = np.append(starts, len(flat)).astype(np.int64)
        table = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(flat)).dictionary_encode()
        distinct = table.dictionary.to_pylist()
        bounds = np.searchsorted(starts, offsets)
        new = [w for w in distinct if w not in self.places]
        if new:
            last = np.unique(table.indices.to_numpy()[bounds[1:][np.diff(bounds) > 0] - 1]).tolist()
            self._learn(new, {distinct[i] for i in last if not SOLID_END.search(distinct[i])})
        places = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))[table.indices.to_numpy()]
        row = np.repeat(np.arange(len(texts)), np.diff(bounds))
        broken = np.bincount(row, self.sizes[places, 0] == 0, minlength=len(texts)) > 0
        kept = ~broken[row]
        return places[kept], np.concatenate([[0], np.cumsum(np.where(broken, 0, np.diff(bounds)))])


@dataclass
class PerfectHash:
    """Numbers distinct 64-bit keys from 0 without gaps.

    Each level has a bit for every place that exactly one remaining key hashes to; keys that
    collide go on to the next level.  A key's number is how many bits are set before its own.
    """

    bits: np.ndarray
    begins: np.ndarray
    before: np.ndarray
    keys: np.ndarray

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(mix(keys.view(np.uint64) + salt) ^ salt) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        rest, levels = keys, []
        while len(rest):
            size = -(-2 * len(rest) // 64) * 64
            places = cls._places(rest, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            rest = rest[~alone[places]]
        bits = np.concatenate([np.zeros(0, "<u8"), *levels])
        begins = np.concatenate([[0], np.cumsum([len(b) for b in levels])]).astype(np.int64)
        counts = np.bitwise_count(bits).astype(np.int64)
        made = cls(bits, begins, np.cumsum(counts) - counts, np.zeros(len(keys), np.int64))
        made.keys[made.numbers(keys)] = keys
        return made

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; any other key gets some number too, or -1."""
        found, rest = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (begin, end) in enumerate(zip(self.begins, self.begins[1:])):
            place = self._places(keys[rest], level, 64 * int(end - begin))
            word, bit = self.bits[begin + (place >> 6)], (place & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[rest[hit]] = (self.before[begin + (place >> 6)] + below)[hit]
            rest = rest[~hit]
        return found

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, or -1 for a key that is not among those numbered."""
        found = self.numbers(keys)
        return np.where((found >= 0) & (self.keys[found] == keys), found, -1) if len(self.keys) else found


def _pair_counts(byte_file: str, piece_file: str):
    """Linked pairs with their counts, combined as far as a task remembers words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, times = Aligner(byte_file, piece_file), np.zeros(0, np.int64)

        def combined() -> pa.RecordBatch:
            pairs, place = np.unique(aligner.pairs, return_inverse=True)
            links = np.repeat(times, aligner.sizes[: len(times), 3])
            counts = np.zeros(len(pairs), np.int64)
            np.add.at(counts, place, links)
            met = counts > 0
            return pa.RecordBatch.from_arrays([pa.array(pairs[met]), pa.array(counts[met])], ["pair", "links"])

        for batch in batches:
            texts = batch.column(0)
            for first, end in blocks(utf8_bytes(texts)[1], BLOCK_BYTES):
                places, _ = aligner.words(texts.slice(first, end - first))
                seen = np.bincount(places, minlength=len(aligner.places))
                seen[: len(times)] += times
                times = seen
                if aligner.full:
                    yield combined()
                    aligner.forget()
                    times = np.zeros(0, np.int64)
        yield combined()

    return count


def linked_pairs(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """``pair`` (second id times 2^32 plus first id) and ``links``, as each task has counted them; a pair can have several rows."""
    return docs.select(F.col(text)).mapInArrow(_pair_counts(byte_file, piece_file), "pair long, links long")


def _numbered(part: pa.Table) -> pa.Table:
    made = PerfectHash.of(part.column("pair").to_numpy())
    columns = {name: pa.array([getattr(made, name).tobytes()], pa.binary()) for name in ("bits", "begins", "before", "keys")}
    return pa.table({"part": part.column("part").slice(0, 1), **columns})


def _dense_slices(shared):
    """The counts of a task as slices of a vector in the order of the hash; slices of zeros are left out."""

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbering = shared.value
        vector = np.zeros(-(-len(numbering.keys) // SLICE) * SLICE, np.int64)
        for batch in batches:
            np.add.at(vector, numbering.look_up(batch.column("pair").to_numpy()), batch.column("links").to_numpy())
        parts = vector.reshape(-1, SLICE)
        used = np.flatnonzero(parts.any(axis=1))
        task = np.full(len(used), TaskContext.get().partitionId(), np.int32)
        ends = np.arange(len(used) + 1, dtype=np.int32) * SLICE
        counts = pa.ListArray.from_arrays(pa.array(ends), pa.array(parts[used].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(task), pa.array(used.astype(np.int32)), counts], ["task", "slice", "counts"])

    return slices


def _added(part: pa.Table) -> pa.Table:
    total = part.column("counts").combine_chunks().flatten().to_numpy().reshape(-1, SLICE).sum(axis=0)
    counts = pa.ListArray.from_arrays(pa.array([0, SLICE], pa.int32()), pa.array(total))
    return pa.table({"task": part.column("task").slice(0, 1), "slice": part.column("slice").slice(0, 1), "counts": counts})


def _summed(pairs: DataFrame, numbering: PerfectHash) -> np.ndarray:
    """The count of every numbered pair, added up over all tasks along a tree."""
    schema = "task int, slice int, counts array<long>"
    vectors = written(pairs.mapInArrow(_dense_slices(pairs.sparkSession.sparkContext.broadcast(numbering)), schema), "count-slices")
    tasks = (vectors.agg(F.max("task")).first()[0] or 0) + 1
    while True:
        vectors = vectors.withColumn("task", F.floor(F.col("task") / FAN_IN).cast("int"))
        vectors = vectors.groupBy("task", "slice").applyInArrow(_added, schema)
        tasks = -(-tasks // FAN_IN)
        if tasks == 1:
            break
    total = np.zeros(-(-len(numbering.keys) // SLICE) * SLICE, np.int64)
    for row in vectors.toArrow().to_batches():
        counts = row.column("counts").flatten().to_numpy().reshape(-1, SLICE)
        total.reshape(-1, SLICE)[row.column("slice").to_numpy()] = counts
    return total[: len(numbering.keys)]


@dataclass
class Counts:
    """Numbered pairs with their counts, and whether a pair has the highest count of its second id."""

    numbering: PerfectHash
    links: np.ndarray
    best: np.ndarray

    @classmethod
    def of(cls, numbering: PerfectHash, links: np.ndarray) -> Counts:
        ids, second = np.unique(numbering.keys >> 32, return_inverse=True)
        highest = np.zeros(len(ids), np.int64)
        np.maximum.at(highest, second, links)
        return cls(numbering, links, links == highest[second])


def _outcomes(byte_file: str, piece_file: str, shared, with_groups: bool):
    """The alignment of each text with the counts of its links."""

    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = shared.value
        aligner, looked_up = Aligner(byte_file, piece_file, with_groups), np.zeros((0, 2), np.int64)
        for texts in batches:
            sums, groups = [np.zeros((0, 6), np.int64)], []
            for first, end in blocks(utf8_bytes(texts)[1], BLOCK_BYTES):
                if aligner.full:
                    aligner.forget()
                    looked_up = looked_up[:0]
                places, bounds = aligner.words(texts.slice(first, end - first))
                new = aligner.sizes[len(looked_up) :, 3]
                number = counts.numbering.look_up(aligner.pairs[len(aligner.pairs) - new.sum() :])
                known = number >= 0
                found = np.column_stack([counts.best[number] & known, np.where(known, counts.links[number], 0)]) if len(number) else np.zeros((0, 2), np.int64)
                until = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(found, axis=0, dtype=np.int64)])
                cuts = np.concatenate([[0], np.cumsum(new)])
                looked_up = np.concatenate([looked_up, np.diff(until[cuts], axis=0)])
                each = np.concatenate([aligner.sizes, looked_up], axis=1)[places]
                until = np.concatenate([np.zeros((1, 6), np.int64), np.cumsum(each, axis=0)])
                sums.append(np.diff(until[bounds], axis=0))
                if with_groups:
                    texts_of = [aligner.groups[i] for i in places.tolist()]
                    groups += [";".join(texts_of[x:y]) for x, y in zip(bounds.tolist(), bounds[1:].tolist())]
            columns = [pa.array(column) for column in np.concatenate(sums).T]
            groups = pa.array(groups if with_groups else [""] * len(texts), pa.string())
            yield pa.StructArray.from_arrays([*columns, groups], [f.split()[0] for f in OUTCOME.split(", ")])

    return F.arrow_udf(align, OUTCOME)


def with_alignment(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """``docs`` plus ``alignment``: how the tokens of a byte-level tokenizer (a) and a SentencePiece model (b) meet in each text.

    Its fields are ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose count in the corpus is the highest of
    their b token, ties included), ``count_sum`` (of all links) and ``groups``, written as ``a1,a2|b1;a3|b2,b3``.  Both tokenize
    the text with a blank before it.  Null and empty texts, and those that a tokenizer changes, have zeros and no groups.

    Both files must be readable on every executor.  An input column ``alignment`` is replaced.  Distinct pairs beyond ``PAIRS_PER_PASS``
    are looked up in further passes.
    """
    spark = docs.sparkSession
    pairs = written(linked_pairs(docs, byte_file, piece_file, text), "linked-pairs")
    distinct = written(pairs.groupBy("pair").agg(F.lit(1).alias("one")).select("pair"), "distinct-pairs")
    parts = distinct.count() // PAIRS_PER_PASS + 1
    part = F.pmod(F.xxhash64(F.shiftright("pair", 32)), F.lit(parts)).cast("int")
    numbered = distinct.withColumn("part", part).groupBy("part")
    numbered = written(numbered.applyInArrow(_numbered, "part int, bits binary, begins binary, before binary, keys binary"), "pair-numbers")
    for nth in range(parts):
        row = numbered.where(F.col("part") == nth).first()
        arrays = (np.frombuffer(row[name] if row else b"", np.uint64 if name == "bits" else np.int64) for name in ("bits", "begins", "before", "keys"))
        numbering = PerfectHash(*arrays)
        counts = Counts.of(numbering, _summed(pairs.where(part == nth), numbering))
        found = _outcomes(byte_file, piece_file, spark.sparkContext.broadcast(counts), nth == 0)(F.col(text))
        docs = docs.withColumn("alignment" if nth == 0 else "_further", found)
        if nth:
            for field in ("n_best", "count_sum"):
                total = F.col(f"alignment.{field}") + F.col(f"_further.{field}")
                docs = docs.withColumn("alignment", F.col("alignment").withField(field, total))
            docs = docs.drop("_further")
    return docs

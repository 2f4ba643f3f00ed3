"""Exact removal of passages that occur more than once in a corpus.

Two suffixes repeat a passage when their first ``min_bytes`` bytes are equal, so
suffixes are compared to that depth only.  The suffixes are handled in blocks, by
a difference cover that is chosen from the text itself: each string of
``min_bytes`` bytes is represented by the smallest hash among its shorter grams.
Equal strings hold the same gram at the same offset, so they fall into the same
bucket, and only about one position in seventy is a sample.

1. Neighbouring suffixes with the same sample form a run.  Buckets with a single run
   hold nothing that repeats and are dropped.
2. Ties over a whole run are settled by the rank of the run alone, a fingerprint
   of all of its bytes.  This covers the inside of every repeated passage.
3. Only the runs at the edges of passages are opened, and their suffixes are
   matched one by one within their bucket.

Every step is an aggregation or an equi-join on hashes, so a passage that stands
in a third of all documents is combined before each shuffle or split by Spark.
Equality rests on 128 bits (bucket and fingerprint).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlens.llm.byte_blocks import blocks, gram_hashes, mix, pieces, row_bounds, sliding_minimum, utf8_bytes
from merchantlens.llm.steps import Steps, free_name, with_text_key

TEXT_KEY = ["text_hash", "text_crc"]
RUNS = "text_hash long, text_crc long, start int, n int, gram long, print long"
WINDOWS = "text_hash long, text_crc long, start int, gram long, print long"


def gram_length(min_bytes: int) -> int:
    """Largest power of two up to four fifths of ``min_bytes``: long grams keep chance buckets rare."""
    if min_bytes < 10:
        raise ValueError("min_bytes must be at least 10")
    return 1 << (min_bytes * 4 // 5).bit_length() - 1


def window_prints(grams: np.ndarray, at: np.ndarray, min_bytes: int) -> np.ndarray:
    """Fingerprint of the ``min_bytes`` bytes from each position ``at``, made of the gram hashes covering them."""
    length = gram_length(min_bytes)
    prints = np.zeros(len(at), np.uint64)
    for offset in [*range(0, min_bytes - length, length), min_bytes - length]:
        prints = mix(prints + grams[at + offset])
    return prints


def runs_of(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, min_bytes: int):
    """Runs of neighbouring windows whose smallest gram, the leftmost among equals, is the same one.

    ``begins`` and ``ends`` delimit the texts in ``data``.  Returns, per run, its
    text's index, its position in ``data``, its number of windows, its gram and its fingerprint.
    """
    length = gram_length(min_bytes)
    grams = gram_hashes(data, length)
    if len(data) < min_bytes:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    smallest = sliding_minimum(grams, min_bytes - length + 1)
    cut = np.empty(len(smallest) + 1, bool)
    cut[0] = cut[-1] = True
    # The sample changes with its hash, and after the window that starts at it: an equal gram may follow.
    np.not_equal(smallest[1:], smallest[:-1], out=cut[1:-1])
    cut[1:-1] |= grams[: len(smallest) - 1] == smallest[:-1]
    long_enough = np.flatnonzero(ends - begins >= min_bytes)
    first, last = begins[long_enough], ends[long_enough] - min_bytes + 1
    cut[first] = cut[last] = True
    edges = np.flatnonzero(cut)
    owner = np.searchsorted(first, edges[:-1], side="right") - 1
    inside = (owner >= 0) & (edges[:-1] < last[owner])
    start, n, owner = edges[:-1][inside], np.diff(edges)[inside], owner[inside]
    ends_of_run = mix(window_prints(grams, start, min_bytes) + n.astype(np.uint64))
    prints = mix(ends_of_run + window_prints(grams, start + n - 1, min_bytes))
    return long_enough[owner], start, n, smallest[start], prints


def _emit_runs(min_bytes: int):
    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch.column("text"))
            keys = [batch.column(k).to_numpy() for k in TEXT_KEY]
            for piece in pieces(offsets, min_bytes - 1):
                first, _, low, high = piece
                row, start, n, gram, prints = runs_of(data[low:high], *row_bounds(offsets, piece), min_bytes)
                row = row + first
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[0][row]),
                        pa.array(keys[1][row]),
                        pa.array((start + low - offsets[row]).astype(np.int32)),
                        pa.array(n.astype(np.int32)),
                        pa.array(gram.view(np.int64)),
                        pa.array(prints.view(np.int64)),
                    ],
                    names=["text_hash", "text_crc", "start", "n", "gram", "print"],
                )

    return emit


def _open_runs(min_bytes: int):
    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch.column("text"))
            asked = batch.column("runs")
            counts = np.diff(asked.offsets.to_numpy())
            runs = asked.flatten()
            row = np.repeat(np.arange(len(batch)), counts)
            start, n = (runs.field(k).to_numpy().astype(np.int64) for k in ("start", "n"))
            gram = runs.field("gram").to_numpy()
            keys = [batch.column(k).to_numpy() for k in TEXT_KEY]
            sizes = np.concatenate(([0], np.cumsum(n + min_bytes - 1)))
            for a, b in blocks(sizes):
                size, shift = n[a:b] + min_bytes - 1, sizes[a:b] - sizes[a]
                source = np.repeat(offsets[row[a:b]] + start[a:b] - shift, size) + np.arange(size.sum())
                which = np.repeat(np.arange(a, b), n[a:b])
                nth = np.arange(len(which)) - np.repeat(np.cumsum(n[a:b]) - n[a:b], n[a:b])
                grams = gram_hashes(data[source], gram_length(min_bytes))
                prints = window_prints(grams, shift[which - a] + nth, min_bytes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[0][row[which]]),
                        pa.array(keys[1][row[which]]),
                        pa.array((start[which] + nth).astype(np.int32)),
                        pa.array(gram[which]),
                        pa.array(prints.view(np.int64)),
                    ],
                    names=["text_hash", "text_crc", "start", "gram", "print"],
                )

    return emit


def repeated_windows(docs: DataFrame, text: str = "text", min_bytes: int = 400) -> DataFrame:
    """Where repeated strings start: ``text_hash``, ``text_crc`` and ``runs``, an array of ``(start, n)``.

    For each entry, the ``n`` strings of ``min_bytes`` UTF-8 bytes from ``start`` on
    all occur elsewhere too, in any text or in the same one.  One row per distinct
    text that has any; null texts count as empty, and repeated rows as further
    texts.  Texts shorter than ``min_bytes`` never appear.
    """
    texts = with_text_key(docs.select(F.col(text).alias("text")))
    texts = texts.where(F.octet_length("text") >= min_bytes)
    steps = Steps(docs.sparkSession, "passages")
    runs = steps.write(texts.mapInArrow(_emit_runs(min_bytes), RUNS), "runs")
    # Written first, so that both sides of the join are shuffled anew and Spark can split a gram that is everywhere.
    buckets = steps.write(runs.groupBy("gram").count().where("count > 1").select("gram"), "grams")
    runs = steps.write(runs.join(buckets, "gram").select(runs.columns), "buckets")
    steps.free("runs", "grams")
    ranked = steps.write(
        runs.groupBy("gram", "print").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct(*TEXT_KEY, "start", "n")).alias("sample")
        ),
        "ranks",
    )
    tied = runs.join(ranked.where("copies > 1").select("gram", "print"), ["gram", "print"], "left_semi")
    single = ranked.where("copies = 1")
    partners = ranked.where("copies > 1").join(single.select("gram").distinct(), "gram", "left_semi")
    asked = (
        single.select("gram", "sample.*")
        .union(partners.select("gram", "sample.*"))
        .groupBy(*TEXT_KEY)
        .agg(F.collect_list(F.struct("start", "n", "gram")).alias("runs"))
    )
    distinct = texts.groupBy(*TEXT_KEY).agg(F.first("text").alias("text"))
    opened = asked.join(distinct, TEXT_KEY).select(*TEXT_KEY, "text", "runs")
    windows = steps.write(opened.mapInArrow(_open_runs(min_bytes), WINDOWS), "windows")
    twice = steps.write(windows.groupBy("print", "gram").count().where("count > 1").select("print", "gram"), "twice")
    edges = windows.join(twice, ["print", "gram"], "left_semi")
    found = tied.select(*TEXT_KEY, "start", "n").union(edges.select(*TEXT_KEY, "start", F.lit(1).alias("n")))
    found = found.groupBy(*TEXT_KEY).agg(F.collect_set(F.struct("start", "n")).alias("runs"))
    found = steps.write(found, "found")
    steps.free("buckets", "ranks", "windows", "twice")
    return found


def covered_bytes(start: np.ndarray, n: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal spans covered by the strings of ``min_bytes`` bytes in runs ``(start, n)``."""
    order = np.argsort(start, kind="stable")
    begin, end = start[order].astype(np.int64), (start + n)[order].astype(np.int64) + min_bytes - 1
    reach = np.maximum.accumulate(end)
    fresh = np.concatenate(([True], begin[1:] > reach[:-1]))
    last = np.concatenate((np.flatnonzero(fresh)[1:] - 1, [len(begin) - 1]))
    return begin[fresh], reach[last]


def _cut(min_bytes: int, whole_characters: bool):
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts, counts in batches:
            kept, removed, spans = [], [], []
            for text, start, n in zip(texts, starts, counts):
                text = bytes(text) if text is not None else b""
                if start is None or len(start) == 0:
                    kept.append(text)
                    removed.append(0)
                    spans.append(0)
                    continue
                parts, at, gone, count = [], 0, 0, 0
                for a, b in zip(*covered_bytes(np.asarray(start), np.asarray(n), min_bytes)):
                    if whole_characters:  # 0b10xxxxxx continues a character
                        while a < b and text[a] & 0xC0 == 0x80:
                            a += 1
                        while b < len(text) and b > a and text[b] & 0xC0 == 0x80:
                            b -= 1
                    parts.append(text[at:a])
                    at, gone, count = b, gone + b - a, count + 1
                kept.append(b"".join([*parts, text[at:]]))
                removed.append(int(gone))
                spans.append(count)
            yield pd.DataFrame({"kept": kept, "n_removed": removed, "n_spans": spans})

    return cut


def cut_repeated_passages(
    docs: DataFrame, text: str = "text", min_bytes: int = 400, whole_characters: bool = False, output: str = "passages"
) -> DataFrame:
    """``docs`` in the same number of rows plus ``output``: what is left of each text.

    ``output`` is a struct of ``kept`` (the remaining UTF-8 bytes), ``n_removed``
    (bytes) and ``n_spans`` (maximal removed spans; spans that touch are one).  A byte goes when a
    string of ``min_bytes`` bytes over it also starts anywhere else in the input.
    With ``whole_characters`` the ends of a span shrink to whole characters, so
    ``kept`` is valid UTF-8.  A null text counts as empty.  A column of the input
    named ``output`` is replaced; all others stay.
    """
    cut = F.pandas_udf(_cut(min_bytes, whole_characters), "kept binary, n_removed long, n_spans long")
    spans = repeated_windows(docs, text, min_bytes)
    key = F.struct(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), F.crc32(F.coalesce(F.col(text), F.lit(""))))
    place, runs = free_name(docs, "_key"), free_name(docs, "_runs")
    marks = spans.select(F.struct(*TEXT_KEY).alias(place), F.col("runs").alias(runs))
    rows = docs.withColumn(place, key).join(marks, place, "left")
    passages = cut(F.col(text).cast("binary"), F.col(f"{runs}.start"), F.col(f"{runs}.n"))
    return rows.withColumn(output, passages).drop(place, runs)

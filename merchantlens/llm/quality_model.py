"""Text quality by a support vector machine over naive Bayes features.

A text is described by which n-grams it contains: of its letters, of its shape
(capital, small letter, digit, mark), and of repeats (a word that equals the one
before it, a line seen earlier).  Each indicator is scaled by the log ratio of
its smoothed frequency in good and in bad training texts.  A linear hinge-loss model
is then fitted by dual coordinate descent, and its margin is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlens.llm.byte_blocks import NOT_BLANK, Tokens, lower_case, pieces, row_bounds, utf8_bytes
from merchantlens.llm.labelled_rows import balanced_sample

LETTER_GRAMS = 1 << 13
SHAPE_GRAMS = 1 << 12
REPEATS = 8
FEATURES = LETTER_GRAMS + SHAPE_GRAMS + REPEATS
TEXTS_PER_CLASS = 2500

NOT_LINE_END = np.array([b not in (10, 13) for b in range(256)])
LINE_BYTES = 20


def _shape_table() -> np.ndarray:
    shapes = np.arange(256, dtype=np.uint8)
    shapes[65:91], shapes[97:123], shapes[48:58], shapes[128:] = 65, 97, 48, 97
    return shapes


SHAPES = _shape_table()


def _hashed_grams(codes: np.ndarray, length: int, buckets: int) -> np.ndarray:
    grams = np.zeros(len(codes) - length + 1, np.uint64)
    for i in range(length):
        grams |= codes[i : len(codes) - length + 1 + i].astype(np.uint64) << np.uint64(8 * i)
    return (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - buckets.bit_length() + 1)).astype(np.int64)


def _repeats(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, feature)`` of repeated words and lines."""
    words = Tokens(data, begins, ends, NOT_BLANK)
    hashes, row = words.hashes(), words.row
    again = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    thrice = again[1:] & again[:-1]
    many = np.bincount(row[1:][again], minlength=len(begins)) * 5 > np.bincount(row, minlength=len(begins))
    lines = Tokens(data, begins, ends, NOT_LINE_END)
    long = lines.end - lines.begin >= LINE_BYTES
    line_row = lines.row[long]
    order = np.lexsort((lines.hashes()[long], line_row))
    sorted_hash, sorted_row = lines.hashes()[long][order], line_row[order]
    same = (sorted_hash[1:] == sorted_hash[:-1]) & (sorted_row[1:] == sorted_row[:-1])
    copies = np.bincount(sorted_row[1:][same], minlength=len(begins))
    total = np.maximum(np.bincount(line_row, minlength=len(begins)), 1)
    found = [row[1:][again], row[2:][thrice], np.flatnonzero(many), np.flatnonzero(copies > 0)]
    found += [np.flatnonzero(copies > 2), np.flatnonzero(copies * 4 > total)]
    return np.concatenate(found), np.repeat(np.arange(len(found)), [len(f) for f in found])


def indicators(texts: pa.Array) -> np.ndarray:
    """Which features each text has, as a matrix of zeros and ones."""
    data, offsets = utf8_bytes(texts)
    present = np.zeros((len(texts), FEATURES), np.uint8)
    for piece in pieces(offsets, 4):
        first, _, low, high = piece
        if high - low < 5:
            continue
        flat = data[low:high]
        begins, ends = row_bounds(offsets, piece)
        owner = np.repeat(np.arange(first, first + len(begins)), ends - begins)
        for codes, length, buckets, at in (
            (lower_case(flat), 3, LETTER_GRAMS, 0),
            (SHAPES[flat], 5, SHAPE_GRAMS, LETTER_GRAMS),
        ):
            grams = _hashed_grams(codes, length, buckets)
            whole = owner[: len(grams)] == owner[length - 1 :]
            present[owner[: len(grams)][whole], at + grams[whole]] = 1
        row, feature = _repeats(flat, begins, ends)
        present[first + row, LETTER_GRAMS + SHAPE_GRAMS + feature] = 1
    return present


def dual_coordinate_descent(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, cost: np.ndarray, turns: int = 20):
    """Weights of the hinge-loss model over indicator ``rows`` scaled by ``scale``; ``cost`` bounds each row's pull."""
    weights, pull = np.zeros(len(scale)), np.zeros(len(rows))
    norms = np.array([np.square(scale[r]).sum() for r in rows])
    rng = np.random.default_rng(0)
    for _ in range(turns):
        for i in rng.permutation(len(rows)):
            if norms[i] == 0:
                continue
            row = rows[i]
            slack = 1 - signs[i] * (weights[row] * scale[row]).sum()
            new = min(max(pull[i] + slack / norms[i], 0.0), cost[i])
            weights[row] += (new - pull[i]) * signs[i] * scale[row]
            pull[i] = new
    return weights


def calibrate(margins: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by weighted logistic regression (Newton)."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    beta = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-3 * weight.sum() / len(weight)
        beta += np.clip(np.linalg.solve(slope, x.T @ (weight * (labels - p)) - 1e-3 * beta), -2, 2)
    return float(beta[0]), float(beta[1])


@dataclass
class QualityModel:
    weights: np.ndarray
    slope: float
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        margin = indicators(texts).astype(np.float32) @ self.weights
        return 1 / (1 + np.exp(-np.clip(self.slope * margin.astype(float) + self.offset, -30, 30)))


def _present_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            row, feature = np.nonzero(indicators(part.column("text")))
            ends = np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, feature.astype(np.int32))
            yield pa.RecordBatch.from_arrays([part.column("label"), part.column("weight"), lists], ["label", "weight", "features"])


def fit_quality(
    labelled: DataFrame, text: str, label: str, texts_per_class: int = TEXTS_PER_CLASS, weight: str | None = None
) -> QualityModel:
    """Fit on about ``texts_per_class`` texts labelled 1 (good) and as many labelled 0.

    If the rows are such a sample already, ``weight`` names the column that says how many rows each of them stands for.
    With one class only, or none, every text scores that class's share (one half without labels).
    """
    rows = labelled.withColumns({"text": F.coalesce(F.col(text), F.lit("")), "label": F.col(label).cast("int")}).where("label in (0, 1)")
    sample = rows.withColumn("weight", F.col(weight)) if weight else balanced_sample(rows, "label", texts_per_class)
    found = sample.select("text", "label", "weight").mapInArrow(
        _present_features, "label int, weight double, features array<int>"
    ).toArrow()
    labels, weight = found.column("label").to_numpy(), found.column("weight").to_numpy()
    if len(set(labels.tolist())) < 2:
        share = 0.5 if not len(labels) else float(labels[0])
        return QualityModel(np.zeros(FEATURES, np.float32), 0.0, 60 * share - 30)
    lists = found.column("features").combine_chunks()
    flat, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy()
    features = [flat[a:b] for a, b in zip(ends[:-1] - ends[0], ends[1:] - ends[0])]
    owner = np.repeat(labels, np.diff(ends))
    good, bad = (np.bincount(flat[owner == k], minlength=FEATURES) + 1.0 for k in (1, 0))
    ratio = np.log((good / (labels == 1).sum()) / (bad / (labels == 0).sum()))
    signs = np.where(labels == 1, 1.0, -1.0)
    half = np.arange(len(labels)) % 2 == 0
    margins = np.zeros(len(labels))
    for part in (half, ~half):  # margins for the calibration come from a model that has not seen the text
        chosen = np.flatnonzero(part)
        weights = dual_coordinate_descent([features[i] for i in chosen], signs[part], ratio, np.full(len(chosen), 0.01))
        folded = weights * ratio
        margins[~part] = [folded[features[i]].sum() for i in np.flatnonzero(~part)]
    slope, offset = calibrate(margins, labels.astype(float), weight)
    weights = dual_coordinate_descent(features, signs, ratio, np.full(len(labels), 0.01))
    return QualityModel((weights * ratio).astype(np.float32), slope, offset)


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` plus ``quality_score`` (0 to 1, higher is better); null and empty texts get the score of a text without n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shared.value.scores(texts.slice(at, 256)) for at in range(0, len(texts), 256)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn("quality_score", F.arrow_udf(score, "double")(F.col(text)))

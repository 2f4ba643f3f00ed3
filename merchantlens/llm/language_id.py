"""Language identification with error-correcting output codes.

Every language has a codeword.  One binary classifier per bit predicts it from the
frequencies of letter trigrams.  Decoding picks the codeword with the smallest
loss, each bit weighed by how reliable its classifier is.  A document whose
runner-up comes close is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlens.llm.byte_blocks import LETTERS, lower_case, pieces, row_bounds, utf8_bytes
from merchantlens.llm.labelled_rows import balanced_sample

BUCKETS = 4096
TRAINING_TEXTS = 3000
UNKNOWN = "und"
AMBIGUOUS_BELOW = 0.6


def trigram_frequencies(texts: pa.Array) -> np.ndarray:
    """Square roots of hashed letter-trigram shares, one unit vector per text; other bytes count as blanks."""
    data, offsets = utf8_bytes(texts)
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    for piece in pieces(offsets, 2):
        first, end, low, high = piece
        if high - low < 3:
            continue
        flat = lower_case(data[low:high])
        flat = np.where(LETTERS[flat], flat, 32).astype(np.uint32)
        grams = (flat[:-2] | flat[1:-1] << 8 | flat[2:] << 16) * np.uint32(2654435761) >> 20
        begins, ends = row_bounds(offsets, piece)
        slots = np.repeat(np.arange(end - first) * BUCKETS, ends - begins)[:-2] + grams
        across = np.concatenate((ends - 1, ends - 2))  # trigrams that would run into the next text
        slots[across[(across >= 0) & (across < len(slots))]] = (end - first) * BUCKETS
        blank = (flat[:-2] == 32) & (flat[1:-1] == 32)
        slots[blank] = (end - first) * BUCKETS
        found = np.bincount(slots, minlength=(end - first) * BUCKETS + 1)[:-1]
        counts[first:end] += found.reshape(-1, BUCKETS)
    counts = np.sqrt(counts)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def codewords(classes: int) -> np.ndarray:
    """One row of +1 and -1 per class: all distinct splits up to six classes, random ones beyond."""
    if classes <= 6:
        splits = np.arange(1, 1 << max(classes - 1, 0))
        return np.where(splits >> np.arange(classes)[:, None] & 1, 1.0, -1.0)
    rng = np.random.default_rng(classes)
    bits = int(np.ceil(10 * np.log2(classes)))
    drawn = [np.where(rng.random((classes, bits)) < 0.5, 1.0, -1.0) for _ in range(50)]
    return max(drawn, key=lambda c: (c @ c.T - 2 * bits * np.eye(classes)).max() * -1)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Weight of each language for each text, from the losses of its codeword."""
        margins = trigram_frequencies(texts) @ self.weights + self.bias
        loss = np.stack([np.logaddexp(0, -code * margins) @ self.trust for code in self.codes], axis=1)
        shares = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return shares / shares.sum(axis=1, keepdims=True)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            rows = trigram_frequencies(part.column("text"))
            flat = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * BUCKETS, rows.ravel())
            yield pa.RecordBatch.from_arrays([part.column("label"), flat], names=["label", "features"])


def fit_languages(labelled: DataFrame, text: str, label: str, most_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit the bit classifiers on about ``most_texts`` texts, as many from each language."""
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).where("text is not null")
    kinds = max(1, rows.select("label").distinct().count())
    sample = balanced_sample(rows, "label", max(1, most_texts // kinds)).select("text", "label")
    found = sample.mapInArrow(_features, "label string, features array<float>").toArrow()
    labels = np.array(found.column("label").to_pylist(), object)
    languages = sorted(set(labels))
    codes = codewords(len(languages))
    if not languages or not codes.shape[1]:
        return LanguageModel(languages, codes, np.zeros((BUCKETS, 0), np.float32), np.zeros(0), np.zeros(0))
    x = found.column("features").combine_chunks().flatten().to_numpy().reshape(-1, BUCKETS)
    bits = codes[np.searchsorted(languages, labels.astype(str))].astype(np.float32)
    weights, bias = np.zeros((BUCKETS, bits.shape[1]), np.float32), np.zeros(bits.shape[1], np.float32)
    step, speed = np.float32(8.0), np.zeros_like(weights)
    for _ in range(150):  # logistic loss by gradient descent with momentum
        pull = bits / (1 + np.exp(np.clip(bits * (x @ weights + bias), -30, 30))) / len(x)
        speed = np.float32(0.9) * speed + x.T @ pull - np.float32(1e-5) * weights
        weights += step * speed
        bias += step * pull.sum(axis=0)
    right = ((x @ weights + bias) * bits > 0).mean(axis=0)
    trust = np.log(np.clip(right, 0.55, 0.999) / np.clip(1 - right, 0.001, 0.45))
    return LanguageModel(languages, codes, weights, bias, trust / trust.sum() * len(trust))


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` plus ``language``: ``lang`` (``und`` for null or letterless texts), ``score`` and ``ambiguous``.

    ``score`` is the weight of the chosen language among all, 0 for ``und``; ``ambiguous`` marks scores below 0.6.
    An input column named ``language`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for texts in batches:
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for at in range(0, len(texts) if model.languages else 0, 512):
                shares = model.probabilities(texts.slice(at, 512))
                best[at : at + 512], score[at : at + 512] = shares.argmax(axis=1), shares.max(axis=1)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang", "score"])

    found = F.arrow_udf(predict, "lang string, score double")(F.col(text))
    marked = docs.withColumn("language", found)
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & (F.col("language.lang") != UNKNOWN)
    score = F.when(letters, F.col("language.score")).otherwise(0.0)
    language = F.struct(
        F.when(letters, F.col("language.lang")).otherwise(UNKNOWN).alias("lang"),
        score.alias("score"),
        (score < AMBIGUOUS_BELOW).alias("ambiguous"),
    )
    return marked.withColumn("language", language)

"""Toxic documents by weak supervision.

Many simple voters speak up when they see their word: a given lexicon, and words and word
beginnings that training texts labelled toxic contain far more often than others.  None of them is
trusted as it is.  A generative label model estimates, by expectation
maximisation, how often each voter speaks in toxic and in clean texts; voters that
nearly always speak together share one vote.  The given labels enter as one more
voter, which may err.  A linear classifier is then trained on the posterior
labels, so that it also weighs the words no voter looks at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlens.llm.byte_blocks import LETTERS, Tokens, lower_case, pieces, row_bounds, utf8_bytes
from merchantlens.llm.labelled_rows import balanced_sample

# Insults that serve as the first voters; training texts add those of their own languages.
LEXICON = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

SLOTS = 1 << 22
BEGINNINGS = (5, 7)
SHORTEST_WORD = 4
TEXTS_PER_CLASS = 2500
MOST_VOTERS = 400
MOST_FEATURES = 4000


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(row, slot)``, sorted and distinct: hashed words of four bytes or more and their beginnings."""
    data, offsets = utf8_bytes(texts)
    found = [np.zeros(0, np.int64)]
    for piece in pieces(offsets, 64):
        first, _, low, high = piece
        words = Tokens(lower_case(data[low:high]) if high - low > 1 else data[low:high], *row_bounds(offsets, piece), LETTERS)
        size = words.end - words.begin
        for length in (None, *BEGINNINGS):
            long = size >= (SHORTEST_WORD if length is None else length)
            salt = np.uint64((length or 0) * 0x9E3779B9)
            slots = ((words.hashes(length)[long] ^ salt) & np.uint64(SLOTS - 1)).astype(np.int64)
            found.append((words.row[long] + first) * SLOTS + slots)
    keys = np.unique(np.concatenate(found))
    return keys // SLOTS, keys % SLOTS


@dataclass
class ToxicityModel:
    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array, table: np.ndarray) -> np.ndarray:
        row, slot = text_features(texts)
        margin = self.bias + np.bincount(row, table[slot], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def table(self) -> np.ndarray:
        table = np.zeros(SLOTS, np.float32)
        table[self.slots] = self.weights
        return table


def _collected_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            row, slot = text_features(part.column("text"))
            ends = np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, slot.astype(np.int32))
            yield pa.RecordBatch.from_arrays([part.column("label"), part.column("weight"), lists], ["label", "weight", "slots"])


def find_voters(row: np.ndarray, slot: np.ndarray, labels: np.ndarray, lexicon: tuple[str, ...]) -> np.ndarray:
    """Slots of the lexicon and of words that speak for toxicity: frequent in toxic texts and rare in others."""
    given = text_features(pa.array(["" if w is None else w for w in lexicon]))[1]
    toxic = np.bincount(slot[labels[row] == 1], minlength=SLOTS)
    clean = np.bincount(slot[labels[row] == 0], minlength=SLOTS)
    least = max(3, 0.004 * (labels == 1).sum())
    rate = (toxic / max((labels == 1).sum(), 1)) / ((clean + 0.5) / max((labels == 0).sum(), 1))
    candidates = np.flatnonzero((toxic >= least) & (rate >= 10))
    best = candidates[np.argsort(-toxic[candidates], kind="stable")][:MOST_VOTERS]
    return np.union1d(best, given)


def posterior_labels(votes: np.ndarray, labels: np.ndarray, prior: float) -> np.ndarray:
    """Chance that each text is toxic, from voters of unknown accuracy.

    Rows of ``votes`` are texts, columns are voters.  Accuracies are estimated by
    expectation maximisation, starting from the given labels.  Correlated voters share one vote: each is
    weighed by one over the sum of its squared correlations.
    """
    everyone = np.column_stack([votes, labels == 1]).astype(np.float32)
    spread = everyone - everyone.mean(axis=0)
    scale = np.maximum(np.linalg.norm(spread, axis=0), 1e-6)
    shared = np.square(spread.T @ spread / np.outer(scale, scale))[:-1, :-1]
    share = np.append(1 / np.maximum(shared.sum(axis=1), 1.0), 1.0)
    belief = np.where(labels == 1, 0.9, 0.1)
    for _ in range(25):
        toxic = (belief @ everyone + 0.1) / (belief.sum() + 1)
        clean = ((1 - belief) @ everyone + 0.1) / ((1 - belief).sum() + 1)
        spoke, silent = np.log(toxic / clean), np.log((1 - toxic) / (1 - clean))
        odds = everyone @ (share * (spoke - silent)) + (share * silent).sum() + np.log(prior / (1 - prior))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def fit_toxicity(
    labelled: DataFrame,
    text: str,
    label: str,
    lexicon: tuple[str, ...] = LEXICON,
    texts_per_class: int = TEXTS_PER_CLASS,
    weight: str | None = None,
) -> ToxicityModel:
    """Fit on about ``texts_per_class`` texts labelled 1 (toxic) and as many labelled 0.

    If the rows are such a sample already, ``weight`` names the column that says how many rows each of them stands for.
    Without labels of both kinds, the lexicon alone decides.
    """
    rows = labelled.withColumns({"text": F.coalesce(F.col(text), F.lit("")), "label": F.col(label).cast("int")}).where("label in (0, 1)")
    sample = rows.withColumn("weight", F.col(weight)) if weight else balanced_sample(rows, "label", texts_per_class)
    found = sample.select("text", "label", "weight").mapInArrow(
        _collected_features, "label int, weight double, slots array<int>"
    ).toArrow()
    labels, weight = found.column("label").to_numpy(), found.column("weight").to_numpy()
    if len(set(labels.tolist())) < 2:
        slots = np.unique(text_features(pa.array(lexicon))[1])
        return ToxicityModel(slots, np.full(len(slots), 4.0), -4.0)
    lists = found.column("slots").combine_chunks()
    slot, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    row = np.repeat(np.arange(len(labels)), sizes)

    voters = find_voters(row, slot, labels, lexicon)
    heard = np.isin(slot, voters)
    votes = np.zeros((len(labels), len(voters)), np.float32)
    votes[row[heard], np.searchsorted(voters, slot[heard])] = 1
    target = posterior_labels(votes, labels, 0.5)

    # Other words enter by how strongly they go with the posterior labels.
    total = np.bincount(slot, minlength=SLOTS)
    toxic = np.bincount(slot, target[row], minlength=SLOTS)
    lift = np.abs(toxic - total * target.mean()) / np.sqrt(total + 1.0)
    others = np.flatnonzero(total >= 0.01 * len(labels))
    features = np.union1d(others[np.argsort(-lift[others])][: MOST_FEATURES - len(voters)], voters)
    inside = np.isin(slot, features)
    at, of = np.searchsorted(features, slot[inside]), row[inside]
    size = np.where(np.isin(features, voters), 1.0, 0.1)  # common words get small weights
    weights, bias, speed, bias_speed = np.zeros(len(features)), 0.0, np.zeros(len(features)), 0.0
    importance = weight / weight.mean()
    importance = np.where(labels == 1, importance / importance[labels == 1].mean(), importance / importance[labels == 0].mean())
    for _ in range(400):
        margin = bias + np.bincount(of, (weights * size)[at], minlength=len(labels))
        pull = importance * (target - 1 / (1 + np.exp(-np.clip(margin, -30, 30)))) / len(labels)
        speed = 0.9 * speed + np.bincount(at, pull[of], minlength=len(features)) * size - 1e-5 * weights
        bias_speed = 0.9 * bias_speed + pull.sum()
        weights += 2.0 * speed
        bias += 2.0 * bias_speed
    return ToxicityModel(features, weights * size, float(bias))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """``docs`` plus ``output`` (0 to 1, higher is more toxic); null and empty texts get the score of a text without words.

    An input column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = shared.value.table()
        for texts in batches:
            parts = [shared.value.scores(texts.slice(at, 256), table) for at in range(0, len(texts), 256)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn(output, F.arrow_udf(score, "double")(F.col(text)))

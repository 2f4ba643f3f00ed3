"""A training corpus from raw documents, in five stages.

Each stage reads the documents that the stage before it kept.  ``run`` applies them to the
``documents`` table of a folder and writes every stage's result, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlens.llm.piece_tokens import with_pieces
from merchantlens.llm.queries import PIECE_MODEL, labelled_documents, table
from merchantlens.llm.repeated_passages import cut_repeated_passages
from merchantlens.llm.simhash import one_of_each_group
from merchantlens.llm.source_mix import mix_sources
from merchantlens.llm.steps import free_name, written
from merchantlens.llm.toxicity import fit_toxicity, with_toxicity

TOXIC_FROM = 0.5
PASSAGE_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects; null and empty texts stay."""
    labels = table(spark, folder, "labels")
    model = fit_toxicity(labelled_documents(docs, labels, "toxic"), "text", "toxic", weight="weight")
    score = free_name(docs, "toxicity")
    return with_toxicity(docs, model, output=score).where(F.col(score) < TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints chain together."""
    return one_of_each_group(docs, shingle_words=3, max_distance=3)


def cut_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 250 bytes or more, about 50 short words, that occur more than once; every document stays, with what is left of it."""
    left = free_name(docs, "passages")
    cut = cut_repeated_passages(docs, min_bytes=PASSAGE_BYTES, whole_characters=True, output=left)
    text = F.when(F.col(f"{left}.n_removed") > 0, F.decode(f"{left}.kept", "UTF-8")).otherwise(F.col("text"))
    cut = cut.withColumn("text", text)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    plan, copy = free_name(docs, "mix"), free_name(docs, "copy")
    mixed = mix_sources(docs, weights=(1.0, 2.0, 3.0), max_repeats=3, output=plan)
    copies = F.when(F.col(f"{plan}.size") == 0, 1).otherwise(F.col(f"{plan}.copies"))
    return mixed.withColumn(copy, F.explode(F.array_repeat(F.lit(0), copies))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the SentencePiece ids of every text as ``ids``, or ``ids_`` where the documents have such a column."""
    pieces = free_name(docs, "pieces")
    encoded = with_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), output=pieces)
    return encoded.select(*docs.columns, F.col(f"{pieces}.ids").alias(free_name(docs, "ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_passages),
    ("source mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` of ``folder`` after all stages, with their ids."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs

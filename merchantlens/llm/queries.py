"""The corpus operators over the ``documents``, ``labels`` and ``embeddings`` tables of a folder.

Every function takes a Spark session and the folder, reads whole tables and
returns one row per document or vector.  Where a result holds digests, they stand for the texts
that the operator itself returns.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlens.llm.kd_sharding import kd_tree_shards
from merchantlens.llm.labelled_rows import balanced_sample
from merchantlens.llm.language_id import fit_languages, with_language
from merchantlens.llm.piece_tokens import with_pieces
from merchantlens.llm.quality_model import fit_quality, with_quality
from merchantlens.llm.ranked_search import best_documents
from merchantlens.llm.repeated_passages import cut_repeated_passages
from merchantlens.llm.simhash import near_duplicate_groups
from merchantlens.llm.source_mix import mix_sources
from merchantlens.llm.steps import written
from merchantlens.llm.token_alignment import with_alignment
from merchantlens.llm.toxicity import fit_toxicity, with_toxicity
from merchantlens.llm.vector_graph import graph_index, nearest_vectors
from merchantlens.llm.version_sketch import fingerprint, likeness, paragraph_digests, sketch, with_next_text
from merchantlens.llm.vector_neighbours import near_duplicate_vectors

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(parts: int) -> Column:
    """One of ``parts`` folds of the documents, fixed by the id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, per_class: int = 2500) -> DataFrame:
    """About ``per_class`` texts of each class outside fold 0 of 5, with their label and weight.

    The sample is drawn from the labels' ids.  These few are sent to the texts, which are not shuffled.
    """
    known = labels.where((fold(5) != 0) & F.col(label).isin(0, 1)).select("doc_id", label)
    sample = balanced_sample(known, label, per_class, draw_by="doc_id")
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 16 shards of nearly equal bytes."""
    return kd_tree_shards(table(spark, folder, "documents"), shards=16).select(
        "doc_id",
        "size",
        F.col("text_crc").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def version_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How like each document's fingerprint is to that of an edited version and to that of the next document.

    The edited version has its second half replaced by the beginning of the next document.
    """
    docs = with_next_text(table(spark, folder, "documents"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    start = F.substring("text", F.lit(1), F.char_length("text") - half)
    edited = F.concat(start, F.substring("next_text", F.lit(1), half))
    docs = docs.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        sketch(paragraph_digests(F.col("text"))).alias("own"),
        sketch(paragraph_digests(edited)).alias("edited"),
        sketch(paragraph_digests(F.col("next_text"))).alias("following"),
    )
    docs = written(docs, "version-paragraphs")
    return docs.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def language_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out third."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs.where(fold(3) != 1), "text", "lang")
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold(3) == 1).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.ambiguous",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from ``labels.quality`` outside the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(labelled_documents(docs, table(spark, folder, "labels"), "quality"), "text", "quality", weight="weight")
    score = F.col("quality_score")
    return with_quality(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from ``labels.toxic`` outside the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(labelled_documents(docs, table(spark, folder, "labels"), "toxic"), "text", "toxic", weight="weight")
    score = F.col("toxicity")
    return with_toxicity(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once 400-byte passages that occur elsewhere are gone.

    Cuts fall between bytes, so ``text`` shows a character that was cut through as U+FFFD; the digest is of the exact bytes.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return cut_repeated_passages(docs, min_bytes=400).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "passages.n_removed",
        "passages.n_spans",
        F.sha2("passages.kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("passages.kept").cast("string")).alias("text"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document id of its group of near duplicates."""
    docs = table(spark, folder, "documents")
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def piece_encoding(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids and the text decoded from them, as digests.

    The model defaults to the one in the folder that the environment variable TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    pieces = with_pieces(table(spark, folder, "documents").select("doc_id", "text"), model_file)
    return pieces.select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
    )


def longer_first(size: Column) -> Column:
    """Rates to start a mix from: a copy of a longer document carries more context.  At most 1, for 1,000 words or more."""
    return F.least(F.ln(size + 2) / math.log(1002), F.lit(1.0))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, with sources weighed 1, 2, 3 in turn and longer documents preferred."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, weights=(1.0, 2.0, 3.0), max_repeats=3, prior=longer_first)
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken")
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near duplicates under the same label and its group."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"), least_cosine=0.98)


def vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one, by cosine."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(graph_index(vectors, copies=6), vectors.where("vec_id % 50 = 0"), k=5)


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=10)


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a SentencePiece model meet in every document.

    ``tokenizers`` is the folder of both files and defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = table(spark, folder, "documents").select("doc_id", "text")
    aligned = with_alignment(docs, os.path.join(tokenizers, BYTE_TOKENIZER), os.path.join(tokenizers, PIECE_MODEL))
    counts = [F.col(f"alignment.{name}") for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    groups = F.when(F.col("alignment.n_a") > 0, F.sha2("alignment.groups", 256)).otherwise("")
    return aligned.select("doc_id", *counts, groups.alias("groups_sha256"))

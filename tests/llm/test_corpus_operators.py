"""The corpus operators on small tables made up for the tests, against brute-force versions.

The rows include null and empty texts, repeated rows, null keys and a clashing extra column.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from merchantlens.llm.components import connected_components
from merchantlens.llm.kd_sharding import kd_tree_shards
from merchantlens.llm.language_id import fit_languages, with_language
from merchantlens.llm.piece_tokens import with_pieces
from merchantlens.llm.quality_model import fit_quality, with_quality
from merchantlens.llm.queries import passage_removal
from merchantlens.llm.repeated_passages import cut_repeated_passages
from merchantlens.llm.simhash import near_duplicate_groups, one_of_each_group
from merchantlens.llm.source_mix import mix_sources
from merchantlens.llm.toxicity import fit_toxicity, with_toxicity
from merchantlens.llm.vector_neighbours import near_duplicate_vectors
from merchantlens.llm.version_sketch import likeness, paragraph_digests, sketch, with_next_text

SCHEMA = "doc_id long, text string, lang string, source string, text_hash string"
WORDS = ["oak", "elm", "fir", "ash", "yew", "lime", "pine", "rowan", "cedar", "été"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    shared = sentence(rng, 40)
    long = sentence(rng, 300)
    made = [sentence(rng, n) for n in (1, 2, 3, 30, 80, 150)]
    made += [f"{sentence(rng, 20)} {shared} {sentence(rng, 15)}" for _ in range(4)]
    return made + [None, "", " \n", "aaaa" * 60, long, long, long[:-5] + "birch", "x" * 500, "oak\n" * 90]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", None, "fr"][i % 3], ["a", "b", None][i % 3], "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}


def test_passage_removal_returns_the_remaining_text(spark, tmp_path):
    shared = " ".join(f"w{i}" for i in range(120))  # 489 bytes, made up for the test
    texts = [(1, f"one {shared} uno"), (2, f"two {shared} dos"), (3, "three"), (4, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    left = {r.doc_id: (r.text, r.n_bytes - r.n_removed) for r in passage_removal(spark, str(tmp_path)).collect()}
    # The blanks around the passage are shared too.
    assert left == {1: ("oneuno", 6), 2: ("twodos", 6), 3: ("three", 5), 4: ("", 0)}


@pytest.mark.parametrize("size", [40, 150])
def test_passages_match_brute_force(docs, texts, empty, size):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + size] for t in raw for i in range(len(t) - size + 1))
    for row in cut_repeated_passages(docs, min_bytes=size).collect():
        text = raw[row.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if seen[text[i : i + size]] > 1:
                gone[i : i + size] = True
        assert bytes(row.passages.kept) == bytes(np.frombuffer(text, np.uint8)[~gone])
        assert row.passages.n_removed == gone.sum() and row.text_hash == "extra"
    assert cut_repeated_passages(empty, min_bytes=size).count() == 0


def test_simhash_groups_match_brute_force(spark, docs, texts, empty):
    prints = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        hashes = [xxhash.xxh64_intdigest(" ".join(words[j : j + 3]), 42) for j in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    got = near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == group
    kept = one_of_each_group(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns
    nameless = spark.createDataFrame([(None, "a b c", None, None, None)] * 2, SCHEMA)
    assert one_of_each_group(nameless).count() == 1 and near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_every_distance_links_exactly(spark, distance):
    from merchantlens.llm.simhash import fingerprint_groups

    base = 0x0123456789ABCDEF
    flips = [(), (1,), (40,), (3, 50), (5, 9, 60), (20, 21, 22), (1, 2, 33, 34)]
    for flip in flips:
        other = base
        for bit in flip:
            other ^= 1 << bit
        pair = spark.createDataFrame([(base,), (other,)], "fingerprint long")
        linked = fingerprint_groups(pair, distance).count() == 2
        assert linked == (0 < len(flip) <= distance)


def test_pieces_match_the_library(docs, texts, empty):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in with_pieces(docs, path).collect():
        ids = model.encode(texts[row.doc_id] or "")
        assert row.pieces.ids == ids and row.pieces.decoded == model.decode(ids)
    assert with_pieces(empty, path).count() == 0


def test_mix_meets_its_targets(spark, docs, empty):
    rng = random.Random(1)
    rows = [(i, sentence(rng, rng.randint(1, 60)), None, "abcd"[i % 4] if i % 9 else None, None) for i in range(900)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    taken, target = Counter(), {}
    for r in mixed:
        assert 0 <= r.mix.copies <= 3 and r.mix.size == len(r.text.split())
        taken[r.source] += r.mix.copies * r.mix.size
        target[r.source] = r.mix.target
    assert sum(target.values()) == pytest.approx(sum(r.mix.size for r in mixed))
    # Whole documents of up to 60 words are taken, so half of one may be missing or too much.
    assert {s: taken[s] for s in target} == pytest.approx(target, abs=30)
    assert mix_sources(docs).count() == docs.count() and mix_sources(empty).count() == 0


def test_mix_stays_close_to_the_prior_and_meets_its_targets(spark):
    rng = random.Random(11)
    # The prior of a text is made up: its number in the text's own column "lang".
    rows = [(i, sentence(rng, rng.randint(1, 60)), str(rng.choice([0.01, 0.2, 1, 5])), "abc"[i % 3], None) for i in range(600)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), prior=lambda size: F.col("lang").cast("double")).collect()
    for source in "abc":
        own = [r for r in mixed if r.source == source]
        size, prior = np.array([r.mix.size for r in own]), np.array([float(r.lang) for r in own])
        low, high = -20.0, 20.0
        for _ in range(80):
            tilt = (low + high) / 2
            rate = np.minimum(3, prior * np.exp(tilt))
            low, high = (tilt, high) if rate @ size < own[0].mix.target else (low, tilt)
        assert [r.mix.rate for r in own] == pytest.approx(rate.tolist(), rel=1e-6)
        assert all(np.floor(r.mix.rate) <= r.mix.copies <= np.ceil(r.mix.rate) for r in own)
        assert size @ [r.mix.copies for r in own] == pytest.approx(own[0].mix.target, abs=30)


def test_columns_with_the_names_of_results_and_helpers_stay(spark, docs):
    import corpus_pipeline

    names = ["toxicity", "passages", "mix", "copy", "pieces", "ids", "_document", "_key", "_copy", "_runs", "_source", "_plan"]
    clashing = docs.withColumns({name: F.lit(name) for name in names})
    stages = [corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_passages, corpus_pipeline.mix, corpus_pipeline.encode]
    for stage in stages:
        result = stage(spark, clashing, "")
        found = result.select(names).distinct().collect()
        assert [tuple(row) for row in found] == [tuple(names)] and result.columns[: len(clashing.columns)] == clashing.columns
    labels = spark.createDataFrame([(i, i % 2) for i in range(19)], "doc_id long, toxic int")
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/made-up-labels"
    labels.write.mode("overwrite").parquet(f"{folder}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, clashing, folder)
    assert kept.columns == clashing.columns and {r.toxicity for r in kept.collect()} == {"toxicity"}


def test_equal_texts_share_a_shard_unless_they_are_heavy(spark):
    rng = random.Random(12)
    common = [sentence(rng, 40) for _ in range(30)]
    rows = [(i, common[i % 30] if i % 4 == 0 else sentence(rng, 40), "en", "ab"[i % 2], None) for i in range(4000)]
    got = kd_tree_shards(spark.createDataFrame(rows, SCHEMA), shards=4).collect()
    shards = defaultdict(set)
    for r in got:
        shards[rows[r.doc_id][1]].add(r.shard)
    size = Counter()
    for r in got:
        size[r.shard] += r["size"]
    assert all(len(s) == 1 for s in shards.values()) and max(size.values()) < 1.1 * min(size.values())


def test_shards_are_even_and_numbered(spark, docs, empty):
    rng = random.Random(2)
    rows = [(i, sentence(rng, rng.randint(5, 60)) if i % 3 else "one text of a third", "en", "abcd"[i % 4], None) for i in range(3000)]
    size, slots = Counter(), defaultdict(list)
    for r in kd_tree_shards(spark.createDataFrame(rows, SCHEMA), shards=5).collect():
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(size) == list(range(5)) and max(size.values()) < 1.08 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert kd_tree_shards(docs, target_bytes=800).count() == docs.count() and kd_tree_shards(empty, shards=4).count() == 0


def test_likeness_is_the_share_of_common_paragraphs(spark, docs, texts):
    rows = with_next_text(docs).collect()
    assert {r.doc_id: r.next_text for r in rows} == {i: texts[(i + 1) % len(texts)] or "" for i in range(len(texts))}
    rng = random.Random(3)
    lines = [sentence(rng, 6) + str(i) for i in range(60)]
    pairs = [(lines[:a], lines[b:c]) for a, b, c in ((0, 0, 0), (1, 0, 1), (10, 5, 20), (60, 30, 60), (30, 30, 60), (60, 0, 59))]
    frame = spark.createDataFrame([("\n".join(a), "\n".join(b)) for a, b in pairs], "a string, b string")
    frame = frame.select(sketch(paragraph_digests(frame.a)).alias("a"), sketch(paragraph_digests(frame.b)).alias("b"))
    for row in frame.select("a", "b", likeness(frame.a, frame.b).alias("like")).collect():
        a, b = set(row.a.digests), set(row.b.digests)
        assert row.like == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_likeness_of_long_texts_and_clashing_digests_is_exact(spark):
    rng = np.random.default_rng(8)
    long = rng.integers(-(2**63), 2**63 - 1, 15_000).tolist()
    # Made-up digests that all fall into the same three cells.
    clashing = [7 * i for i in range(1, 61)]
    pairs = [(long[:10_000], long[5_000:]), (clashing[:2] + long[:6], long[:6]), (clashing[:40], clashing[20:])]
    frame = spark.createDataFrame(pairs, "a array<long>, b array<long>")
    frame = frame.select(sketch(frame.a).alias("a"), sketch(frame.b).alias("b"))
    got = [row.like for row in frame.select(likeness(frame.a, frame.b).alias("like")).collect()]
    assert got == pytest.approx([len(set(a) & set(b)) / len(set(a) | set(b)) for a, b in pairs])


def test_small_edits_of_a_long_line_leave_most_of_it_alike(spark):
    line = "".join(f"{i:05d} " for i in range(200))
    edited = line[:400] + "#" + line[401:900] + "#" + line[901:]
    frame = spark.createDataFrame([(line, edited)], "a string, b string")
    frame = frame.select(sketch(paragraph_digests(frame.a)).alias("a"), sketch(paragraph_digests(frame.b)).alias("b"))
    assert frame.select(likeness(frame.a, frame.b)).first()[0] > 0.7


def test_small_differences_come_from_the_fingerprints_alone(spark):
    digests = np.random.default_rng(10).integers(-(2**63), 2**63 - 1, 43).tolist()
    frame = spark.createDataFrame([(digests[:40], digests[4:])], "a array<long>, b array<long>")
    frame = frame.select(sketch(frame.a).alias("a"), sketch(frame.b).alias("b"))
    # Digests replaced by others of the same number: what differs must be read from the cells.
    blank = [F.struct(F.array_repeat(F.lit(0).cast("long"), n).alias("digests"), f"{c}.cells") for c, n in (("a", 40), ("b", 39))]
    frame = frame.select(blank[0].alias("a"), blank[1].alias("b"))
    assert frame.select(likeness(frame.a, frame.b)).first()[0] == pytest.approx(36 / 43)


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(scale=0.06, size=16)).tolist(), i % 2) for i in range(240)]
    rows += [(240, rows[0][1], 0), (241, rows[0][1], None), (242, None, 0), (243, [0.0] * 16, 0), (244, [float("nan")] * 16, 0), (245, [], 0)]
    vectors = np.array([v if v and len(v) == 16 else [0.0] * 16 for _, v, _ in rows])
    norm = np.linalg.norm(np.nan_to_num(vectors), axis=1)
    units = np.nan_to_num(vectors) / np.where(norm == 0, 1, norm)[:, None]
    label = np.array([-i - 1 if k is None else k for i, (_, _, k) in enumerate(rows)])
    linked = (units @ units.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(rows), dtype=bool)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(linked, group, len(rows)).min(axis=1))
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (linked[i].sum(), group[i]) for i in range(len(rows))}


def test_lone_pairs_are_found_in_a_large_crowded_label(spark):
    rng = np.random.default_rng(9)
    n, pairs = 9000, 400
    topic = rng.normal(size=64)
    vectors = topic / np.linalg.norm(topic) * 3 + rng.normal(size=(n, 64)) / 8
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    units[:pairs] = units[pairs : 2 * pairs] + rng.normal(size=(pairs, 64)) * 0.195 / 8
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (units @ units.T >= 0.98).sum(axis=1) - 1
    assert 200 < links.sum() < 1000
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(units)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in near_duplicate_vectors(frame).collect()}
    assert [got[i] for i in range(n)] == links.tolist()


def test_models_learn_and_stand_odd_rows(spark, docs, empty):
    rng = random.Random(6)
    kinds = {"x": ["der", "und", "nicht", "ein"], "y": ["the", "and", "not", "one"], "z": ["le", "et", "pas", "une"]}
    # Made-up texts: every third repeats one word, and every fifth holds a word of the lexicon.
    rows = []
    for i in range(600):
        lang = "xyz"[i % 3]
        words = [rng.choice(kinds[lang]) for _ in range(25)]
        words = words if i % 4 else [words[0]] * 25
        rows.append((i, " ".join([*words, "scum"] if i % 5 == 0 else words), lang, int(i % 4 > 0), int(i % 5 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, good int, toxic int")
    seen, held = frame.where("doc_id < 400"), frame.where("doc_id >= 400")
    found = with_language(held, fit_languages(seen, "text", "lang")).collect()
    assert np.mean([r.language.lang == r.lang for r in found]) > 0.95
    quality, toxicity = fit_quality(seen, "text", "good"), fit_toxicity(seen, "text", "toxic")
    assert np.mean([(r.quality_score >= 0.5) == r.good for r in with_quality(held, quality).collect()]) > 0.95
    assert np.mean([(r.toxicity >= 0.5) == r.toxic for r in with_toxicity(held, toxicity).collect()]) > 0.95
    unlabelled = fit_languages(empty, "text", "lang")
    assert {r.language.lang for r in with_language(docs, unlabelled).collect()} == {"und"}
    assert all(0 <= r.toxicity <= 1 for r in with_toxicity(docs, toxicity).collect())
    assert all(0 <= r.quality_score <= 1 for r in with_quality(docs, fit_quality(frame.limit(0), "text", "good")).collect())

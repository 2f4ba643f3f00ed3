"""Vector search, ranked lexical search and tokenizer alignment on small tables made up for the tests, against brute force."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from merchantlens.llm import ranked_search, token_alignment, vector_graph
from merchantlens.llm.ranked_search import best_documents
from merchantlens.llm.token_alignment import Aligner, PerfectHash, byte_level_letters, with_alignment
from merchantlens.llm.vector_graph import graph_index, nearest_vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SYLLABLES = ["ka", "LO", "mi", "ñe", "ß", "to7", "É", "ru", "sen", "中文"]


def made_text(rng: random.Random, words: int) -> str:
    return "".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) + rng.choice([" ", " ", "\n", ", ", "  "]) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    odd = [None, "", " ", "\n\n", "  two  blanks ", "a  b", "a  b", "x　 y 　", "▁mark", "<|endoftext|> <s>", "tab\t end \t", "it's 'll", "\U0001f600 \U0001f600"]
    copies = [made_text(rng, 25)] * 30
    # Longer than the pieces in which texts are read.
    long = [made_text(rng, 40) * 4000, "q" * 1_200_000]
    return odd + copies + [made_text(rng, rng.randint(1, 60)) for _ in range(150)] + long


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i != 20 else None, t, "kept", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, alignment string, id string").repartition(5)


# --- vectors ------------------------------------------------------------------------------------


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    near = [(centres[i % 12] + 0.3 * rng.normal(size=16)).tolist() for i in range(1500)]
    odd = [None, [0.0] * 16, [math.nan] + [1.0] * 15, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, []]
    made = near + [near[0]] * 400 + [[2 * x for x in near[1]]] + odd
    return [(i, v, "extra") for i, v in enumerate(made)] + [(None, near[2], "extra")]


def test_vector_search_finds_the_nearest(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_graph, "LEAST_SHARD", 400)
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, node string").repartition(4)
    index = graph_index(table, copies=6).cache()
    assert index.select("shard").distinct().count() > 1
    usable = {i: np.array(v) for i, v, _ in vectors if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    assert index.count() == len({tuple(v) for v in usable.values()})
    found = {}
    for r in nearest_vectors(index, table.where("vec_id % 10 = 0"), k=5).collect():
        found.setdefault(r.query_id, []).append(r)
    ids = np.array(list(usable))
    units = np.array([v / np.linalg.norm(v) for v in usable.values()])
    hits = 0
    assert set(found) == {i for i in usable if i % 10 == 0}
    for query, rows in found.items():
        rows.sort(key=lambda r: r["rank"])
        cosine = units @ units[np.flatnonzero(ids == query)[0]]
        exact = [i for i in ids[np.lexsort((ids, -cosine.round(12)))] if i != query][:5]
        hits += len(set(exact) & {r.vec_id for r in rows})
        assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5] and query not in {r.vec_id for r in rows}
        assert np.allclose([r.score for r in rows], cosine[np.searchsorted(ids, [r.vec_id for r in rows])], atol=1e-12)
    assert hits >= 0.95 * 5 * len(found)
    # All copies of one vector are equally near, so the smallest ids are found.
    assert [r.vec_id for r in found[1600]] == [0, 1500, 1501, 1502, 1503]


def test_vector_search_with_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 0.0])], schema)
    rows = nearest_vectors(graph_index(few), few, k=5).collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in rows} == {(1, 1, 2), (2, 1, 1)}
    none = few.limit(0)
    assert nearest_vectors(graph_index(none), few).count() == 0
    assert nearest_vectors(graph_index(few), none).count() == 0


def test_every_vector_can_be_reached():
    rng = np.random.default_rng(1)
    clusters = np.repeat(np.eye(8), 60, axis=0) + 1e-4 * rng.normal(size=(480, 8))
    graph = vector_graph.Graph(clusters / np.linalg.norm(clusters, axis=1, keepdims=True))
    reached, edge = {graph.centre}, [graph.centre]
    while edge:
        edge = [n for i in edge for n in graph.edges[i].tolist() if n >= 0 and n not in reached and not reached.add(n)]
    assert len(reached) == 480


# --- ranked search ------------------------------------------------------------------------------


def exact_ranking(docs: list[tuple], items: dict, k: int) -> list[tuple]:
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    holders, n, total = Counter(t for _, c in counts for t in c), len(counts), sum(sum(c.values()) for _, c in counts)
    rows = []
    for item, terms in items.items():
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for t in terms}
        scores = []
        for i, c in counts:
            m = 10 + (90 * sum(c.values()) * n) // total
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if t in c)
            scores += [(-score, i is None, i)] if score > 0 else []
        rows += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("terms_per_pass", [ranked_search.TERMS_PER_PASS, 40])
def test_ranked_search_equals_scoring_every_document(spark, docs, texts, monkeypatch, terms_per_pass):
    monkeypatch.setattr(ranked_search, "TERMS_PER_PASS", terms_per_pass)
    rng = random.Random(8)
    asked = [(i, made_text(rng, 12)) for i in range(12)] + [(20, texts[15]), (21, None), (22, "nowhere"), (None, "ka mi"), (3, "ru extra")]
    items: dict = {}
    for item, text in asked:
        items.setdefault(item, set()).update(TERM.findall((text or "").translate(LOWER)))
    got = best_documents(docs, spark.createDataFrame(asked, "item_id int, text string"), k=7).collect()
    ids = [(i if i != 20 else None, t) for i, t in enumerate(texts)]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, got), key=order) == sorted(exact_ranking(ids, items, 7), key=order)


def test_ranked_search_of_nothing(spark, docs):
    items = spark.createDataFrame([(1, "ka")], "item_id long, text string")
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0


# --- tokenizer alignment ------------------------------------------------------------------------


def aligned_by_hand(texts: list[str | None], byte_file: str, piece_file: str) -> list[tuple]:
    first, second = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    first.encode_special_tokens = True
    letters = byte_level_letters()
    rows, met = [], Counter()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            rows.append(([], [], [], []))
            continue
        a_ends, b_ends = (np.cumsum([len(x) for x in part]).tolist() for part in (a_bytes, b_bytes))
        links, groups, x, y, from_x, from_y = [], [], 0, 0, 0, 0
        while x < len(a):
            links.append((b[y], a[x]))
            at_a, at_b = a_ends[x], b_ends[y]
            x, y = x + (at_a <= at_b), y + (at_b <= at_a)
            if at_a == at_b:
                groups.append(f"{','.join(map(str, a[from_x:x]))}|{','.join(map(str, b[from_y:y]))}")
                from_x, from_y = x, y
        met.update(links)
        rows.append((a, b, groups, links))
    best: dict[int, int] = {}
    for (b, _), n in met.items():
        best[b] = max(best.get(b, 0), n)
    return [
        (len(a), len(b), len(g), len(links), sum(met[p] == best[p[0]] for p in links), sum(met[p] for p in links), ";".join(g))
        for a, b, g, links in rows
    ]


@pytest.mark.parametrize(("pairs_per_pass", "remembered"), [(token_alignment.PAIRS_PER_PASS, 250_000), (60, 50)])
def test_alignment_equals_walking_through_every_text(spark, docs, texts, monkeypatch, pairs_per_pass, remembered):
    monkeypatch.setattr(token_alignment, "PAIRS_PER_PASS", pairs_per_pass)
    monkeypatch.setattr(token_alignment, "REMEMBERED_WORDS", remembered)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    short = [t if t is None or len(t) < 1000 or pairs_per_pass > 60 else "cut" for t in texts]
    table = spark.createDataFrame([(t, "kept") for t in short], "text string, pair string").repartition(3)
    got = with_alignment(table, *files).collect()
    assert {r.pair for r in got} == {"kept"}
    assert sorted(tuple(r.alignment) for r in got) == sorted(aligned_by_hand(short, *files))


def test_marks_behind_words_are_aligned_apart():
    """The texts are random strings made up for this test."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligner = Aligner(*files, with_groups=True)
    aligner.words(pa.array(["so so. so, so!? so's so2"]))
    assert set(aligner.places) == {" so", ".", ",", "!?", "'s", "2"}

    draw = random.Random(5)
    parts = ["so", "Ende", "é", "×", "ñandú", "д", "中", "a\u0301", "s", "ll", "'", "’", ".", ",", "!?", "<", "|>", "7", "42", " ", "  ", "\n", "\t", "_", "▁", "\u00a0"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(3000)]
    places, bounds = aligner.words(pa.array(texts))
    got = []
    for first, end in zip(bounds, bounds[1:]):
        words = places[first:end]
        got.append((*aligner.sizes[words].sum(axis=0).tolist(), ";".join(aligner.groups[i] for i in words)))
    assert got == [(*row[:4], row[6]) for row in aligned_by_hand(texts, *files)]


def test_alignment_of_no_documents(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert with_alignment(spark.createDataFrame([], "text string"), *files).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 50, 20_000))
    numbering = PerfectHash.of(keys)
    assert np.array_equal(np.sort(numbering.look_up(keys)), np.arange(len(keys)))
    assert (numbering.look_up(np.setdiff1d(np.arange(10_000), keys)) == -1).all()

"""SentencePiece encoding and decoding of whole documents.

A piece never continues past a word's end into the next blank, so the segmentation of a
word, with the blanks before it, does not depend on its neighbours.  Each
block of text is therefore cut into marked words, a table of its distinct words is
segmented, and the ids are joined back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlens.llm.byte_blocks import blocks, utf8_bytes

MARK = "▁"
BLOCK_BYTES = 4 << 20
REMEMBERED_WORDS = 200_000
BLANK = 0x20


class PieceEncoder:
    """Encodes Arrow columns of text with a model whose pieces do not cross blanks."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
            raise ValueError("this model has pieces that run from one word into the next")
        self.blank = self.model.piece_to_id(MARK)
        self.known: dict[str, list[int]] = {}

    def segment(self, words: list[str]) -> list[list[int]]:
        """Ids of distinct words, each of which begins with its blanks."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, new = {}, words
        # The model puts one blank before a text by itself; a lone blank would look empty to it.
        self.known.update(zip(new, self.model.encode([w[1:] for w in new], num_threads=1)))
        if " " in self.known:
            self.known[" "] = [self.blank]
        return [self.known[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of the texts and the number of ids of each; null is empty."""
        texts = pc.replace_substring(texts.fill_null(""), MARK, " ")
        filled = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
        data, offsets = utf8_bytes(filled)
        flat = data[offsets[0] : offsets[-1]]
        if not len(flat):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        offsets = offsets - offsets[0]
        starts = flat == BLANK
        starts[1:] &= flat[:-1] != BLANK
        starts[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(starts)
        ends = np.append(starts, len(flat)).astype(np.int64)
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(flat)))
        table = words.dictionary_encode()
        ids = self.segment(table.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        pool = np.fromiter((i for word in ids for i in word), np.int32, int(sizes.sum()))
        at = table.indices.to_numpy()
        size, begin = sizes[at], (np.cumsum(sizes) - sizes)[at]
        until = np.cumsum(size)
        flat_ids = pool[np.repeat(begin - until + size, size) + np.arange(until[-1])]
        per_text = np.concatenate(([0], until))[np.searchsorted(starts, offsets)]
        return flat_ids, np.diff(per_text)

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The texts that the model makes of the ids."""
        return [self.model.decode(part.tolist()) if len(part) else "" for part in np.split(ids, np.cumsum(sizes)[:-1])]


def with_pieces(docs: DataFrame, model_file: str, text: str = "text", output: str = "pieces") -> DataFrame:
    """``docs`` plus ``output``: the ``ids`` of each text, without begin or end ids, and the text ``decoded`` from them.

    ``model_file`` must be readable on every executor.  A null text counts as empty and
    has no ids.  An input column of that name is replaced.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model_file)
        for texts in batches:
            _, offsets = utf8_bytes(texts)
            ids, sizes, decoded = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], []
            for first, end in blocks(offsets, BLOCK_BYTES):
                part, size = encoder.encode(texts.slice(first, end - first))
                ids.append(part)
                sizes.append(size)
                decoded += encoder.decode(part, size)
            ends = np.concatenate(([0], np.cumsum(np.concatenate(sizes)))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"])

    pieces = F.arrow_udf(encode, "ids array<int>, decoded string")
    return docs.withColumn(output, pieces(F.col(text)))

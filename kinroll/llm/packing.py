"""Packing of tokenized documents into sequences of a fixed length.

A document longer than a sequence is first cut into full ones.  What is left of
each document goes, longest first, into the tightest open sequence that still has
room (best-fit decreasing).  A segment tree over remaining capacities finds that
sequence in a few steps.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinroll.llm.common import arrow_schema, as_batch, map_batches, read_table, texts

SEQUENCE = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Documents that one task packs together; each such group wastes part of one
# sequence at most, a few hundredths of a percent.
GROUP_DOCUMENTS = 50_000
# Distinct words, and parts of words, whose ids a task remembers in one generation.
REMEMBERED_WORDS = 300_000

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
PACKED = PIECES + ", sequence_id long, offset long"


class Remembered(dict):
    """Results of ``function`` by argument.

    When full, it keeps one older generation, from which what is still asked for returns.
    """

    def __init__(self, function: Callable[[Any], bytes], size: int = REMEMBERED_WORDS):
        super().__init__()
        self.function, self.size, self.older = function, size, {}

    def __missing__(self, key: Any) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class WordEncoder:
    """Ids of whole texts by a word-level BPE tokenizer, remembering words.

    White space always ends a word of such a tokenizer, so a text's ids are those
    of its words in turn, and each distinct word is encoded once.  Words beyond
    Latin-1, or that may hold a special token, go through the full tokenizer; the
    others go straight to its BPE model, split by its own pattern.
    """

    PLAIN = re.compile(r"[!-;=-~¡-ÿ]+")
    # What the pattern's character classes hold of Latin-1.
    LETTERS, NUMBERS = "a-zA-ZªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾"

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        split = next(p for p in json.loads(definition)["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = re.compile(split["pattern"]["Regex"].replace(r"\p{L}", self.LETTERS)
                                  .replace(r"\p{N}", self.NUMBERS))
        # Byte-level BPE writes printable Latin-1 bytes as themselves, the rest as characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.letter = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.words = Remembered(self._word)
        self.parts = Remembered(self._part)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit numbers."""
        return b"".join(map(self.words.__getitem__, text.encode("utf-8", "replace").split()))

    def _word(self, encoded: bytes) -> bytes:
        word = encoded.decode()
        if self.PLAIN.fullmatch(word):
            return b"".join(map(self.parts.__getitem__, self.pattern.findall(word.lower())))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _part(self, part: str) -> bytes:
        spelled = part if part.isascii() else "".join(map(self.letter.__getitem__, part.encode()))
        return array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python process, so that its tasks share the remembered words."""
    return WordEncoder(definition)


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer's JSON file; by default that in the folder ``TOKENIZER_DIR`` names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text()


def document_pieces(docs: DataFrame, definition: str, sequence: int = SEQUENCE) -> DataFrame:
    """Each document's ids with the closing one, cut into full sequences and a rest.

    NULL and empty texts consist of the closing id alone.  The tokenizer travels with
    the job, so executors need no file.
    """
    width = 4 * sequence

    def run(batch: pa.RecordBatch) -> dict:
        encoder, rows = word_encoder(definition), []
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids = encoder.encode(text) + END_ID.to_bytes(4, "little")
            for at in range(0, len(ids), width):
                part = ids[at:at + width]
                rows.append((doc, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
        return dict(zip(("doc_id", "start", "length", "ids_crc32", "doc_tokens"), zip(*rows)))

    return map_batches(texts(docs), PIECES, run)


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree of their counts."""

    def __init__(self, sequence: int):
        self.leaves = 1 << sequence.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at = [[] for _ in range(self.leaves)]

    def put(self, capacity: int, sequence_id: int) -> None:
        self.at[capacity].append(sequence_id)
        self._add(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the fullest sequence with room for ``need``: its capacity and id."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        capacity = node - self.leaves
        self._add(capacity, -1)
        return capacity, self.at[capacity].pop()

    def _add(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += change
            node >>= 1


def best_fit(lengths: list[int], sequence: int = SEQUENCE) -> list[tuple[int, int]]:
    """The sequence and offset of each piece, longest pieces placed first."""
    placed, opened, following = [(0, 0)] * len(lengths), OpenSequences(sequence), 0
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = opened.take(lengths[piece])
        if room is None:
            room = sequence, following
            following += 1
        capacity, at = room
        placed[piece] = at, sequence - capacity
        if capacity > lengths[piece]:
            opened.put(capacity - lengths[piece], at)
    return placed


def pack_documents(docs: DataFrame, definition: str, sequence: int = SEQUENCE) -> DataFrame:
    """One row per piece: its document, place in it and checksum, and its sequence.

    Documents are dealt by a hash of their id into groups of bounded size that are
    packed side by side; ids of sequences are unique over all groups.
    """
    groups = -(-docs.count() // GROUP_DOCUMENTS) or 1
    form = arrow_schema(PACKED)

    def pack(key: tuple, pieces: pa.Table) -> pa.Table:
        table = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        placed = best_fit(table["length"].to_pylist(), sequence)
        columns = {f.name: table[f.name].combine_chunks() for f in form if f.name in table.column_names}
        first = key[0].as_py() << 32
        columns |= {"sequence_id": [first + s for s, _ in placed], "offset": [o for _, o in placed]}
        return pa.Table.from_batches([as_batch(columns, form)])

    dealt = document_pieces(docs, definition, sequence).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    return dealt.groupBy("part").applyInArrow(pack, PACKED)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, tokenized and packed."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_definition())

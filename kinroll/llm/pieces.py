"""Encoding and decoding of texts with a SentencePiece vocabulary.

An Aho-Corasick automaton over all pieces reads a text once.  At each position its
output links name every piece that ends there, and each relaxes the best score of
a segmentation up to that position (Viterbi).  Words are read side by side, one
position of all of them per step.
"""

from __future__ import annotations

import os
import re
from collections import deque
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinroll.llm.common import map_batches, read_table, texts

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
REMEMBERED_WORDS = 200_000
# Cells of the table that scores a group of words.
STEP_CELLS = 1 << 20


class PieceCodec:
    """Segments texts into the pieces of highest total score, and joins them again.

    Bytes that no piece covers become byte pieces, so every text survives the round
    trip.  A space stands for the model's space mark; one is put before the text.
    """

    def __init__(self, model: bytes, ranks: bool = True):
        """``ranks``: the scores are merge ranks, as in BPE models, and are read as
        logarithms of Zipf frequencies; else they are log-probabilities already."""
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        self.text = [b""] * size
        self.score = np.zeros(size)
        self.byte_id = np.zeros(256, np.int32)
        plain = []
        for i in range(size):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                value = int(piece[3:5], 16)
                self.text[i], self.byte_id[value] = bytes([value]), i
            elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
                self.text[i] = piece.replace(SPACE, " ").encode()
                score = source.get_score(i)
                self.score[i] = -np.log(2 + max(0.0, -score)) if ranks else score
                plain.append(i)
        self.length = np.array([max(1, len(t)) for t in self.text])
        self.byte_score = self.score.min() * 2 - 1
        self._build(plain)
        self.words: dict[bytes, bytes] = {}
        # No piece runs on from a letter to a space or holds a line break, so words can be read one by one.
        apart = all(b" " not in self.text[i].lstrip(b" ") and b"\n" not in self.text[i] for i in plain)
        self.word = re.compile(rb" *[^ \n]+| +|\n" if apart else rb"(?s).+")

    def _build(self, plain: list[int]) -> None:
        """The automaton: next state per byte, the piece that ends in a state, and the
        next shorter one that ends there too."""
        used = sorted({b for i in plain for b in self.text[i]})
        self.column = np.zeros(256, np.int32)
        self.column[used] = np.arange(1, len(used) + 1)
        children, ends = [{}], [-1]
        for i in plain:
            state = 0
            for b in self.text[i]:
                if b not in children[state]:
                    children[state][b] = len(children)
                    children.append({})
                    ends.append(-1)
                state = children[state][b]
            ends[state] = i
        step = np.zeros((len(children), len(used) + 1), np.int32)
        shorter = np.zeros(len(children), np.int32)
        fallback, queue = [0] * len(children), deque([0])
        while queue:
            state = queue.popleft()
            back = fallback[state]
            if state:
                step[state] = step[back]
                shorter[state] = back if ends[back] >= 0 else shorter[back]
            for b, child in children[state].items():
                fallback[child] = int(step[back, self.column[b]]) if state else 0
                step[state, self.column[b]] = child
                queue.append(child)
        self.step, self.shorter, self.ends = step, shorter, np.array(ends, np.int32)

    def segment(self, words: list[bytes]) -> list[bytes]:
        """The best pieces of each word, as 32-bit ids; words in order of length."""
        lengths = np.array([len(w) for w in words])
        n, longest = len(words), int(lengths[-1])
        flat = np.zeros((n, longest), np.uint8)
        flat[np.arange(longest) < lengths[:, None]] = np.frombuffer(b"".join(words), np.uint8)
        best = np.full((n, longest + 1), -np.inf)
        best[:, 0] = 0
        chosen = np.zeros((n, longest + 1), np.int32)
        state = np.zeros(n, np.int32)
        for at in range(longest):
            live = slice(int(np.searchsorted(lengths, at, "right")), n)
            read = flat[live, at]
            best[live, at + 1] = best[live, at] + self.byte_score
            chosen[live, at + 1] = self.byte_id[read]
            state[live] = self.step[state[live], self.column[read]]
            rows = np.arange(live.start, n)
            link = np.where(self.ends[state[live]] >= 0, state[live], self.shorter[state[live]])
            while True:
                rows, link = rows[link > 0], link[link > 0]
                if not len(rows):
                    break
                piece = self.ends[link]
                score = best[rows, at + 1 - self.length[piece]] + self.score[piece]
                better = score > best[rows, at + 1]
                best[rows[better], at + 1] = score[better]
                chosen[rows[better], at + 1] = piece[better]
                link = self.shorter[link]
        found, position, rows = [], lengths.copy(), np.arange(n)
        while len(rows):
            piece = chosen[rows, position[rows]]
            found.append((rows, piece))
            position[rows] -= self.length[piece]
            rows = rows[position[rows] > 0]
        row = np.concatenate([r for r, _ in found][::-1])
        order = np.argsort(row, kind="stable")
        ids = np.concatenate([p for _, p in found][::-1])[order]
        ends = np.cumsum(np.bincount(row, minlength=n)) * 4
        raw = ids.astype("<i4").tobytes()
        return [raw[s:e] for s, e in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode(self, text_list: list[str]) -> list[bytes]:
        """The piece ids of each text, as little-endian 32-bit numbers.  Empty: none."""
        split = [self.word.findall(b" " + t.encode("utf-8", "replace")) if t else [] for t in text_list]
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        fresh = sorted(set().union(*split).difference(self.words), key=len) if split else []
        start = 0
        while start < len(fresh):
            end = start + 1
            while end < len(fresh) and (end + 1 - start) * len(fresh[end]) <= STEP_CELLS:
                end += 1
            self.words.update(zip(fresh[start:end], self.segment(fresh[start:end])))
            start = end
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=1)
def piece_codec(model: bytes) -> PieceCodec:
    """One codec per Python process, so that its tasks share the automaton."""
    return PieceCodec(model)


def piece_model(path: str | None = None) -> bytes:
    """The vocabulary file; by default that in the folder ``TOKENIZER_DIR`` names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes()


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``pieces`` (ids) of each document's whole text; NULL and empty: none."""
    def run(batch: pa.RecordBatch) -> dict:
        ids = piece_codec(model).encode(batch["text"].to_pylist())
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
        values = np.frombuffer(b"".join(ids), "<i4")
        return {"doc_id": batch["doc_id"], "pieces": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))}

    return map_batches(texts(docs), "doc_id long, pieces array<int>", run)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``text`` from ``pieces``; NULL or none: an empty text."""
    def run(batch: pa.RecordBatch) -> dict:
        codec = piece_codec(model)
        return {"doc_id": batch["doc_id"], "text": [codec.decode(ids or []) for ids in batch["pieces"].to_pylist()]}

    return map_batches(encoded.select("doc_id", "pieces"), "doc_id long, text string", run)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, with the checksum of the text they decode to."""
    model = piece_model()
    encoded = encode_pieces(read_table(spark, folder, "documents"), model)

    def run(batch: pa.RecordBatch) -> dict:
        import zlib

        codec = piece_codec(model)
        decoded = [codec.decode(ids) for ids in batch["pieces"].to_pylist()]
        return {"doc_id": batch["doc_id"], "pieces": batch["pieces"],
                "text_crc32": [zlib.crc32(t.encode()) for t in decoded]}

    return map_batches(encoded, "doc_id long, pieces array<int>, text_crc32 long", run).select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "text_crc32")

"""Removal of repeated passages, found by fixed-block anchors.

Every document is cut into blocks of 25 words that do not overlap; these are the
index.  Every rolling window of 25 words probes it.  Any passage of 50 words
contains a whole block of whichever document is taken as the reference, so no
repeat is missed.  Around each hit the match is extended: the windows of 50 words
that cover it are compared in full, and all that an earlier document holds too
are removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kinroll.llm.common import arrow_schema, as_batch, read_table
from kinroll.llm.exchange import (Group, answered, bits, deal, first_holders, planes, slices, smaller_elsewhere,
                                  unbits, with_text)
from kinroll.llm.hashing import WindowHashes, word_hashes

WINDOW = 50
BLOCK = WINDOW // 2
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


class Words:
    """The words of a group of documents as one sequence, and its repeats so far."""

    def __init__(self, group: Group):
        self.group = group
        hashes, self.first = word_hashes(group.encoded)
        self.count = len(hashes)
        self.windows = WindowHashes(hashes)
        self.document = np.repeat(np.arange(len(group.ids)), np.diff(self.first))
        self.rank = group.rank[self.document]

    def starts(self, length: int) -> np.ndarray:
        """Positions where a window of ``length`` words stays within its document."""
        at = np.arange(max(0, self.count - length + 1))
        return at[self.document[at] == self.document[at + length - 1]]

    def probes(self) -> tuple[np.ndarray, ...]:
        """Each rolling window: its position, and the distinct keys, whether each is a
        block of the index, whether several of the group's documents hold it, and the
        window's place among them."""
        at = self.starts(BLOCK)
        keys, low, high, place = first_holders(self.windows.every(BLOCK)[at], self.rank[at])
        indexed = np.zeros(len(keys), bool)
        indexed[place[(at - self.first[self.document[at]]) % BLOCK == 0]] = True
        return at, keys, indexed, low != high, place

    def candidates(self) -> tuple[np.ndarray, ...]:
        """Full windows around anchor hits: position, distinct keys, first holder, place."""
        at, keys, _, several, place = self.probes()
        hit = several | answered(self.group.answers.get(1, []), slices(keys, self.group.spans)[1])
        near = np.zeros(self.count + WINDOW + 1, np.int64)
        anchors = at[hit[place]]
        np.add.at(near, np.maximum(0, anchors - (WINDOW - BLOCK)), 1)
        np.add.at(near, anchors + 1, -1)
        full = self.starts(WINDOW)
        full = full[np.cumsum(near)[full] > 0]
        keys, low, _, place = first_holders(self.windows.every(WINDOW)[full], self.rank[full])
        return full, keys, low, place

    def removed(self) -> np.ndarray:
        """Which words a window covers that an earlier document holds too."""
        at, keys, low, place = self.candidates()
        earlier = answered(self.group.answers.get(2, []), slices(keys, self.group.spans)[1])
        gone = at[earlier[place] | (self.rank[at] > low[place])]
        cover = np.zeros(self.count + 1, np.int64)
        np.add.at(cover, gone, 1)
        np.add.at(cover, gone + WINDOW, -1)
        return np.cumsum(cover)[:-1] > 0


def ask_blocks(group: Group) -> list[dict]:
    _, keys, indexed, _, _ = Words(group).probes()
    spans, starts = slices(keys, group.spans)
    # The low half of a key is enough here: a chance hit is only looked at in vain.
    return [{"span": span, "keys": keys[s:e].astype(np.uint32).tobytes(), "more": bits(indexed[s:e])}
            for span, s, e in zip(spans.tolist(), starts[:-1], starts[1:])]


def match_blocks(asked: list[dict]) -> list[bytes]:
    """For each key, whether it is a block of the index and several groups hold it."""
    keys = np.concatenate([np.frombuffer(a["keys"], np.uint32) for a in asked])
    indexed = np.concatenate([unbits(a["more"], len(a["keys"]) // 4) for a in asked])
    blocks, counts = np.unique(keys, return_counts=True)
    blocks = np.intersect1d(blocks[counts > 1], keys[indexed])
    at = np.minimum(np.searchsorted(blocks, keys), max(0, len(blocks) - 1))
    hit = blocks[at] == keys if len(blocks) else np.zeros(len(keys), bool)
    return [bits(part) for part in np.split(hit, np.cumsum([len(a["keys"]) // 4 for a in asked])[:-1])]


def ask_windows(group: Group) -> list[dict]:
    _, keys, low, _ = Words(group).candidates()
    spans, starts = slices(keys, group.spans)
    return [{"span": span, "keys": planes(keys[s:e]), "firsts": planes(group.distinct[low[s:e]])} for span, s, e in zip(spans.tolist(), starts[:-1], starts[1:])]


def _each_document(docs: DataFrame, schema, finish) -> DataFrame:
    """Apply ``finish`` to every group and to its words with their repeats marked."""
    corpus = deal(docs)
    found = corpus.ask(1, ask_blocks, match_blocks)
    found = corpus.ask(2, ask_windows, smaller_elsewhere, found)

    def judge(part: int, group: Group) -> pa.Table:
        words = Words(group)
        gone = words.removed()
        return finish(group, [gone[s:e] for s, e in zip(words.first[:-1], words.first[1:])])

    return corpus.each_group(judge, schema, found)


def _kept(words: list[bytes], gone: np.ndarray) -> bytes:
    return b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if gone.any() else b" ".join(words)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: its words, how many are removed, and a digest of those kept.

    A word goes if a window of 50 words that covers it also stands in a document with
    a smaller id.  Windows are judged on the texts as given.  NULL and empty texts
    have no words; texts of fewer than 50 words stay whole.
    """
    form = arrow_schema(RESULT)

    def finish(group: Group, gone: list[np.ndarray]) -> pa.Table:
        digests = [hashlib.sha256(_kept(t.split(), g)).hexdigest() for t, g in zip(group.encoded, gone)]
        return pa.Table.from_batches([as_batch({
            "doc_id": group.ids, "n_words": [len(g) for g in gone], "n_removed": [int(g.sum()) for g in gone],
            "kept_sha256": digests}, form)])

    return _each_document(docs.select("doc_id", "text"), RESULT, finish)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with the text that is left; words around a removed passage are joined by single spaces."""
    names = docs.columns

    def finish(group: Group, gone: list[np.ndarray]) -> pa.Table:
        return with_text(group, [(_kept(t.split(), g) if g.any() else t).decode() for t, g in zip(group.encoded, gone)], names)

    return _each_document(docs, docs.schema, finish)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of every document."""
    return repeated_passages(read_table(spark, folder, "documents"))

"""Removal of repeated byte strings, by sorting suffixes in shards.

Any string of 50 bytes contains one short anchor that is chosen by its content
alone, so every copy of the string has the same anchor at the same place.  Anchors
that only one document holds are dropped; nothing around them repeats.  The rest
are dealt by content into shards, with the bytes around them.  A shard sorts the
suffixes that start at its anchors and notes how long a prefix neighbours share.
The order of the suffixes that start up to 30 bytes earlier is induced from that:
each is a pair of what precedes the anchor and the rank of what follows.  Suffixes
that share 50 bytes form a class, and its smallest document keeps the string.

The queues between these steps are Spark's shuffles, which sort on disk, so no
shard and no step needs more memory than a group of a few megabytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kinroll.llm.common import arrow_schema, as_batch, read_table
from kinroll.llm.exchange import Group, answered, bits, deal, first_holders, planes, slices, unplanes, with_text
from kinroll.llm.hashing import BASE, BYTE_VALUE, WindowHashes, mix

LENGTH = 50
ANCHOR = 20
LEFT = LENGTH - ANCHOR
AROUND = LEFT + LENGTH
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
LOW_HALF = np.uint64(0xFFFFFFFF)


class Suffixes:
    """The bytes of a group of documents as one sequence, with its anchors.

    ``at``: where each anchor starts; ``low`` and ``high``: the first and last string of
    50 bytes that it stands for; ``key``: its content; ``document``: where it is.
    """

    def __init__(self, group: Group):
        self.group = group
        self.flat = np.frombuffer(b"".join(group.encoded), np.uint8)
        self.begin = np.cumsum([0, *map(len, group.encoded)])
        self.windows = WindowHashes(BYTE_VALUE[self.flat])
        content = self.windows.every(ANCHOR)
        count = max(0, len(self.flat) - LENGTH + 1)
        # The smallest content among the anchors within each string, the leftmost of equal ones.
        least = (content & ~LOW_HALF) | np.arange(len(content), dtype=np.uint64)
        width = 1
        while 2 * width <= LEFT + 1:
            least = np.minimum(least[:-width], least[width:]) if len(least) > width else least[:0]
            width *= 2
        rest = LEFT + 1 - width
        least = np.minimum(least[:count], least[rest:rest + count]) if count else least[:0]
        start = np.arange(count)
        document = np.searchsorted(self.begin, start, "right") - 1
        whole = start + LENGTH <= self.begin[document + 1]
        start, document, chosen = start[whole], document[whole], (least[whole] & LOW_HALF).astype(np.int64)
        fresh = np.ones(len(start), bool)
        fresh[1:] = (chosen[1:] != chosen[:-1]) | (document[1:] != document[:-1])
        runs = np.flatnonzero(fresh)
        self.at, self.document, self.low = chosen[runs], document[runs], start[runs]
        self.high = start[np.append(runs[1:], len(start)) - 1] if len(start) else start
        self.key = content[self.at]
        self.rank = group.rank[self.document]

    def shared(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct contexts of the anchors that another document holds too.

        Returns the anchors, their place among the contexts, one anchor for each context
        (in order of content) and the first document that holds it.
        """
        keys, first, last, place = first_holders(self.key, self.rank)
        hit = (first != last) | answered(self.group.answers.get(1, []), slices(keys, self.group.spans)[1])
        anchors = np.flatnonzero(hit[place])
        at, low, high = self.at[anchors], self.low[anchors], self.high[anchors]
        shape = mix(((at - low) * 64 + at - high).astype(np.uint64) * BASE)
        context = mix(self.windows.of(low, high + LENGTH) ^ shape)
        order = np.lexsort((self.rank[anchors], context, self.key[anchors]))
        fresh = np.ones(len(order), bool)
        fresh[1:] = context[order][1:] != context[order][:-1]
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(fresh) - 1
        one = anchors[order[fresh]]
        return anchors, place, one, self.rank[one]

    def removed(self) -> np.ndarray:
        """Which bytes a string covers that an earlier document holds too."""
        anchors, place, one, first = self.shared()
        later = np.frombuffer(b"".join(self.group.answers.get(2, [])), np.uint32)
        cover = np.zeros(len(self.flat) + 1, np.int64)
        copies = anchors[self.rank[anchors] > first[place]]
        np.add.at(cover, self.low[copies], 1)
        np.add.at(cover, self.high[copies] + LENGTH, -1)
        own = self.rank[anchors] == first[place]
        anchors, later = anchors[own], later[place[own]]
        for back in range(LEFT + 1):
            start = self.at[anchors[(later >> np.uint32(back)) & np.uint32(1) == 1]] - back
            np.add.at(cover, start, 1)
            np.add.at(cover, start + LENGTH, -1)
        return np.cumsum(cover)[:-1] > 0


def ask_anchors(group: Group) -> list[dict]:
    keys = np.unique(Suffixes(group).key)
    spans, starts = slices(keys, group.spans)
    # The low half of a key is enough here: a chance hit is only looked at in vain.
    return [{"span": span, "keys": keys[s:e].astype(np.uint32).tobytes()} for span, s, e in zip(spans.tolist(), starts[:-1], starts[1:])]


def match_anchors(asked: list[dict]) -> list[bytes]:
    """For each key, whether several groups hold it."""
    keys = np.concatenate([np.frombuffer(a["keys"], np.uint32) for a in asked])
    _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return [bits(part) for part in np.split(counts[place] > 1, np.cumsum([len(a["keys"]) // 4 for a in asked])[:-1])]


def ask_contexts(group: Group) -> list[dict]:
    """The bytes around each shared anchor, blank beyond the strings it stands for."""
    found = Suffixes(group)
    _, _, one, first = found.shared()
    at, low, high = found.at[one], found.low[one], found.high[one]
    padded = np.concatenate([np.zeros(LEFT, np.uint8), found.flat, np.zeros(LENGTH, np.uint8)])
    where = at[:, None] + np.arange(-LEFT, LENGTH)
    around = np.where((where >= low[:, None]) & (where < high[:, None] + LENGTH), padded[where + LEFT], 0).astype(np.uint8)
    reach = np.stack([at - high, at - low], 1).astype(np.uint8)
    spans, starts = slices(found.key[one], group.spans)
    return [{"span": span, "keys": pa.compress(around[s:e].tobytes(), "zstd", asbytes=True),
             "firsts": planes(group.distinct[first[s:e]]), "more": reach[s:e].tobytes()}
            for span, s, e in zip(spans.tolist(), starts[:-1], starts[1:])]


def sort_suffixes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of equally long byte rows, and the prefix each shares with the one before."""
    width = -(-rows.shape[1] // 8) * 8
    wide = np.zeros((len(rows), width), np.uint8)
    wide[:, :rows.shape[1]] = rows
    order = np.lexsort(wide.view(">u8").astype(np.uint64).T[::-1])
    ordered = rows[order]
    differs = ordered[1:] != ordered[:-1]
    prefix = np.where(differs.any(1), differs.argmax(1), rows.shape[1])
    return order, np.concatenate([[0], prefix])


def induce_classes(asked: list[dict]) -> list[bytes]:
    """For each context, which of its strings a smaller document holds too, as bits by
    how far before the anchor they start."""
    firsts = np.concatenate([unplanes(a["firsts"], np.int64) for a in asked])
    counts = [len(a["more"]) // 2 for a in asked]
    around = np.concatenate([np.frombuffer(pa.decompress(a["keys"], n * AROUND, "zstd"), np.uint8).reshape(n, AROUND)
                             for a, n in zip(asked, counts)])
    reach = np.concatenate([np.frombuffer(a["more"], np.uint8).reshape(-1, 2) for a in asked])
    after, after_shares = sort_suffixes(around[:, LEFT:])
    before, before_shares = sort_suffixes(around[:, :LEFT][:, ::-1])
    earlier = np.zeros(len(firsts), np.uint32)
    rank = np.empty((2, len(firsts)), np.int64)
    for back in range(LEFT + 1):
        rank[0, before] = np.cumsum(before_shares < back)
        rank[1, after] = np.cumsum(after_shares < LENGTH - back)
        rows = np.flatnonzero((reach[:, 0] <= back) & (back <= reach[:, 1]))
        if not len(rows):
            continue
        string = rank[0, rows] * (len(firsts) + 1) + rank[1, rows]
        order = np.argsort(string)
        ordered = string[order]
        begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        least = np.repeat(np.minimum.reduceat(firsts[rows[order]], begins), np.diff([*begins, len(rows)]))
        later = rows[order[least < firsts[rows[order]]]]
        earlier[later] |= np.uint32(1 << back)
    return [part.tobytes() for part in np.split(earlier, np.cumsum(counts)[:-1])]


def _each_document(docs: DataFrame, schema, finish) -> DataFrame:
    """Apply ``finish`` to every group and to its bytes with their repeats marked."""
    corpus = deal(docs)
    found = corpus.ask(1, ask_anchors, match_anchors)
    found = corpus.ask(2, ask_contexts, induce_classes, found)

    def judge(part: int, group: Group) -> pa.Table:
        suffixes = Suffixes(group)
        gone = suffixes.removed()
        return finish(group, [gone[s:e] for s, e in zip(suffixes.begin[:-1], suffixes.begin[1:])])

    return corpus.each_group(judge, schema, found)


def _kept(text: bytes, gone: np.ndarray) -> bytes:
    return np.frombuffer(text, np.uint8)[~gone].tobytes() if gone.any() else text


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many are removed in how many runs, and a digest of the rest.

    A byte goes if a string of 50 bytes that covers it also stands in a document with
    a smaller id.  Strings are judged on the texts as given and never cross documents.
    NULL and empty texts have no bytes; texts of fewer than 50 bytes stay whole.
    """
    form = arrow_schema(RESULT)

    def finish(group: Group, gone: list[np.ndarray]) -> pa.Table:
        return pa.Table.from_batches([as_batch({
            "doc_id": group.ids, "n_bytes": [len(g) for g in gone], "n_removed": [int(g.sum()) for g in gone],
            "n_spans": [int(np.count_nonzero(np.diff(g, prepend=False) & g)) for g in gone],
            "kept_sha256": [hashlib.sha256(_kept(t, g)).hexdigest() for t, g in zip(group.encoded, gone)]}, form)])

    return _each_document(docs.select("doc_id", "text"), RESULT, finish)


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """``docs`` with the text that is left; a character of which a byte went goes too."""
    names = docs.columns

    def finish(group: Group, gone: list[np.ndarray]) -> pa.Table:
        return with_text(group, [_kept(t, g).decode("utf-8", "ignore") for t, g in zip(group.encoded, gone)], names)

    return _each_document(docs, docs.schema, finish)


def document_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated strings of every document."""
    return repeated_strings(read_table(spark, folder, "documents"))

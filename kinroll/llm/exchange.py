"""Questions between groups of documents about hashes that they share.

Finding repeats needs to know, for very many windows of text, whether another
document holds the same one.  A row per window would be far too much to shuffle.
So documents are dealt into groups of a few megabytes, by a hash of their id.
Each group sorts its distinct keys and sends them as packed arrays, one to each
range of keys that it has any of.  The task of a range answers every group with one bit or number
per key, in the order in which they were asked.

The texts themselves make up most of what is shuffled, so they travel compressed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinroll.llm.common import arrow_schema, as_batch, in_small_batches

GROUP_BYTES = 2 << 20
QUESTION = "span int, part int, keys binary, firsts binary, more binary"
ANSWER = "part int, step int, span int, answer binary"
# Column that names a document's group; the odd name keeps clear of the documents' own.
PART = "__part"


@dataclass
class Group:
    """The documents of one group, by id, and the answers it got, by step.

    ``table`` has all columns of the documents, with the text ``packed``.  ``rank`` orders the documents by id;
    rows that repeat an id share a rank, which ``distinct`` turns back into the id.
    """

    ids: np.ndarray
    encoded: list[bytes]
    answers: dict[int, list[bytes]]
    spans: int
    table: pa.Table | None = None

    def __post_init__(self):
        self.distinct, self.rank = np.unique(self.ids, return_inverse=True)


@dataclass
class Corpus:
    """Documents dealt into groups; keys are split into as many ranges."""

    dealt: DataFrame
    groups: int

    def ask(self, step: int, question: Callable[[Group], list[dict]], answer: Callable[[list[dict]], list[bytes]],
            before: DataFrame | None = None) -> DataFrame:
        """Send each group's questions to the ranges of keys and return their answers,
        with those of earlier steps."""
        sent_form, reply_form = arrow_schema(QUESTION), arrow_schema(ANSWER)

        def send(part: int, group: Group) -> pa.Table:
            asked = question(group)
            columns = {"span": [a["span"] for a in asked], "part": [part] * len(asked),
                       **{n: [a.get(n, b"") for a in asked] for n in ("keys", "firsts", "more")}}
            return pa.Table.from_batches([as_batch(columns, sent_form)])

        def reply(table: pa.Table) -> pa.Table:
            table = table.sort_by("part")
            found = answer(table.select(["keys", "firsts", "more"]).to_pylist())
            columns = {"part": table["part"].combine_chunks(), "span": table["span"].combine_chunks(),
                       "step": [step] * table.num_rows, "answer": found}
            return pa.Table.from_batches([as_batch(columns, reply_form)])

        replies = self.each_group(send, QUESTION, before).groupBy("span").applyInArrow(reply, ANSWER)
        return replies if before is None else before.union(replies)

    def each_group(self, function: Callable[[int, Group], pa.Table], schema,
                   answers: DataFrame | None = None) -> DataFrame:
        """Apply ``function`` to every group, together with the answers it got."""
        spans = self.groups

        def load(part: int, docs: pa.Table, got: pa.Table | None) -> pa.Table:
            docs = docs.sort_by("doc_id")
            answers: dict[int, list[bytes]] = {}
            if got is not None:
                for row in got.sort_by([("step", "ascending"), ("span", "ascending")]).to_pylist():
                    answers.setdefault(row["step"], []).append(row["answer"])
            encoded = [unpacked(t) for t in docs["text"].to_pylist()]
            pa.default_memory_pool().release_unused()
            return function(part, Group(docs["doc_id"].to_numpy(), encoded, answers, spans, docs))

        if answers is None:
            return self.dealt.groupBy(PART).applyInArrow(
                lambda key, docs: load(key[0].as_py(), docs, None), schema)
        return self.dealt.groupBy(PART).cogroup(answers.groupBy("part")).applyInArrow(
            lambda key, docs, got: load(key[0].as_py(), docs, got), schema)


def deal(docs: DataFrame) -> Corpus:
    """Deal documents into groups of about ``GROUP_BYTES``.  A document is never split.

    Rows without a ``doc_id`` are left out; a NULL text counts as empty.
    """
    size = in_small_batches(docs).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES

    @F.pandas_udf("binary")
    def pack(column: pd.Series) -> pd.Series:
        return pd.Series([packed(t) for t in column], dtype=object)

    known = docs.where(F.col("doc_id").isNotNull()).withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": pack(F.coalesce("text", F.lit("")).cast("binary"))})
    return Corpus(known.withColumn(PART, F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int")), groups)


def with_text(group: Group, texts: list[str], columns: list[str]) -> pa.Table:
    """The group's documents with new texts."""
    table = group.table.select(columns)
    at = columns.index("text")
    return table.set_column(at, "text", pa.array(texts, pa.string()))


def packed(text: bytes) -> bytes:
    """A text compressed, after its length.  This takes a third less room than Spark's own compression of a shuffle."""
    return len(text).to_bytes(4, "little") + pa.compress(text, "zstd", asbytes=True)


def unpacked(raw: bytes) -> bytes:
    return pa.decompress(memoryview(raw)[4:], int.from_bytes(raw[:4], "little"), "zstd", asbytes=True)


def slices(keys: np.ndarray, spans: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``spans`` equal ranges of 64-bit keys that hold any of the sorted ``keys``, and where each
    begins among them (one more entry marks the end).

    So a group's messages are never more than its keys, however many ranges the corpus needs.
    """
    half = np.uint64(32)
    span = ((keys >> half) * np.uint64(spans)) >> half
    begins = np.flatnonzero(np.append(True, span[1:] != span[:-1])[:len(keys)])
    return span[begins].astype(np.int64), np.append(begins, len(keys))


def planes(numbers: np.ndarray) -> bytes:
    """Numbers with their bytes grouped by place, which compresses well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T).tobytes()


def unplanes(raw: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, -1).T).view(kind).ravel()


def bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def unbits(raw: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(raw, np.uint8), count=count).view(bool)


def answered(answers: list[bytes], starts: np.ndarray) -> np.ndarray:
    """The bits of all ranges, joined in the order of the sorted keys."""
    return np.concatenate([unbits(a, n) for a, n in zip(answers, np.diff(starts).tolist())] or [np.zeros(0, bool)])


def smaller_elsewhere(asked: list[dict]) -> list[bytes]:
    """For each key of each group, whether another group has it in a smaller document."""
    keys = np.concatenate([unplanes(a["keys"], np.uint64) for a in asked])
    firsts = np.concatenate([unplanes(a["firsts"], np.int64) for a in asked])
    order = np.argsort(keys)
    ordered = keys[order]
    begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    least = np.minimum.reduceat(firsts[order], begins)
    result = np.empty(len(keys), bool)
    result[order] = np.repeat(least, np.diff([*begins, len(keys)])) < firsts[order]
    ends = np.cumsum([len(a["keys"]) // 8 for a in asked])
    return [bits(part) for part in np.split(result, ends[:-1])]


def first_holders(keys: np.ndarray, holders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``keys``, the first and last of their ``holders`` (which ascend), and
    each key's place among the distinct ones."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    begins = np.flatnonzero(fresh)
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(fresh) - 1
    ends = np.append(begins[1:], len(keys)) - 1
    return ordered[begins], holders[order[begins]], holders[order[ends]] if len(keys) else holders, place

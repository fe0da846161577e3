"""Fill-in-the-middle examples: a text's middle moves to its end.

A model learns to fill a gap when it reads prefix and suffix before the middle.  The cuts
fall between tokens, by number, so the place of the k-th token in the text is needed.  A
learned index answers that: straight lines, each within a fixed error of the tokens it
covers, predict the place, and the stored difference to each prediction corrects it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kinroll.llm.common import map_batches, read_table, texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of 100 texts, so many are rearranged, and of 100 of those, so many begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
# Tokens that a line covers at first, and the largest error that fits into a stored byte.
LINE_TOKENS = 4096
LARGEST_ERROR = 127

EXAMPLES = ("doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, restored string")


class RankIndex:
    """Where the k-th of some ascending ``offsets`` lies, by straight lines and stored differences."""

    def __init__(self, offsets: np.ndarray):
        starts = np.arange(0, len(offsets), LINE_TOKENS)
        ends = np.minimum(starts + LINE_TOKENS, len(offsets))
        lines, open_lines = [], (starts, ends)
        differences = np.zeros(len(offsets), np.int8)
        while len(open_lines[0]):
            starts, ends = open_lines
            size = ends - starts
            slope = (offsets[ends - 1] - offsets[starts]) / np.maximum(1, size - 1)
            first = np.repeat(np.cumsum(size) - size, size)
            step = np.arange(size.sum()) - first
            at = np.repeat(starts, size) + step
            error = offsets[at] - np.rint(np.repeat(offsets[starts], size) + np.repeat(slope, size) * step).astype(np.int64)
            fits = np.maximum.reduceat(np.abs(error), np.cumsum(size) - size) <= LARGEST_ERROR
            kept = np.repeat(fits, size)
            differences[at[kept]] = error[kept]
            lines.append((starts[fits], slope[fits], offsets[starts[fits]]))
            # A line that errs too much gives way to two, of half its tokens each.
            starts, ends = starts[~fits], ends[~fits]
            half = (starts + ends) // 2
            open_lines = np.concatenate([starts, half]), np.concatenate([half, ends])
        joined = [np.concatenate(part) for part in zip(*lines)] if lines else [np.zeros(0, int)] * 3
        order = np.argsort(joined[0])
        self.starts, self.slopes, self.bases = (part[order] for part in joined)
        self.differences = differences

    def find(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.starts, ranks, side="right") - 1
        predicted = np.rint(self.bases[line] + self.slopes[line] * (ranks - self.starts[line])).astype(np.int64)
        return predicted + self.differences[ranks]


def token_offsets(texts_: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens begin in the joined texts, and the number of the first token of each text.

    A token is a run of ASCII letters or any other single character.  Both arrays have an end mark.
    """
    size = np.array([len(t) for t in texts_])
    points = np.frombuffer("".join(texts_).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = ((points | 32) >= 97) & ((points | 32) <= 122)
    begins = np.ones(len(points) + 1, bool)
    begins[1:-1] = ~(letter[1:] & letter[:-1])
    ends = np.cumsum(size)
    begins[ends] = True
    offsets = np.flatnonzero(begins)
    return offsets, np.searchsorted(offsets, np.concatenate([[0], ends]))


def draws(doc_id: int, seed: int) -> list[int]:
    """Four numbers of 32 bits that depend on the document's id and the seed."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12)]


def rearranged(prefix: str, middle: str, suffix: str, form: str) -> str:
    if form == "psm":
        return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"


def restore(output: str, form: str) -> str:
    """The text from which an example of this form was made."""
    if form == "plain":
        return output
    first, second = (PREFIX, SUFFIX) if form == "psm" else (SUFFIX, PREFIX)
    body, _, middle = output.removeprefix(first).partition(MIDDLE)
    one, _, other = body.partition(second)
    prefix, suffix = (one, other) if form == "psm" else (other, one)
    return prefix + middle + suffix


def infill_examples(docs: DataFrame, seed: int = 1) -> DataFrame:
    """One training example per document, with its ``form`` and the text ``restored`` from it.

    ``psm`` examples hold prefix, suffix and middle in this order, ``spm`` ones the suffix
    first, each after its mark.  Empty texts, texts that hold a mark themselves and a
    share of the others stay ``plain``.  NULL texts count as empty.  Rows without an id
    are left out; repeated rows give repeated examples.  Other columns are ignored.
    """
    def run(batch: pa.RecordBatch) -> dict:
        ids, whole = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
        offsets, first = token_offsets(whole)
        index = RankIndex(offsets)
        count = np.diff(first)
        drawn = np.array([draws(i, seed) for i in ids], np.int64)
        cuts = np.sort(drawn[:, :2] % (count[:, None] + 1), axis=1)
        begin = np.concatenate([[0], np.cumsum([len(t) for t in whole])])[:-1]
        places = index.find(cuts + first[:-1, None]) - begin[:, None]
        rows = []
        for doc, text, n, (low, high), (_, _, chance, order) in zip(
                ids, whole, count.tolist(), places.tolist(), drawn.tolist()):
            if not text or chance % 100 >= REARRANGED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                rows.append((doc, n, "plain", None, None, text, text))
                continue
            form = "spm" if order % 100 < SUFFIX_FIRST else "psm"
            output = rearranged(text[:low], text[low:high], text[high:], form)
            rows.append((doc, n, form, low, high - low, output, restore(output, form)))
        return dict(zip(("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "restored"), zip(*rows)))

    return map_batches(texts(docs), EXAMPLES, run)


def document_examples(spark: SparkSession, folder: str) -> DataFrame:
    """The form and cuts of every document's example, with digests of it and of the text restored from it."""
    return infill_examples(read_table(spark, folder, "documents")).selectExpr(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "sha2(output, 256) AS output_sha256",
        "sha2(restored, 256) AS restored_sha256")

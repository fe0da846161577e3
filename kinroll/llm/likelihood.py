"""How likely each text is under a hidden Markov model of the corpus.

Word counts come from all training texts.  Frequent words are emitted by the latent
states one by one; the others share one symbol, within which a word's chance follows from its
count.  So every word of a text has a chance, seen before or not, and those of all
words add up to one.  Baum-Welch counts are gathered from every part of the corpus and summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinroll.llm.common import arrow_schema, as_batch, held_out, read_table, staged, steps, texts
from kinroll.llm.hashing import word_hashes
from kinroll.llm.hmm import Counts, HiddenMarkov, expected_counts, first_guess, fitted, log_likelihood

STATES = 8
# Baum-Welch steps over the whole corpus.
PASSES = 2
# Most words that have a chance of their own in each state, and most whose counts are sent to every task.
LATENT_WORDS = 1 << 15
KNOWN_WORDS = 1 << 20
# Words' worth of usual text that is added to each state.
TRUST = 1000.0
# The model's first guess comes from so many texts, none of them longer than so many words.
GUESS_TEXTS, GUESS_WORDS = 400, 2000
# Distinct words that a task counts before it passes the counts on.
TASK_WORDS = 1 << 20
# Counts travel in blocks of so many words, which tasks sum up side by side.
BLOCK = 1 << 11
# Stands for the end of a text among the hashes of words.
END = np.uint64(0x454E44)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

CODED = ("row long, doc_id long, held_out boolean, n_tokens long, n_known long, n_rare long, latent_log double,"
         " rare_log double, symbols binary, words array<long>, times array<long>")


def tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words, in lower case, with the end after the last, and their number by text."""
    lowered = [t.encode("utf-8", "replace").translate(LOWER.tobytes()) for t in batch["text"].to_pylist()]
    words, first = word_hashes(lowered)
    return np.insert(words, first[1:], END), np.diff(first) + 1


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (a hash) and the number ``n`` of its occurrences in all texts."""
    form = arrow_schema("word long, n long")

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        word, place = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
        return word, np.bincount(place, np.concatenate([n for _, n in parts]), len(word)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for part in (part for batch in batches for part in steps(batch)):
            parts.append(np.unique(tokens(part)[0], return_counts=True))
            held += len(parts[-1][0])
            if held > 2 * TASK_WORDS:
                parts = [merged(parts)]
                held = len(parts[0][0])
                if held > TASK_WORDS:
                    yield as_batch(dict(zip(("word", "n"), (parts[0][0].view(np.int64), parts[0][1]))), form)
                    parts, held = [], 0
        if parts:
            word, n = merged(parts)
            yield as_batch({"word": word.view(np.int64), "n": n}, form)

    return docs.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Sizes of the corpus, and the words that are frequent enough to be sent to every task.

    ``words`` are sorted hashes with their counts ``n`` and ``symbol``, which is 0 for those that share
    the rare words' symbol.  ``usual`` is the chance of each symbol in the corpus as a whole.
    """

    total: int
    distinct: int
    rare_total: int
    rare_distinct: int
    words: np.ndarray
    n: np.ndarray
    symbol: np.ndarray
    usual: np.ndarray


def frequency_level(n: Column) -> Column:
    """Counts on a logarithmic scale, eight levels to each doubling."""
    return F.floor(F.log2(n.cast("double")) * 8)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """What the model needs to know of ``counts``.

    Words enter level by level of their frequency, as many levels as fit.
    """
    level = frequency_level(F.col("n"))
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).orderBy(
        F.desc("level")).collect()
    below = {}
    for most in (LATENT_WORDS, KNOWN_WORDS):
        fits = np.cumsum([r["words"] for r in levels]) <= most
        below[most] = min((r["level"] for r, fit in zip(levels, fits) if fit), default=1 << 20)
    known = counts.where(level >= below[KNOWN_WORDS]).withColumn("latent", level >= below[LATENT_WORDS]).toArrow()
    known = known.combine_chunks()
    words, n, latent = (known[c].to_numpy() for c in ("word", "n", "latent"))
    # A last word that no text has makes every search end within the list.
    words, n, latent = (np.append(a, end) for a, end in ((words.view(np.uint64), np.uint64(2 ** 64 - 1)), (n, 0), (latent, False)))
    order = np.argsort(words)
    words, n, latent = words[order], n[order], latent[order].astype(bool)
    total, distinct = (sum(r[c] for r in levels) for c in ("n", "words"))
    rare_total, rare_distinct = total - int(n[latent].sum()), distinct - int(latent.sum())
    usual = np.concatenate([[rare_total + rare_distinct + 1], n[latent] + 1]) / (total + distinct + 1)
    return Vocabulary(total, distinct, rare_total, rare_distinct, words, n,
                      np.where(latent, np.cumsum(latent), 0).astype(np.int32), usual)


def coded(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """Each text as symbols of the model, with its ``words`` of unknown count and how many ``times`` it has them.

    ``row`` tells rows apart, also those that repeat an id.  ``latent_log`` and ``rare_log`` sum up
    log10(count + 1) over the words of known count, of which the text has ``n_known``: those with a
    symbol of their own, and those that share the rare one.
    """
    form = arrow_schema(CODED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for part in (part for batch in batches for part in steps(batch)):
            found, size = tokens(part)
            text = np.repeat(np.arange(len(size)), size)
            distinct, place = np.unique(found, return_inverse=True)
            at = np.searchsorted(known.words, distinct)
            seen = (known.words[at] == distinct) & (known.n[at] > 0)
            symbols = np.where(seen, known.symbol[at], 0).astype(np.int32)[place]
            logs = np.where(seen, np.log10(known.n[at] + 1.0), 0.0)[place]
            rare, seen = symbols == 0, seen[place]
            # Words of unknown count, once for each text.
            pairs, times = np.unique(text[~seen] * len(distinct) + place[~seen], return_counts=True)
            edges = pa.array(np.searchsorted(pairs // len(distinct), np.arange(len(size) + 1)), pa.int32())
            raw, ends = symbols.tobytes(), 4 * np.cumsum(size)
            yield as_batch({
                "row": row + np.arange(len(size)), "doc_id": part["doc_id"], "held_out": part["held_out"], "n_tokens": size,
                "n_known": np.bincount(text[seen], minlength=len(size)), "n_rare": np.bincount(text[rare], minlength=len(size)),
                "latent_log": np.bincount(text, logs * ~rare, len(size)), "rare_log": np.bincount(text, logs * rare, len(size)),
                "symbols": [raw[end - 4 * n:end] for end, n in zip(ends.tolist(), size.tolist())],
                "words": pa.ListArray.from_arrays(edges, pa.array(distinct[pairs % len(distinct)].view(np.int64))),
                "times": pa.ListArray.from_arrays(edges, pa.array(times))}, form)
            row += len(size)

    return docs.mapInArrow(run, CODED)


def symbol_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Coded texts in parts of bounded size, with their symbols in turn and the number of them by text."""
    for part in (part for batch in batches for part in steps(batch)):
        yield part, np.frombuffer(b"".join(part["symbols"].to_pylist()), np.int32), part["n_tokens"].to_numpy()


def gathered_counts(learned: DataFrame, model: HiddenMarkov) -> Counts:
    """One Baum-Welch step over all texts: each task adds up its own, and the sums are added by blocks of words."""
    form = arrow_schema("block int, counts binary")
    states, symbols = model.emit.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, found, size in symbol_runs(batches):
            new = expected_counts(model, found, size)
            total = new if total is None else Counts(total.start + new.start, total.move + new.move, total.emit + new.emit)
        if total is not None:
            blocks = [np.vstack([total.start, total.move])] + [total.emit[:, at:at + BLOCK] for at in range(0, symbols, BLOCK)]
            yield as_batch({"block": np.arange(len(blocks)), "counts": [b.astype(np.float32).tobytes() for b in blocks]}, form)

    def added(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.float32).astype(float) for c in table["counts"].to_pylist())
        return pa.Table.from_batches([as_batch({"block": table["block"][:1].combine_chunks(), "counts": [total.tobytes()]}, form)])

    blocks = [np.frombuffer(r["counts"]).reshape(-1 if r["block"] == 0 else states, states if r["block"] == 0 else -1)
              for r in learned.select("symbols", "n_tokens").mapInArrow(run, "block int, counts binary")
              .groupBy("block").applyInArrow(added, "block int, counts binary").orderBy("block").collect()]
    if not blocks:
        return Counts(np.zeros(states), np.zeros((states, states)), np.zeros((states, symbols)))
    return Counts(blocks[0][0], blocks[0][1:], np.hstack(blocks[1:]))


def learn_sequences(learned: DataFrame, usual: np.ndarray) -> HiddenMarkov:
    """The hidden Markov model of the coded texts ``learned``."""
    few = learned.where(F.col("n_tokens") <= GUESS_WORDS).orderBy(F.xxhash64("doc_id"), "row").limit(GUESS_TEXTS).select(
        "symbols", "n_tokens").toArrow().combine_chunks()
    found = np.frombuffer(b"".join(few["symbols"].to_pylist()), np.int32)
    model = first_guess(found, few["n_tokens"].to_numpy(), usual, STATES, TRUST, 10)
    for _ in range(PASSES):
        model = fitted(gathered_counts(learned, model), usual, TRUST)
    return model


def text_likelihood(docs: DataFrame, learn: Column) -> DataFrame:
    """The log10-probability of each document's text: ``score`` by a hidden Markov model and ``base_score``
    by word counts alone, both learned from the documents for which ``learn`` holds.

    Words are split at ASCII white space, in lower case; the end of a text is a token too, so NULL and empty
    texts have one.  ``n_known`` tokens occur in the ``train_tokens`` learned from.  Rows without an
    id are left out; repeated rows give repeated results, and learning counts each of them.
    """
    marked = texts(docs, (~learn).alias("held_out"))
    counts = staged(word_counts(marked.where("NOT held_out").select("text")), "word_counts")
    known = vocabulary(counts)
    rows = staged(coded(marked, known), "coded")
    model = learn_sequences(rows.where("NOT held_out"), known.usual)
    kept = ("row", "doc_id", "held_out", "n_tokens", "n_known", "n_rare", "latent_log", "rare_log")
    scored = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, n_rare long, latent_log double," \
             " rare_log double, sequence_log double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found, size in symbol_runs(batches):
            logs = log_likelihood(model, found, size) / np.log(10)
            yield as_batch({n: part[n] for n in kept} | {"sequence_log": logs}, arrow_schema(scored))

    # Words that no training text has add log10(0 + 1) and need no partner.
    others = rows.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", "w.words", "w.times").join(
        counts, F.col("words") == F.col("word")).groupBy(F.col("row").alias("_row")).agg(
        F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("more_log"))
    more_log = F.col("rare_log") + F.coalesce("more_log", F.lit(0.0))
    return rows.select(*kept, "symbols").mapInArrow(run, scored).join(others, F.col("row") == F.col("_row"), "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("latent_log") + more_log - F.col("n_tokens") * float(np.log10(known.total + known.distinct + 1))).alias("base_score"),
        (F.col("sequence_log") + more_log - F.col("n_rare") * float(np.log10(known.rare_total + known.rare_distinct + 1))).alias("score"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The likelihood of every document, learned from six sevenths of them."""
    return text_likelihood(read_table(spark, folder, "documents"), ~held_out(parts=7))

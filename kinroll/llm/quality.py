"""Quality rules with thresholds that adapt to each language and source.

Each document gets a few signals (word length, share of symbols, repeated lines
and phrases).  Mergeable quantile sketches of every signal are built per
language and source; a fence above their quartiles replaces a fixed cutoff, so
a source whose normal text is unusual is judged by its own standard.  The fences
are joined back to the documents, and a document beyond any of them is dropped.

A sketch counts values in buckets whose bounds grow by a fixed factor, so its quantiles have a
bounded relative error, and merging sketches adds their counts: every run gives the same fences.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinroll.llm.common import map_batches, read_table, staged, texts

SYMBOLS = "#*$%&|<>"
# The fence of a signal lies this many interquartile ranges above its third
# quartile, and never closer to it than the signal's own least width.
FENCE_RANGES = 4.0
LEAST_WIDTH = {"word_length": 0.75, "symbol_share": 0.05, "dup_line_share": 0.5, "repeat_share": 0.25}
# Each source is judged as if it had so many more documents, like those of its whole language.
USUAL_DOCUMENTS = 200
# Factor between the bounds of neighbouring buckets.
BUCKET_GROWTH = 1.01

MEASURES = ("doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long,"
            " n_lines long, n_dup_lines long, n_repeat_words long")


def repeated_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def measure(text: str) -> tuple[int, int, int, int, int, int]:
    """Words, code points in words, symbols, lines, repeated lines, repeated words."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.encode("utf-8", "surrogatepass").split()]
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    return (len(words), len(text) - blanks, sum(map(text.count, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_words(words))


def quality_measures(docs: DataFrame) -> DataFrame:
    """Counts per document, from its whole text.  NULL and empty texts count as zero words."""
    def run(batch: pa.RecordBatch) -> dict:
        rows = [measure(t) for t in batch["text"].to_pylist()]
        counts = zip(*rows)
        names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
        return {"doc_id": batch["doc_id"], "lang": batch["lang"], "source": batch["source"],
                **dict(zip(names, counts))}

    keys = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    return map_batches(texts(docs, *keys), MEASURES, run)


def with_signals(measures: DataFrame) -> DataFrame:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return measures.withColumns({
        "word_length": share("word_chars", "n_words"), "symbol_share": share("n_symbols", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"), "repeat_share": share("n_repeat_words", "n_words"),
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))})


def sketches(signals: DataFrame) -> DataFrame:
    """``n`` documents in each ``bucket`` of each ``signal``, per language and source; bucket NULL holds zeros."""
    bucket = lambda s: F.when(F.col(s) > 0, F.floor(F.log(F.col(s)) / float(np.log(BUCKET_GROWTH))))
    values = F.array(*[F.struct(F.lit(s).alias("signal"), bucket(s).alias("bucket")) for s in LEAST_WIDTH])
    return signals.where(~F.col("base_failed")).select("lang", "source", F.explode(values).alias("v")).groupBy(
        "lang", "source", "v.signal", "v.bucket").agg(F.count("*").alias("n"))


def fences(signals: DataFrame) -> DataFrame:
    """The upper limit of every signal per language and source.

    The sketch of a source is merged with a share of its language's, which decides where
    the source has few documents and fades as it grows.
    """
    own = staged(sketches(signals), "sketches")
    whole = own.groupBy("lang", "signal", "bucket").agg(F.sum("n").alias("n")).withColumn(
        "n", USUAL_DOCUMENTS * F.col("n") / F.sum("n").over(Window.partitionBy("lang", "signal")))
    usual = own.select("lang", "source", "signal").distinct().join(whole, ["lang", "signal"])
    merged = own.unionByName(usual).groupBy("lang", "source", "signal", "bucket").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("lang", "source", "signal")
    reached = F.sum("n").over(group.orderBy("bucket")) / F.sum("n").over(group)
    value = F.when(F.col("bucket").isNull(), 0.0).otherwise(F.pow(F.lit(BUCKET_GROWTH), F.col("bucket") + 1))
    quartiles = merged.select("lang", "source", "signal", value.alias("value"), reached.alias("reached")).groupBy(
        "lang", "source", "signal").agg(*[F.min(F.when(F.col("reached") >= q, F.col("value"))).alias(name)
                                          for name, q in (("low", 0.25), ("high", 0.75))])
    least = F.create_map(*[F.lit(x) for pair in LEAST_WIDTH.items() for x in pair])[F.col("signal")]
    fence = F.col("high") + F.greatest(least, FENCE_RANGES * (F.col("high") - F.col("low")))
    return quartiles.withColumn("fence", fence).groupBy(F.col("lang").alias("fence_lang"), F.col("source").alias("fence_source")).agg(
        *[F.max(F.when(F.col("signal") == s, F.col("fence"))).alias(f"fence_{s}") for s in LEAST_WIDTH])


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Each document's counts, whether it fails the base rules, and whether it is kept.

    NULL languages and sources form groups of their own.  An empty table gives an
    empty result.
    """
    signals = with_signals(staged(quality_measures(docs), "quality"))
    # Written out, the few limits have a known size and go to the documents, whose largest group may be very large.
    limits = staged(fences(signals), "fences")
    judged = signals.join(limits, (F.col("lang") == F.col("fence_lang"))
                          & (F.col("source") == F.col("fence_source")), "left")
    beyond = F.lit(False)
    for s in LEAST_WIDTH:
        beyond = beyond | (F.col(s) > F.col(f"fence_{s}"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & ~F.coalesce(beyond, F.lit(False))).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document."""
    return quality_verdicts(read_table(spark, folder, "documents"))

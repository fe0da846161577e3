"""Toxicity by multiple-instance learning.

Only whole documents carry labels, yet a few sentences make a document toxic.
Each sentence gets a probability from its words; a noisy-or joins them into that
of the document, which is fitted to the labels.  The same sentence scores then
tell where in a document the toxic sentences are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinroll.llm.common import bounded_sample, held_out, in_small_batches, learnable, map_batches, read_table, steps, texts

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
# Most labelled documents of each class that the model learns from.
LEARN_PER_LABEL = 3000
# Words that enter the model: in at least so many documents, the most telling first.
LEAST_DOCUMENTS = 3
VOCABULARY = 2000
REJECT_FROM = 0.3

@dataclass
class ToxicityModel:
    """Evidence (log-odds) that each word adds to its sentence."""

    words: dict[str, float]
    bias: float

    def sentence_scores(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and probability of each sentence that holds telling words."""
        found = []
        for m in SENTENCE.finditer(text):
            known = [self.words[w] for w in self.words.keys() & set(WORD.findall(m[0].lower()))]
            if known:
                found.append((m.start(), m.end(), 1 / (1 + np.exp(-(self.bias + sum(known))))))
        return found

    def score(self, text: str) -> float:
        """Noisy-or of the sentences: toxic unless every sentence is clean."""
        if self.words.keys().isdisjoint(WORD.findall(text.lower())):
            return 0.0
        return float(1 - np.prod([1 - p for _, _, p in self.sentence_scores(text)] or [1.0]))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the sentence model to document labels, on a bounded sample of each class.

    Rows without a label or text are left out, and so are very long texts.  With one class
    only, the model knows no words and scores every text 0.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # The sample has a bounded number of rows, so the texts stay where they are.
    rows = docs.where(learnable()).select("doc_id", "text").join(
        F.broadcast(bounded_sample(known, "toxic", LEARN_PER_LABEL)), "doc_id").orderBy("doc_id").collect()
    y = np.array([r["toxic"] for r in rows], float)
    if not len(y) or y.min() == y.max():
        return ToxicityModel({}, 0.0)
    counts = ({}, {})
    for row in rows:
        count = counts[row["toxic"]]
        for w in set(WORD.findall(row["text"].lower())):
            count[w] = count.get(w, 0) + 1
    n_toxic, n_clean = y.sum(), (1 - y).sum()

    def telling(word: str) -> float:
        toxic, clean = counts[1][word], counts[0].get(word, 0)
        gain = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
        return gain * np.sqrt(toxic) if toxic >= LEAST_DOCUMENTS and gain > 1 else 0.0

    ranked = sorted(((telling(w), w) for w in counts[1]), reverse=True)[:VOCABULARY]
    vocabulary = {w: i for i, (gain, w) in enumerate(ranked) if gain > 2}
    doc, sentence, word, at = [], [], [], 0
    for d, row in enumerate(rows):
        for part in SENTENCE.findall(row["text"].lower()):
            hits = [vocabulary[w] for w in vocabulary.keys() & set(WORD.findall(part))]
            if hits:
                doc.append(d)
                sentence += [at] * len(hits)
                word += hits
                at += 1
    return ToxicityModel(*_fit(y, np.array(doc, int), np.array(sentence, int), np.array(word, int), list(vocabulary)))


def _fit(y, doc, sentence, word, vocabulary) -> tuple[dict[str, float], float]:
    """Maximise the likelihood of the labels under the noisy-or, by gradient ascent
    with a step per weight.  Weights stay at or above zero: no word excuses another."""
    w, bias = np.full(len(vocabulary), 2.0), -2.0
    if not len(doc):
        return {}, bias
    speed, pace = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, 401):
        z = bias + np.bincount(sentence, w[word], len(doc))
        p = 1 / (1 + np.exp(-z))
        clean = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(y)))
        toxic = np.clip(1 - clean, 1e-6, 1)
        # Slope of the log-likelihood along each sentence's log-odds.
        slope = p * np.where(y[doc] == 1, clean[doc] / toxic[doc], -1.0)
        g = np.append(np.bincount(word, slope[sentence], len(w)) - 0.05 * w, slope.sum() - 0.05 * bias)
        speed, pace = 0.9 * speed + 0.1 * g, 0.99 * pace + 0.01 * g * g
        move = 0.05 * (speed / (1 - 0.9 ** step)) / (np.sqrt(pace / (1 - 0.99 ** step)) + 1e-8)
        w, bias = np.maximum(0, w + move[:-1]), float(np.clip(bias + move[-1], -8, 0))
    return {v: float(x) for v, x in zip(vocabulary, w) if x > 0.05}, bias


def toxicity_score(model: ToxicityModel, text: str = "text"):
    """Column with the toxicity (0 to 1) of each text; NULL and empty texts score 0."""
    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return column.fillna("").map(model.score).astype(float)

    return score(F.col(text))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_FROM) -> DataFrame:
    """``docs``, with all their columns, less those whose text scores ``threshold`` or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in steps(batch)):
            yield part.filter(pa.array([model.score(t or "") < threshold for t in part["text"].to_pylist()], pa.bool_()))

    return in_small_batches(docs).mapInArrow(run, docs.schema)


def toxic_sentences(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """One row per offending sentence: ``doc_id``, ``start`` and ``end`` (code points), ``score``."""
    def run(batch: pa.RecordBatch) -> dict:
        found = [(d, *s) for d, t in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                 for s in model.sentence_scores(t) if s[2] >= threshold]
        return {name: [f[i] for f in found] for i, name in enumerate(("doc_id", "start", "end", "score"))}

    return map_batches(texts(docs), "doc_id long, start long, end long, score double", run)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels that are not held out."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    model = learn_toxicity(docs, labels.where(~held_out()))
    return docs.select("doc_id", toxicity_score(model).alias("score")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))

"""Language identification in two levels.

A first set of linear support vector machines tells language families apart.
Within the chosen family, one machine per pair of languages votes.  All of them
read the same thing: how often each hashed three-byte sequence of letters occurs
in the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinroll.llm.common import bounded_sample, held_out, learnable, map_batches, read_table, texts
from kinroll.llm.linear import train_svm

# Families of common languages (ISO 639-1 codes).  Any other label is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
FEATURES = 4096
# Most documents per language that the models learn from, and the short excerpts
# (in bytes) that each adds, so that short texts are told apart as well.
LEARN_PER_LANGUAGE = 400
EXCERPTS = (40, 80, 160)
UNKNOWN = "und"

# ASCII characters that are no letters separate words.
LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def letters(text: str) -> bytes:
    """Lower-case words of ``text``, one space around each."""
    plain = text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY)
    return b" " + b" ".join(plain.split()) + b" "


def features_of(joined: bytes) -> np.ndarray:
    """The feature at each three-byte window."""
    b = np.frombuffer(joined, np.uint8).astype(np.uint32)
    mixed = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA6B)
             ^ b[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)
    return (mixed >> np.uint32(20)).astype(np.int64)


def frequencies(text: bytes) -> np.ndarray:
    counts = np.bincount(features_of(text), minlength=FEATURES) if len(text) > 2 else np.zeros(FEATURES)
    return (counts / max(1, counts.sum())).astype(np.float32)


@dataclass
class LanguageModel:
    """Columns of ``weights`` are first the families', then the pairs' machines."""

    families: list[str]
    members: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, margins: np.ndarray) -> tuple[str, float]:
        """The language for one text's margins, with a confidence from 0 to 1."""
        sure = 1 / (1 + np.exp(-4 * margins))
        best = int(np.argmax(margins[: len(self.families)]))
        members = self.members[best]
        votes = dict.fromkeys(members, 0.0)
        for at, (one, other) in enumerate(self.pairs, len(self.families)):
            if one in votes and other in votes:
                votes[one] += sure[at]
                votes[other] += 1 - sure[at]
        language = max(members, key=lambda m: votes[m])
        share = votes[language] / (len(members) - 1) if len(members) > 1 else 1.0
        return language, float(sure[best] * share) if len(self.families) > 1 else float(share)


def learn_languages(docs: DataFrame) -> LanguageModel | None:
    """Train on a bounded sample of the documents that have a ``lang`` and a text that is not
    very long; None where there are none."""
    known = docs.where(F.col("lang").isNotNull() & learnable())
    rows = bounded_sample(known.select("doc_id", "text", "lang"), "lang", LEARN_PER_LANGUAGE).orderBy("doc_id").collect()
    examples, languages = [], []
    for row in rows:
        whole = letters(row["text"])
        middle = whole.find(b" ", len(whole) // 2)
        for part in (whole, *[whole[middle:middle + n] for n in EXCERPTS]):
            if len(part) > 4:
                examples.append(frequencies(part))
                languages.append(row["lang"])
    if not examples:
        return None
    x, lang = np.array(examples), np.array(languages)
    # Frequencies are small; a common scale keeps the machines well conditioned.
    scale = np.float32(1 / max(1e-6, np.sqrt((x ** 2).sum(1).mean())))
    x *= scale
    family = np.array([family_of(a) for a in lang])
    families = sorted(set(family))
    members = [sorted(set(lang[family == f])) for f in families]
    pairs = [pair for group in members for pair in combinations(group, 2)]
    machines = [train_svm(x, family == f) for f in families] if len(families) > 1 else [(np.zeros(FEATURES), 1.0)]
    for one, other in pairs:
        rows_of = (lang == one) | (lang == other)
        machines.append(train_svm(x[rows_of], lang[rows_of] == one))
    return LanguageModel(families, members, pairs, np.array([w for w, _ in machines]).T * scale,
                         np.array([b for _, b in machines]))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` per document, from its whole text.

    A text that is NULL, empty or without letters is ``und`` with score 0, as is
    every text where nothing could be learned.
    """
    def run(batch: pa.RecordBatch) -> dict:
        found = []
        for text in batch["text"].to_pylist():
            if model is None or not any(map(str.isalpha, text)):
                found.append((UNKNOWN, 0.0))
                continue
            found.append(model.predict(frequencies(letters(text)) @ model.weights + model.bias))
        return {"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    return map_batches(texts(docs), "doc_id long, lang_pred string, score double", run)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(~held_out()))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

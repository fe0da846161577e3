"""Personal data found by patterns and a skip-chain conditional random field.

Patterns find e-mail and IP addresses, card and phone numbers.  They miss the
same data written in another form: a phone number without its country code, a card
number with dots, an address with its @ spelled out.  So every mention that looks
like a number or an address becomes a node of a random field.  Neighbouring
mentions share a potential, and so do distant mentions of the same or nearly the
same number or address.  Loopy message passing then carries the label of
a recognised mention to its other forms, and keeps labels alike throughout a
document.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinroll.llm.common import drawn, in_small_batches, learnable, map_batches, read_table, texts

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so long runs are scanned once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A mention is one long run of digits, or several short ones with marks between them.
MENTION = re.compile(r"(?<![A-Za-z0-9])(?:[0-9]{7,}+|[0-9]{1,6}(?:[\x20().\-/]{1,2}[0-9]{1,6})+)(?![A-Za-z0-9])")
# An address whose marks may be spelled out, or whose domain may lack its end.
AT, DOT = r"(?:@|\x20?[(\[]at[)\]]\x20?)", r"(?:\.|\x20?[(\[]dot[)\]]\x20?)"
ADDRESS = re.compile(rf"(?<![a-z0-9._%+-])[a-z0-9._%+-]++{AT}[a-z0-9-]++(?:{DOT}[a-z0-9-]++)*+", re.I | re.A)
MARKS = ((re.compile(AT, re.I), "@"), (re.compile(DOT, re.I), "."))
DIGIT = re.compile(r"[0-9]")
# A mention of fewer digits identifies nobody.
LEAST_DIGITS = 8
COUNTRY_DIGITS = 3
LEARN_DOCUMENTS = 2000
ROUNDS = 10


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Matches of ``EMAIL``, looked for around each @ only: time stays linear."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        match = EMAIL.match(text, start) if start < at else None
        if match:
            found.append(match.span())
        free = match.end() if match else at + 1
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of each address and number that the patterns recognise."""
    found = [(s, 0, e) for s, e in emails(text)]
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
                      if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def number_forms(digits: str) -> list[str]:
    """The digits without leading zeros, then what is left of them without a country code."""
    whole = digits.lstrip("0")
    if len(whole) < LEAST_DIGITS:
        return [digits]
    shorter = {whole[code:].lstrip("0") for code in range(1, COUNTRY_DIGITS + 1)} - {whole}
    return [whole, *sorted(form for form in shorter if len(form) >= LEAST_DIGITS)]


def address_forms(address: str) -> list[str]:
    """The address in lower case with plain marks, then without the end of its domain."""
    for mark, plain in MARKS:
        address = mark.sub(plain, address)
    whole = address.lower()
    name, _, domain = whole.partition("@")
    host = f"{name}@{domain.partition('.')[0]}"
    return [whole] if host == whole else [whole, host]


@dataclass
class Mentions:
    """The mentions of numbers and addresses in some texts, in order: nodes of the random field."""

    document: list[int]
    span: list[tuple[int, int]]
    forms: list[list[str]]
    shape: list[list[float]]
    label: list[int]

    def edges(self, distant: bool) -> np.ndarray:
        """Pairs of neighbours, or of each mention with the last ones before it that are the
        same, or the same but for a part that may be left out."""
        pairs, last, last_shorter = [], {}, {}
        for node, document in enumerate(self.document):
            whole, *shorter = [(document, form) for form in self.forms[node]] if distant else [document]
            before = {last.get(whole), last_shorter.get(whole), *map(last.get, shorter)} - {None}
            pairs += [(other, node) for other in sorted(before)]
            last[whole] = node
            last_shorter.update(dict.fromkeys(shorter, node))
        return np.array(pairs, int).reshape(-1, 2)


def unrecognised(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Start, end and ``OTHER`` of the mentions that touch no known span nor each other."""
    found = [m.span() for m in MENTION.finditer(text)] if DIGIT.search(text) else []
    if "@" in text or "(at)" in (lower := text.lower()) or "[at]" in lower:
        found += [m.span() for m in ADDRESS.finditer(text)]
    taken, at, end, free = sorted((s, e) for s, _, e in known), 0, 0, []
    for start, stop in sorted(found, key=lambda span: (span[0], -span[1])):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start >= end and (at == len(taken) or taken[at][0] >= stop):
            free.append((start, stop, OTHER))
            end = stop
    return free


def mentions(text_list: list[str], spans: list[list[tuple[int, int, int]]]) -> Mentions:
    found = Mentions([], [], [], [], [])
    for document, (text, known) in enumerate(zip(text_list, spans)):
        for s, e, kind in sorted([(s, e, k) for s, k, e in known] + unrecognised(text, known)):
            digits = "".join(DIGIT.findall(text[s:e]))
            address = kind == 0 or kind == OTHER and ADDRESS.fullmatch(text, s, e) is not None
            if address or len(digits) >= LEAST_DIGITS or kind != OTHER:
                found.document.append(document)
                found.span.append((s, e))
                found.forms.append(address_forms(text[s:e]) if address else number_forms(digits))
                # Only addresses in another form have a shape to learn from: it says little of numbers.
                found.shape.append([0.0] * 7 + [kind == OTHER] if address else [
                    1.0, text[max(0, s - 1):s + 1].count("+"), len(digits) >= 12, len(digits) > 15,
                    text.count(".", s, e) == 3, len(digits) < e - s - 1, luhn(digits), 0.0])
                found.label.append(kind)
    return found


def barred(shape: np.ndarray) -> np.ndarray:
    """A penalty on labels that cannot be: no number is an e-mail address, and no address a number."""
    penalty = np.zeros((len(shape), OTHER + 1))
    penalty[shape[:, 0] > 0, 0] = -30.0
    penalty[shape[:, 7] > 0, 1:OTHER] = -30.0
    return penalty


@dataclass
class SkipChain:
    """Unary weights per shape feature and label, and what agreement is worth to
    neighbours and to distant mentions of the same number or address."""

    unary: np.ndarray
    near: float
    far: float

    def label(self, nodes: Mentions) -> np.ndarray:
        """The most probable label per node, by loopy belief propagation.  Labels that
        the patterns gave are evidence and stay."""
        known = np.array(nodes.label)
        shape = np.array(nodes.shape, float)
        local = shape @ self.unary + barred(shape)
        local[known != OTHER] = -30.0
        local[np.flatnonzero(known != OTHER), known[known != OTHER]] = 0.0
        one_way = [(nodes.edges(False), self.near), (nodes.edges(True), self.far)]
        source = np.concatenate([np.concatenate([e[:, 0], e[:, 1]]) for e, _ in one_way])
        target = np.concatenate([np.concatenate([e[:, 1], e[:, 0]]) for e, _ in one_way])
        back = np.concatenate([np.arange(2 * len(e)).reshape(2, -1)[::-1].ravel() + offset for (e, _), offset
                               in zip(one_way, (0, 2 * len(one_way[0][0])))]).astype(int)
        gain = np.expm1(np.concatenate([np.full(2 * len(e), worth) for e, worth in one_way]))[:, None]
        sent = np.zeros((len(source), OTHER + 1))
        for _ in range(ROUNDS):
            belief = local.copy()
            np.add.at(belief, target, sent)
            rest = belief[source] - sent[back]
            rest = np.exp(rest - rest.max(1, keepdims=True))
            sent = np.log1p(gain * rest / rest.sum(1, keepdims=True))
        belief = local.copy()
        np.add.at(belief, target, sent)
        return belief.argmax(1)


def learn_skip_chain(docs: DataFrame) -> SkipChain:
    """The random field, fitted to a bounded sample of the documents that are not very long."""
    sample = texts(docs).where(learnable() & drawn(LEARN_DOCUMENTS / max(1, docs.count())))
    return fit_skip_chain([r["text"] for r in sample.orderBy("doc_id").select("text").collect()])


def fit_skip_chain(text_list: list[str]) -> SkipChain:
    """Estimate the potentials, with the patterns' labels.

    The weights of shapes maximise the likelihood of the labels.  Agreement is worth
    the log-odds that two linked mentions, both recognised, have the same label.
    Without any mention the potentials rest on their priors.
    """
    nodes = mentions(text_list, [pattern_spans(t) for t in text_list])
    x = np.array(nodes.shape, float).reshape(-1, 8)
    y = np.eye(OTHER + 1)[np.array(nodes.label, int)]
    # Unlabelled mentions stay unlabelled unless something speaks for them.
    w = np.zeros((8, OTHER + 1))
    w[[0, 7], OTHER] = 2.0
    prior, penalty, shaped = w.copy(), barred(x), max(1, int(x.any(1).sum()))
    for _ in range(300):
        score = x @ w + penalty
        p = np.exp(score - score.max(1, keepdims=True)) if len(x) else np.zeros((0, OTHER + 1))
        p /= p.sum(1, keepdims=True) if len(p) else 1
        w += 0.5 * (x.T @ (y - p) / shaped - 0.02 * (w - prior))
    label = np.array(nodes.label, int)

    def worth(distant: bool) -> float:
        pairs = nodes.edges(distant)
        both = pairs[(label[pairs] != OTHER).all(1)] if len(pairs) else pairs
        same = int((label[both[:, 0]] == label[both[:, 1]]).sum()) if len(both) else 0
        prior_same = 200 if distant else 1
        return float(np.clip(np.log((same + prior_same) / (len(both) - same + 1)), 0, 8))

    return SkipChain(w, min(1.0, worth(False)), worth(True))


def find_personal_data(text_list: list[str], model: SkipChain) -> tuple[list, list]:
    """Per text, the spans that patterns find, and these with the field's added ones."""
    known = [pattern_spans(t) for t in text_list]
    every = [list(spans) for spans in known]
    nodes = mentions(text_list, known)
    if nodes.label:
        for node, kind in enumerate(model.label(nodes)):
            if kind != OTHER and nodes.label[node] == OTHER:
                start, end = nodes.span[node]
                every[nodes.document[node]].append((start, int(kind), end))
    return known, [sorted(spans) for spans in every]


def written(spans: list[tuple[int, int, int]]) -> str:
    """Spans as ``kind:start:end``, joined by commas; ends are exclusive."""
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def personal_spans(docs: DataFrame, model: SkipChain) -> DataFrame:
    """Per document: counts by kind, a digest of the patterns' spans, and all spans.

    A NULL or empty text has none.  Positions count code points.
    """
    def run(batch: pa.RecordBatch) -> dict:
        known, every = find_personal_data(batch["text"].to_pylist(), model)
        counts = {f"n_{kind}": [sum(k == i for _, k, _ in spans) for spans in known] for i, kind in enumerate(KINDS)}
        return {"doc_id": batch["doc_id"], **counts, "spans": [written(spans) for spans in every],
                "base_sha256": [hashlib.sha256(written(spans).encode()).hexdigest() for spans in known]}

    return map_batches(texts(docs), "doc_id long, n_email long, n_ip long, n_card long, n_phone long,"
                       " base_sha256 string, spans string", run)


def redact(docs: DataFrame, model: SkipChain) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets.

    Texts without any stay as they are; NULL stays NULL.
    """
    @F.pandas_udf("string")
    def clean(column: pd.Series) -> pd.Series:
        known = column.fillna("").tolist()
        _, every = find_personal_data(known, model)
        return pd.Series([_masked(t, s) for t, s in zip(known, every)], dtype=object).where(column.notna().to_numpy(), None)

    return in_small_batches(docs).withColumn("text", clean("text"))


def _masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, end = [], 0
    for start, kind, stop in spans:
        if start >= end:
            parts += [text[end:start], f"<{KINDS[kind]}>"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document."""
    docs = read_table(spark, folder, "documents")
    return personal_spans(docs, learn_skip_chain(docs))

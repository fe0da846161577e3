"""Infilling, periodic runs and likelihood against plain versions, on small tables with odd rows."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinroll.llm import hmm, infill, likelihood, runs

# Columns named like those that the operators use inside.
DOCS = "doc_id long, text string, row long, held_out string, words string, n int"


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, "clash", "clash", 2) for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    """Invented texts: missing, empty, very long, repeated, periodic and full of marks."""
    rng = random.Random(5)
    word = lambda: rng.choice(("la", "Le", "li", "lo", "é1", "x-y"))
    rows = [(i, " ".join(word() for _ in range(rng.randrange(60)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n\t"), (103, "a" * 5000), (104, "one two three " * 3000), (105, "a <M> b"),
             (106, "é\U0001F600 " * 40), (107, "x y x y x y x y q x y x y x y x y"), (None, "no id"), (1, rows[1][1])]
    return rows


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])]
        at = 0
        for equal, group in itertools.groupby(same):
            size = len(list(group))
            if equal and size + period >= max(6, 4 * period):
                found.setdefault((at, size + period), period)
            at += size
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_match_plain_version(spark, odd_texts):
    expected = []
    for doc, text in odd_texts:
        if doc is not None:
            words = (text or "").encode().split()
            found = plain_runs(words)
            kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, p, n in found)]
            expected.append((doc, len(words), [s for s, _, _ in found], [n for *_, n in found], [p for _, p, _ in found],
                             b" ".join(kept).decode()))
    got = runs.periodic_runs(table(spark, odd_texts))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    longest = {r["doc_id"]: (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"])
               for r in runs.run_digests(got).collect()}
    assert longest[104] == (1, 0, 9000, 3, 3_000_000) and longest[107] == (2, 0, 8, 2, 4000)
    assert longest[101] == (0, None, None, None, None)


def test_runs_in_random_words_match_plain_version():
    rng = random.Random(2)
    for _ in range(300):
        texts = [[rng.randrange(k) for _ in range(rng.randrange(50))] * rng.choice((1, 1, 5)) for k in (1, 2, 3)]
        start, end, period = runs.find_runs(np.array([w for t in texts for w in t], np.uint64),
                                            np.repeat(np.arange(3), [len(t) for t in texts]))
        first = np.cumsum([0, *map(len, texts)])
        assert list(zip(start.tolist(), period.tolist(), (end - start).tolist())) == [
            (s + at, p, n) for t, at in zip(texts, first.tolist()) for s, p, n in plain_runs(t)]


def test_examples_hold_the_whole_text_cut_between_tokens(spark, odd_texts):
    rows = infill.infill_examples(table(spark, odd_texts)).collect()
    known = [(d, t or "") for d, t in odd_texts if d is not None]
    assert sorted((r["doc_id"], r["restored"]) for r in rows) == sorted(known)
    texts = dict(known)
    for r in rows:
        tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", texts[r["doc_id"]])
        a, b, chance, order = infill.draws(r["doc_id"], 1)
        low, high = sorted((a % (len(tokens) + 1), b % (len(tokens) + 1)))
        parts = ["".join(p) for p in (tokens[:low], tokens[low:high], tokens[high:])]
        assert r["n"] == len(tokens)
        if r["form"] == "plain":
            assert r["output"] == texts[r["doc_id"]] and r["middle_chars"] is None
            assert chance % 100 >= 90 or r["doc_id"] in (100, 101, 105) or r["output"] == ""
        else:
            assert (r["prefix_chars"], r["middle_chars"]) == (len(parts[0]), len(parts[1]))
            assert r["form"] == ("spm" if order % 100 < 20 else "psm")
            assert r["output"] == infill.rearranged(*parts, r["form"])
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_learned_index_finds_every_offset():
    rng = np.random.default_rng(1)
    for steps in (rng.integers(1, 9, 30_000), np.where(rng.random(9000) < 0.01, 5000, 1), np.ones(1, int)):
        offsets = np.cumsum(steps)
        index = infill.RankIndex(offsets)
        assert (index.find(np.arange(len(offsets))) == offsets).all()
        assert len(index.starts) < max(2, len(offsets) // 8)


def plain_recursion(model, words):
    """Log-likelihood and expected counts of one text, word by word."""
    states, total = [model.start], 0.0
    for w in words:
        ahead = (states[-1] @ model.move) * model.emit[:, w]
        total += math.log(ahead.sum())
        states.append(ahead / ahead.sum())
    rest, emit, move = np.ones(len(model.start)), np.zeros_like(model.emit), np.zeros_like(model.move)
    for t in reversed(range(len(words))):
        coming = model.emit[:, words[t]] * rest
        pair = states[t][:, None] * model.move * coming
        move += pair / pair.sum()
        emit[:, words[t]] += pair.sum(0) / pair.sum()
        rest = model.move @ coming
        rest /= rest.sum()
    return total, states[0] * rest / (states[0] * rest).sum(), move, emit


def test_hidden_markov_model_matches_plain_recursion():
    rng = np.random.default_rng(3)
    model = hmm.HiddenMarkov(rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(6), 3))
    lengths = np.array([1, 64, 65, 300, 2, 1000])
    words = rng.integers(6, size=lengths.sum())
    plain = [plain_recursion(model, t) for t in np.split(words, np.cumsum(lengths)[:-1])]
    assert np.allclose(hmm.log_likelihood(model, words, lengths), [p[0] for p in plain])
    counts = hmm.expected_counts(model, words, lengths)
    for got, part in ((counts.start, 1), (counts.move, 2), (counts.emit, 3)):
        assert np.allclose(got, sum(p[part] for p in plain))


@pytest.mark.parametrize("known", [1 << 20, 3])
def test_likelihood_counts_match_plain_version(spark, odd_texts, monkeypatch, known):
    # With few known words, most counts are joined instead of looked up.
    monkeypatch.setattr(likelihood, "KNOWN_WORDS", known)
    monkeypatch.setattr(likelihood, "LATENT_WORDS", min(known, 4))
    tokens = lambda text: [*(text or "").lower().encode().split(), None]
    texts = [(d, t) for d, t in odd_texts if d is not None]
    counts = Counter(w for d, t in texts if d % 3 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted((d, d % 3 == 0, len(tokens(t)), sum(w in counts for w in tokens(t)), total, round(sum(
        math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens(t)), 6)) for d, t in texts)
    rows = likelihood.text_likelihood(table(spark, odd_texts), F.col("doc_id") % 3 != 0).collect()
    assert sorted((*tuple(r)[:5], round(r["base_score"], 6)) for r in rows) == expected
    assert all(r["score"] < 0 for r in rows)


def test_chances_of_all_words_add_up_to_one(spark):
    # Invented words; a text of one word and its end, for each known word and an unknown one.
    words = ["a", "b", "c", "d"]
    rows = [(i, w) for i, w in enumerate(words * 5)] + [(100 + i, w) for i, w in enumerate([*words, "new"])]
    scored = likelihood.text_likelihood(table(spark, rows), F.col("doc_id") < 100).where("held_out").collect()
    empty = [(100, "")] + [r for r in rows if r[0] < 100]
    end = likelihood.text_likelihood(table(spark, empty), F.col("doc_id") < 100).where("held_out").first()["score"]
    # A text ends at once, or goes on with some word; here only the ends after one word are summed up.
    assert 0 < sum(10 ** r["score"] for r in scored) + 10 ** end < 1


def test_model_prefers_texts_of_one_kind(spark):
    # Invented texts of two kinds that share no words.
    rng = random.Random(9)
    kinds = [[f"{k}{i}" for i in range(40)] for k in "pq"]
    rows = [(i, " ".join(rng.choice(kinds[i % 2]) for _ in range(30))) for i in range(200)]
    scored = likelihood.text_likelihood(table(spark, rows), F.col("doc_id") % 5 != 0).where("held_out").collect()
    assert all(r["score"] > r["base_score"] + 2 for r in scored)


@pytest.mark.parametrize("operator", [infill.infill_examples, runs.periodic_runs,
                                      lambda docs: likelihood.text_likelihood(docs, F.lit(True))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(table(spark, [])).collect() == []

"""Periodic runs of words, found in a grammar that Re-Pair builds.

A run repeats the same words at least four times in a row.  Re-Pair replaces pairs of
neighbours that occur again by a new symbol until none does; the symbols that are left are
joined pairwise, so that every stretch of text lies under one symbol.  The smallest
symbol above a run has the run across the seam of its two halves.  So each symbol is
searched once, across its seam only, and what is found holds wherever the symbol stands.
Pieces of one run that several symbols report are merged into the longest.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kinroll.llm.common import map_batches, texts
from kinroll.llm.hashing import WindowHashes, word_hashes

LEAST_REPEATS = 4
LEAST_WORDS = 6

RUNS = ("doc_id long, n_words long, starts array<long>, lengths array<long>, periods array<long>, collapsed string")


def repeating_stretches(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of words that may be in a run, and the stretch that each belongs to.

    Every word of a run stands in it at least four times.  So a word that is rarer
    in its stretch ends the stretch, and short stretches hold no run.
    """
    at, stretch = np.arange(len(words)), text
    while len(at):
        order = np.lexsort((words[at], stretch))
        fresh = np.ones(len(at), bool)
        fresh[1:] = (np.diff(stretch[order]) != 0) | (words[at[order]][1:] != words[at[order]][:-1])
        group = np.cumsum(fresh) - 1
        often = np.empty(len(at), bool)
        often[order] = np.bincount(group)[group] >= LEAST_REPEATS
        kept, within = at[often], stretch[often]
        fresh = np.ones(len(kept), bool)
        fresh[1:] = (np.diff(kept) != 1) | (np.diff(within) != 0)
        joined = np.cumsum(fresh) - 1
        long_enough = np.bincount(joined, minlength=1)[joined] >= LEAST_WORDS if len(kept) else often[:0]
        kept, joined = kept[long_enough], joined[long_enough]
        if len(kept) == len(at):
            return kept, joined
        at, stretch = kept, joined
    return at, stretch


class Symbols:
    """Every place of every symbol: where it begins, where its halves meet and where it ends."""

    def __init__(self, words: np.ndarray, stretch: np.ndarray):
        self.places: list[tuple[np.ndarray, ...]] = []
        self.symbol = np.unique(words, return_inverse=True)[1].astype(np.int64)
        self.begin = np.arange(len(words))
        self.end = self.begin + 1
        self.stretch = stretch
        self.fresh = int(self.symbol.max(initial=-1)) + 1
        while self._replace_frequent():
            pass
        while self._join_neighbours():
            pass

    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Whether each symbol has a right neighbour in its stretch, and the number of that pair."""
        paired = np.append(self.stretch[1:] == self.stretch[:-1], False)
        right = np.append(self.symbol[1:], 0)
        number = np.full(len(paired), -1)
        number[paired] = np.unique(self.symbol[paired] * self.fresh + right[paired], return_inverse=True)[1]
        return paired, number

    def _replace_frequent(self) -> bool:
        """Replace pairs that occur again, the more frequent of overlapping ones first."""
        if not len(self.symbol):
            return False
        paired, number = self._pairs()
        count = np.where(paired, np.bincount(number[paired], minlength=1)[number], 0)
        rank = np.where(count > 1, count * np.int64(len(count) + 1) + number, -1)
        # Equal pairs in a row overlap; every other one of them can be replaced.
        edge = np.append(True, rank[1:] != rank[:-1])
        at = np.arange(len(rank))
        even = (at - np.maximum.accumulate(np.where(edge, at, 0))) % 2 == 0
        chosen = (rank >= 0) & even & (rank >= np.append(-1, rank[:-1])) & (rank >= np.append(rank[1:], -1))
        # The last of an odd row may stand beside a chosen pair of another kind.
        chosen[1:] &= ~chosen[:-1]
        if not chosen.any():
            return False
        self._merge(np.flatnonzero(chosen), np.unique(number[chosen], return_inverse=True)[1])
        return True

    def _join_neighbours(self) -> bool:
        """Join the symbols of each stretch two by two, from its beginning."""
        at = np.arange(len(self.symbol))
        edge = np.append(True, self.stretch[1:] != self.stretch[:-1])[:len(at)]
        even = (at - np.maximum.accumulate(np.where(edge, at, 0))) % 2 == 0 if len(at) else edge
        chosen = np.flatnonzero(even & np.append(~edge[1:], False)[:len(at)])
        self._merge(chosen, np.arange(len(chosen)))
        return len(chosen) > 0

    def _merge(self, left: np.ndarray, kind: np.ndarray) -> None:
        """Put one new symbol, numbered by ``kind``, in place of each ``left`` one and its neighbour."""
        self.places.append((kind + self.fresh, self.begin[left], self.end[left], self.end[left + 1]))
        self.symbol[left] = kind + self.fresh
        self.end[left] = self.end[left + 1]
        self.fresh += int(kind.max(initial=-1)) + 1
        kept = np.ones(len(self.symbol), bool)
        kept[left + 1] = False
        self.symbol, self.begin, self.end, self.stretch = (
            a[kept] for a in (self.symbol, self.begin, self.end, self.stretch))


def common_length(hashes: WindowHashes, one: np.ndarray, other: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
    """How far equal words reach from two places, ``most`` words at most, forwards or ``back``."""
    low, high = np.zeros(len(one), np.int64), most.copy()
    while (low < high).any():
        half = (low + high + 1) // 2
        a, b = (one - half, other - half) if back else (one, other)
        same = hashes.of(a, a + half) == hashes.of(b, b + half)
        low, high = np.where(same, half, low), np.where(same, high, half - 1)
    return low


def across_seams(words: np.ndarray, begin: np.ndarray, seam: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs across the seams of some symbols: the symbol's number, start, end and period.

    With period q, a run's words equal those q places on.  That holds at the word before the seam
    or, where the run ends soon after the seam, q words before it.
    """
    periods = (end - begin) // LEAST_REPEATS
    found = []
    # Symbols are taken in groups, so that their possible periods fit into memory.
    groups = np.cumsum(periods) // (1 << 20)
    hashes = WindowHashes(words)
    for group in np.split(np.arange(len(begin)), np.flatnonzero(np.diff(groups)) + 1):
        which = np.repeat(group, periods[group])
        period = np.arange(len(which)) - np.repeat(np.cumsum(periods[group]) - periods[group], periods[group]) + 1
        for before in (np.ones(len(which), np.int64), period):
            at = seam[which] - before
            fits = (at >= begin[which]) & (at + period < end[which])
            at, w, q = at[fits], which[fits], period[fits]
            same = words[at] == words[at + q]
            at, w, q = at[same], w[same], q[same]
            after = common_length(hashes, at, at + q, end[w] - at - q, False)
            start = at - common_length(hashes, at, at + q, at - begin[w], True)
            stop = at + after + q
            run = stop - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * q)
            found.append((w[run], start[run], stop[run], q[run]))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def longest(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs that lie within no other of the same period, each with its smallest period."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    # Within a period, ends seen so far; periods are kept apart by an offset.
    reach = end + period * (int(end.max(initial=0)) + 1)
    whole = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])[:len(start)]
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[:len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end and period of every run in some texts, by start, then period.

    ``words`` are those of all texts, one after the other, and ``text`` tells whose they are.
    """
    at, stretch = repeating_stretches(words, text)
    if not len(at):
        return (np.zeros(0, np.int64),) * 3
    kept = words[at]
    symbols = Symbols(kept, stretch)
    symbol, begin, seam, end = (np.concatenate(part) for part in zip(*symbols.places))
    order = np.argsort(symbol, kind="stable")
    symbol, begin = symbol[order], begin[order]
    _, first, count = np.unique(symbol, return_index=True, return_counts=True)
    own = order[first]
    which, start, stop, period = across_seams(kept, begin[first], seam[own], end[own])
    # Every place of a symbol has the runs found across its seam.
    times = count[which]
    place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first[which], times)
    shift = begin[place] - np.repeat(begin[first[which]], times)
    start, stop, period = longest(np.repeat(start, times) + shift, np.repeat(stop, times) + shift, np.repeat(period, times))
    return at[start], at[stop - 1] + 1, period


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each document by start and period, and its words without their repetition.

    A run is a longest stretch of words with smallest period q that is at least
    ``LEAST_REPEATS`` times as long as q and has at least ``LEAST_WORDS`` words.  ``collapsed`` leaves out
    every word that some run holds after its first q words.  NULL and empty texts have no
    words and no runs.  Rows without an id are left out; repeated rows give repeated results.
    """
    def run(batch: pa.RecordBatch) -> dict:
        encoded = [t.encode("utf-8", "replace") for t in batch["text"].to_pylist()]
        words, first = word_hashes(encoded)
        start, end, period = find_runs(words, np.repeat(np.arange(len(encoded)), np.diff(first)))
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, end, -1)
        kept = np.cumsum(change)[:-1] == 0
        edges = np.searchsorted(start, first)
        columns = {"doc_id": batch["doc_id"], "n_words": np.diff(first), "collapsed": [
            b" ".join(t.split()).decode() if kept[a:b].all() else
            b" ".join(w for w, k in zip(t.split(), kept[a:b].tolist()) if k).decode()
            for t, a, b in zip(encoded, first[:-1], first[1:])]}
        own = start - np.repeat(first[:-1], np.diff(edges))
        lists = {"starts": own, "lengths": end - start, "periods": period}
        return columns | {n: pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(v, pa.int64()))
                          for n, v in lists.items()}

    return map_batches(texts(docs), RUNS, run)


def run_digests(runs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    def digest(text: bytes) -> str:
        return hashlib.sha256(text).hexdigest()

    def run(batch: pa.RecordBatch) -> dict:
        rows = []
        for doc, starts, lengths, periods, text in zip(*(batch[n].to_pylist() for n in (
                "doc_id", "starts", "lengths", "periods", "collapsed"))):
            best = min(zip([-n for n in lengths], starts, periods), default=None)
            longest_run = (None,) * 4 if best is None else (best[1], -best[0], best[2], 1000 * -best[0] // best[2])
            told = "".join(f"{s},{n},{p}\n" for s, n, p in zip(starts, lengths, periods))
            rows.append((doc, len(starts), *longest_run, digest(told.encode()), digest(text.encode())))
        return dict(zip(("doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256",
                         "collapsed_sha256"), zip(*rows)))

    return map_batches(runs, "doc_id long, n_runs long, start long, length long, period long, exponent_milli long,"
                             " runs_sha256 string, collapsed_sha256 string", run)

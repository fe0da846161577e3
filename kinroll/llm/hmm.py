"""A hidden Markov model of word sequences: training and exact likelihood.

Texts are cut into pieces of equal length that are worked on side by side.  For each piece the
recursion runs once from every state, which gives a small matrix; the product of a
text's matrices links its pieces, so the result is that of one pass over the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PIECE = 64
# Steps between two rescalings of a piece's matrix, few enough that no number underflows.
RESCALE = 8


@dataclass
class HiddenMarkov:
    """``start``: the state before the first word; ``move``: from state to state; ``emit``: words by state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


@dataclass
class Counts:
    """Expected numbers of starts, moves and words by state, which add up over any parts of the corpus."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


class Pieces:
    """Texts cut into pieces, and what the model says about the words of each."""

    def __init__(self, model: HiddenMarkov, words: np.ndarray, lengths: np.ndarray):
        per_text = -(-lengths // PIECE)
        number = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        size = np.minimum(PIECE, np.repeat(lengths, per_text) - number * PIECE)
        begin = np.repeat(np.cumsum(lengths) - lengths, per_text) + number * PIECE
        # Longest first: the pieces with a word at some step are then the first ones.
        order = np.argsort(-size, kind="stable")
        begin, size, self.owner = begin[order], size[order], np.repeat(np.arange(len(lengths)), per_text)[order]
        # Words are kept step by step, those of all pieces that have one side by side.
        steps = np.arange(PIECE)[:, None]
        present = steps < size
        self.words = words[(begin + steps)[present]]
        ends = np.concatenate([[0], np.cumsum(present.sum(1))])
        self.steps = [slice(*pair) for pair in zip(ends, ends[1:]) if pair[0] < pair[1]]
        # The pieces of all texts by their number within the text.
        number = number[order]
        self.rows = np.split(np.argsort(number, kind="stable"), np.cumsum(np.bincount(number))[:-1]) if len(order) else []
        self.model, self.texts = model, len(lengths)
        self.chance = np.ascontiguousarray(model.emit.T)[self.words]
        top = self.chance.max(1, keepdims=True)
        self.chance /= top
        self.top = np.bincount(np.broadcast_to(self.owner, present.shape)[present], np.log(top[:, 0]), len(lengths))

    def matrices(self) -> tuple[np.ndarray, np.ndarray]:
        """For each piece, the chances of its words and last state from each state before it, up to a factor
        whose logarithm comes second."""
        states = len(self.model.start)
        through = np.tile(np.eye(states), (len(self.owner), 1, 1))
        scale = np.zeros(len(self.owner))
        for step, at in enumerate(self.steps):
            n = at.stop - at.start
            moved = (through[:n].reshape(-1, states) @ self.model.move).reshape(n, states, states)
            moved *= self.chance[at][:, None, :]
            if step % RESCALE == RESCALE - 1:
                top = moved.max((1, 2))
                moved /= top[:, None, None]
                scale[:n] += np.log(top)
            if n == len(through):
                through = moved
            else:
                through[:n] = moved
        return through, scale

    def forward(self, through: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distribution of the state before each piece, and the log-likelihood of each text."""
        before = np.empty((len(self.owner), len(self.model.start)))
        state = np.tile(self.model.start, (self.texts, 1))
        total = np.zeros(self.texts)
        for rows in self.rows:
            owner = self.owner[rows]
            before[rows] = state[owner]
            after = np.einsum("pi,pij->pj", state[owner], through[rows])
            size = after.sum(1)
            state[owner] = after / size[:, None]
            total[owner] += np.log(size) + scale[rows]
        return before, total + self.top

    def backward(self, through: np.ndarray) -> np.ndarray:
        """The chance of all that follows each piece, by its last state, up to a factor."""
        states = len(self.model.start)
        after = np.empty((len(self.owner), states))
        rest = np.ones((self.texts, states))
        for rows in reversed(self.rows):
            owner = self.owner[rows]
            after[rows] = rest[owner]
            ahead = np.einsum("pij,pj->pi", through[rows], rest[owner])
            rest[owner] = ahead / ahead.max(1, keepdims=True)
        return after


def log_likelihood(model: HiddenMarkov, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The natural logarithm of the chance of each text; ``words`` are those of all texts in turn."""
    pieces = Pieces(model, words, lengths)
    return pieces.forward(*pieces.matrices())[1]


def expected_counts(model: HiddenMarkov, words: np.ndarray, lengths: np.ndarray) -> Counts:
    """One Baum-Welch step: how often each state is expected to start, to follow and to emit."""
    pieces = Pieces(model, words, lengths)
    through, scale = pieces.matrices()
    before, _ = pieces.forward(through, scale)
    after = pieces.backward(through)
    states, move = len(model.start), np.zeros_like(model.move)
    # The state before each word, forwards, and that state moved on, up to a factor ...
    ahead, moved = np.empty((len(words), states)), np.empty((len(words), states))
    state = before.copy()
    for step, at in enumerate(pieces.steps):
        n = at.stop - at.start
        ahead[at] = state[:n]
        moved[at] = onward = state[:n] @ model.move
        state[:n] = onward * pieces.chance[at]
        if step % RESCALE == RESCALE - 1:
            state[:n] /= state[:n].sum(1, keepdims=True)
    # ... and backwards the share of each state in emitting it.
    share = np.empty((len(words), states))
    rest = after
    for step, at in reversed(list(enumerate(pieces.steps))):
        n = at.stop - at.start
        coming = pieces.chance[at] * rest[:n]
        joint = moved[at] * coming
        total = joint @ np.ones((states, 1))
        share[at] = joint / total
        move += model.move * (ahead[at].T @ (coming / total))
        rest[:n] = coming @ model.move.T
        if step % RESCALE == 0:
            rest[:n] /= rest[:n].max(1, keepdims=True)
    coming = np.zeros((len(lengths), states))
    if pieces.rows:
        coming[pieces.owner[pieces.rows[0]]] = rest[pieces.rows[0]]
    start = model.start * coming
    start = (start / np.maximum(start.sum(1, keepdims=True), 1e-300)).sum(0)
    emit = np.stack([np.bincount(pieces.words, share[:, k], model.emit.shape[1]) for k in range(states)])
    return Counts(start, move, emit)


def fitted(counts: Counts, usual: np.ndarray, trust: float) -> HiddenMarkov:
    """The model that fits ``counts``; each state's words lean on the ``usual`` ones with the weight of
    ``trust`` words, so that no word is impossible anywhere."""
    start, move = counts.start + 1, counts.move + 1
    emit = counts.emit + trust * usual
    return HiddenMarkov(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))


def first_guess(words: np.ndarray, lengths: np.ndarray, usual: np.ndarray, states: int, trust: float,
                rounds: int) -> HiddenMarkov:
    """A model to start from, fitted to a few texts.

    States begin as groups of texts, dealt by chance, and their texts are dealt anew to the state
    under which they are likeliest; Baum-Welch steps on the same texts follow.
    """
    text = np.repeat(np.arange(len(lengths)), lengths)
    of_text = np.random.default_rng(0).integers(states, size=len(lengths))
    for _ in range(rounds):
        emit = np.stack([np.bincount(words[of_text[text] == k], minlength=len(usual)) for k in range(states)])
        emit = emit + trust * usual
        logs = np.log(emit / emit.sum(1, keepdims=True))
        of_text = np.stack([np.bincount(text, row[words], len(lengths)) for row in logs]).argmax(0)
    stay = np.eye(states) * max(1, len(words) / states)
    model = fitted(Counts(np.bincount(of_text, minlength=states).astype(float), stay, emit - trust * usual), usual, trust)
    for _ in range(rounds):
        model = fitted(expected_counts(model, words, lengths), usual, trust)
    return model

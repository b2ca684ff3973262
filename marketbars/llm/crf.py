"""A linear-chain conditional random field over the words of a text.

A word's score for each tag is the sum of the weights of its features; learned
transitions link neighbouring words.  Forward-backward gives the probability of
every tag at every word.  Texts are laid out in stretches of equal length that
are worked on side by side; the messages that pass from stretch to stretch are
computed first, so the result is that of the whole text.  Words are reduced to
rows of a score table, as most of them repeat.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass
class Chain:
    """Tags, features with their rows of weights, a constant score per tag, and transition scores."""

    tags: list
    names: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    moves: np.ndarray


#: Words of a stretch.
STRETCH = 64


def _even(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=-1, keepdims=True)


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray,
              forward: np.ndarray | None = None) -> np.ndarray:
    """Tag probabilities of concatenated sequences; forward messages go to ``forward``.

    ``scores`` holds one row per word and one column per tag, ``lengths`` the
    words of each sequence.
    """
    k = scores.shape[1]
    out = np.empty_like(scores)
    if not scores.size:
        return out
    lengths = lengths[lengths > 0]
    begins = np.cumsum(lengths) - lengths
    step = np.exp(moves - moves.max()).astype(scores.dtype)
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    local[begins] /= step.sum(axis=0)  # nothing comes before a first word

    parts = -(-lengths // STRETCH)
    first = np.cumsum(parts) - parts
    place = np.arange(parts.sum()) - np.repeat(first, parts)
    starts = np.repeat(begins, parts) + place * STRETCH
    sizes = np.minimum(STRETCH, np.repeat(lengths, parts) - place * STRETCH)
    steps = np.arange(min(STRETCH, lengths.max()))[:, None]
    inside = steps < sizes
    at = np.minimum(starts + steps, len(scores) - 1)
    local = local[at]

    enter, leave = np.ones((2, len(starts), k), scores.dtype)
    linked = np.flatnonzero(np.repeat(parts, parts) > 1)
    if len(linked):  # what a whole stretch does to a message
        through = np.broadcast_to(np.eye(k, dtype=scores.dtype), (len(linked), k, k)).copy()
        for t in range(len(steps)):
            moved = (through.reshape(-1, k) @ step).reshape(-1, k, k) * local[t, linked][:, None]
            moved /= moved.max(axis=(1, 2), keepdims=True)
            through = np.where(inside[t, linked][:, None, None], moved, through)
        row = np.zeros(len(starts), np.int64)
        row[linked] = np.arange(len(linked))
        for j in range(1, parts.max()):
            here = first[parts > j] + j
            enter[here] = _even(np.einsum("ci,cij->cj", enter[here - 1], through[row[here - 1]]))
        for j in range(parts.max() - 1, 0, -1):
            here = first[parts > j] + j
            leave[here - 1] = _even(np.einsum("cij,cj->ci", through[row[here]], leave[here]))

    ahead = np.empty_like(local)
    for t in range(len(steps)):
        enter = ahead[t] = _even((enter @ step) * local[t])
    if forward is not None:
        forward[at[inside]] = ahead[inside]
    back = leave
    for t in range(len(steps) - 1, -1, -1):
        ahead[t] *= back
        back = np.where(inside[t][:, None], _even((back * local[t]) @ step.T), leave)
    out[at[inside]] = _even(ahead[inside])
    return out


def train(sequences: list[list[str]], gold: list[np.ndarray], tags: list, features: Callable[[str], list[str]],
          rounds: int = 40, rate: float = 0.5, decay: float = 1e-4, window: int = 64, min_count: int = 2) -> Chain:
    """Fit a chain by gradient steps on the log-likelihood of tagged words.

    Every word of every sequence is used; long sequences are laid out as
    windows of ``window`` words.  Features seen fewer than ``min_count`` times
    are left out.
    """
    words = [w for s in sequences for w in s]
    if not words:
        return Chain(tags, {}, np.zeros((0, len(tags))), np.zeros(len(tags)), np.zeros((len(tags), len(tags))))
    lengths = np.array([n for s in sequences for n in ([window] * (len(s) // window) + [len(s) % window]) if n], np.int64)
    right = np.concatenate(gold).astype(np.int64)
    kinds: dict[str, int] = {}
    types = np.array([kinds.setdefault(w, len(kinds)) for w in words], np.int64)
    seen = np.bincount(types, minlength=len(kinds))
    ids: dict[str, int] = {}
    pairs = [(k, ids.setdefault(f, len(ids))) for word, k in kinds.items() for f in features(word)]
    row, col = np.array(pairs, np.int64).reshape(-1, 2).T
    often = np.bincount(col, weights=seen[row], minlength=len(ids)) >= min_count
    row, col = row[often[col]], col[often[col]]

    k = len(tags)
    flat = np.zeros((len(ids), k))
    bias, moves = np.zeros(k), np.zeros((k, k))
    pace = [np.full_like(x, 1e-6) for x in (flat, bias, moves)]
    first = np.zeros(len(words), bool)
    first[np.cumsum(lengths) - lengths] = True
    linked = np.flatnonzero(~first)
    wanted = np.zeros((k, k))
    np.add.at(wanted, (right[linked - 1], right[linked]), 1)
    for _ in range(rounds):
        table = np.stack([np.bincount(row, weights=flat[col, j], minlength=len(kinds)) for j in range(k)], axis=1) + bias
        scores, forward = table[types], np.empty((len(words), k))
        found = marginals(scores, lengths, moves, forward)
        error = -found
        error[np.arange(len(words)), right] += 1
        by_type = np.stack([np.bincount(types, weights=error[:, j], minlength=len(kinds)) for j in range(k)], axis=1)
        up = np.stack([np.bincount(col, weights=by_type[row, j], minlength=len(ids)) for j in range(k)], axis=1)
        # Expected moves: forward message, transition, then all that follows.
        after = np.exp(scores - scores.max(axis=1, keepdims=True)) * found / np.maximum(forward, 1e-300)
        joint = forward[linked - 1][:, :, None] * np.exp(moves)[None] * after[linked][:, None, :]
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        for value, slope, speed in zip((flat, bias, moves), (up, error.sum(axis=0), wanted - joint.sum(axis=0)), pace):
            slope = slope / len(words) - decay * value
            speed += slope ** 2
            value += rate * slope / np.sqrt(speed)
    kept = np.flatnonzero(often)
    names = list(ids)
    return Chain(tags, {names[i]: n for n, i in enumerate(kept)}, flat[kept].astype(np.float32), bias, moves)


class Tagger:
    """Applies a chain to texts, remembering the scores of words it has met."""

    def __init__(self, chain: Chain, features: Callable[[str], list[str]], max_words: int = 500_000):
        self.chain, self.features, self.max_words = chain, features, max_words
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.rows = np.zeros((0, len(self.chain.tags)), np.float32)
        self.counts = np.zeros(0, bool)

    def _learn(self, words: list[str]) -> None:
        """Score new words: the summed weights of their features."""
        names, found, sizes, counts = self.chain.names, [], [], []
        for word in words:
            own = self.features(word)
            known = [names[f] for f in own if f in names]
            found += known
            sizes.append(len(known))
            counts.append(bool(own))
        sums = np.zeros((len(found) + 1, len(self.chain.tags)))
        np.cumsum(self.chain.weights[np.array(found, np.int64)], axis=0, out=sums[1:])
        ends = np.cumsum([0, *sizes])
        rows = (sums[ends[1:]] - sums[ends[:-1]] + self.chain.bias).astype(np.float32)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.rows = np.concatenate([self.rows, rows])
        self.counts = np.concatenate([self.counts, counts])

    def tag(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Tag probabilities of all words, text after text, and whether a word has features."""
        words = [w for t in texts for w in t]
        if not words:
            return np.zeros((0, len(self.chain.tags)), np.float32), np.zeros(0, bool)
        if len(self.known) > self.max_words:
            self._forget()
        self._learn([w for w in dict.fromkeys(words) if w not in self.known])
        codes = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        lengths = np.array([len(t) for t in texts], np.int64)
        return marginals(self.rows[codes], lengths, self.chain.moves), self.counts[codes]

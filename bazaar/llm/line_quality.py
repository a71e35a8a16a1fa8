"""Text quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad. What a line looks like (letters, capitals,
symbols, word lengths, repetition) and what its neighbours look like give its
evidence; transition weights make runs of equal labels likely. Forward and
backward sums give each line's probability of being good, and a document's
quality is their mean weighted by line length, calibrated on the labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from bazaar.llm.logistic import fit_logistic, logistic
from bazaar.llm.sampling import training_texts
from bazaar.llm.words import batches, char_class, code_points, scored, words

#: Bins per measure of a line; the edges are quantiles of the training sample.
BINS = 8


@dataclass
class Lines:
    """Lines of a batch: their measures, lengths, and the bounds of each text's lines."""

    measures: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def lines(texts: list) -> Lines:
    """A null or empty text is one empty line."""
    codes, begins = code_points(texts)
    ends = np.flatnonzero(codes == 10)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    length = ends - starts

    def count(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask.astype(np.int64), starts) if len(starts) else starts

    letters, spaces = char_class(codes, "isalpha"), char_class(codes, "isspace")
    capitals, digits = char_class(codes, "isupper"), char_class(codes, "isdigit")
    n_letters = count(letters)
    symbols = length + 1 - n_letters - count(spaces) - count(digits)
    w = words(texts)
    # Lower-casing can change a text's length, so a word's line is found through the line feeds before it.
    line = np.cumsum(w.codes == 10)[w.starts]
    n_words = np.bincount(line, minlength=len(ends))
    again = np.concatenate([[False], (w.hashes[1:] == w.hashes[:-1]) & (line[1:] == line[:-1])])[:len(line)]
    order = np.lexsort((w.hashes, line))
    twin = np.concatenate([[False], (w.hashes[order][1:] == w.hashes[order][:-1]) & (line[order][1:] == line[order][:-1])])[:len(line)]
    per = lambda n, of: n / np.maximum(1, of)
    repeats = np.bincount(line, again, len(ends))
    copies = np.bincount(line[order], twin, len(ends))
    measures = np.column_stack([
        np.log1p(length), per(n_letters, length), per(count(capitals), n_letters), per(symbols, n_words), per(symbols, length),
        per(count(digits), length), per(n_letters, n_words), per(repeats, n_words), per(copies, n_words),
    ])
    return Lines(measures, length, np.searchsorted(starts, begins))


def _chain(evidence: np.ndarray, bounds: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of both labels for each line, and the summed probabilities of each pair of neighbours.

    All texts advance together, one line a step; the longest come first, so that those still running are a prefix.
    """
    count = np.diff(bounds)
    order = np.argsort(-count, kind="stable")
    first, count = bounds[:-1][order], count[order]
    running = np.searchsorted(-count, -np.arange(count[0] if len(count) else 0), side="left")
    ahead, behind = evidence.copy(), np.zeros_like(evidence)
    for t in range(1, len(running)):
        at = first[:running[t]] + t
        ahead[at] += np.logaddexp(ahead[at - 1, :1] + transition[0], ahead[at - 1, 1:] + transition[1])
    for t in range(len(running) - 1, 0, -1):
        at = first[:running[t]] + t
        after = evidence[at] + behind[at]
        behind[at - 1] = np.logaddexp(after[:, :1] + transition[:, 0], after[:, 1:] + transition[:, 1])
    total = np.logaddexp(*(ahead + behind).T)
    single = np.exp(ahead + behind - total[:, None])
    inner = np.ones(len(evidence), bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    at = np.flatnonzero(inner)
    pairs = np.exp(ahead[at - 1][:, :, None] + transition + (evidence[at] + behind[at])[:, None, :] - total[at][:, None, None])
    return single, pairs.sum(axis=0)


@dataclass
class LineQualityModel:
    """``weights[place, measure, bin]`` is the evidence for good; place 0 is the line itself, 1 and 2 its neighbours."""

    edges: np.ndarray
    weights: np.ndarray
    transition: np.ndarray
    coefficients: np.ndarray

    def bins(self, found: Lines) -> np.ndarray:
        """Flat indices into ``weights`` for each line; a missing neighbour has the last bin."""
        n, m = found.measures.shape
        own = np.column_stack([np.searchsorted(self.edges[i], found.measures[:, i], side="right") for i in range(m)])
        before, after = np.full((2, n, m), BINS)
        before[1:], after[:-1] = own[:-1], own[1:]
        filled = np.diff(found.bounds) > 0
        before[found.bounds[:-1][filled]] = BINS
        after[found.bounds[1:][filled] - 1] = BINS
        return np.concatenate([own, before, after], axis=1) + np.arange(3 * m) * (BINS + 1)

    def good_lines(self, found: Lines) -> np.ndarray:
        """Each line's probability of being good."""
        good = self.weights.ravel()[self.bins(found)].sum(axis=1)
        return _chain(np.column_stack([np.zeros_like(good), good]), found.bounds, self.transition)[0][:, 1]

    def share(self, texts: list) -> np.ndarray:
        """Each text's good share, by line length."""
        found = lines(texts)
        if not len(texts):
            return np.zeros((0, 1))
        length = found.lengths + 1
        return (np.add.reduceat(self.good_lines(found) * length, found.bounds[:-1]) / np.add.reduceat(length, found.bounds[:-1]))[:, None]

    def score(self, texts: list) -> pd.DataFrame:
        return pd.DataFrame({"score": logistic(self.share(texts), self.coefficients)})


def fit_line_quality(documents: DataFrame, labels: DataFrame, rows: int = 4000, max_chars: int = 20_000, steps: int = 150) -> LineQualityModel:
    """Learn from ``documents`` (doc_id, text) marked 0 or 1 in ``labels`` (doc_id, quality); null labels are left out.

    Lines take their document's label, and the chain's likelihood is maximised by gradient steps.
    ``rows`` and ``max_chars`` bound the training sample. Without labels every text scores 0.5.
    """
    sample = training_texts(documents, labels, "quality", rows, max_chars)
    texts, good = sample["text"].tolist(), sample["label"].to_numpy(dtype=float)
    parts = [lines(texts[p]) for p in batches(texts)] or [lines([""])]
    measures = np.concatenate([p.measures for p in parts])
    shifts = np.cumsum([0, *(len(p.lengths) for p in parts)])
    bounds = np.concatenate([[0], *(p.bounds[1:] + s for p, s in zip(parts, shifts))])
    edges = np.quantile(measures, np.arange(1, BINS) / BINS, axis=0).T
    model = LineQualityModel(edges, np.zeros((3, measures.shape[1], BINS + 1)), np.zeros((2, 2)), np.zeros(2))
    if not texts or good.all() or not good.any():
        return model
    found = Lines(measures, np.concatenate([p.lengths for p in parts]), bounds)
    label = np.repeat(good, np.diff(bounds)).astype(np.int64)
    bins = model.bins(found)
    # Every document has the same say, however many lines it has.
    say = 1 / np.repeat(np.diff(bounds), np.diff(bounds))
    inner = np.flatnonzero(np.concatenate([[False], np.repeat(np.arange(len(good)), np.diff(bounds))[1:] == np.repeat(np.arange(len(good)), np.diff(bounds))[:-1]]))
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[inner - 1], label[inner]), 1)
    flat, transition = model.weights.reshape(-1), model.transition
    speed, speed2 = np.full_like(flat, 1e-8), np.full_like(transition, 1e-8)
    for _ in range(steps):
        evidence = flat[bins].sum(axis=1)
        single, pairs = _chain(np.column_stack([np.zeros_like(evidence), evidence]), bounds, transition)
        gap = np.repeat(((label - single[:, 1]) * say)[:, None], bins.shape[1], axis=1)
        slope = np.bincount(bins.ravel(), gap.ravel(), len(flat)) - 0.02 * flat
        slope2 = (seen - pairs) / max(1, len(inner)) * len(good) - 0.02 * transition
        speed += slope ** 2
        speed2 += slope2 ** 2
        flat += 0.3 * slope / np.sqrt(speed)
        transition += 0.1 * slope2 / np.sqrt(speed2)
    share = np.concatenate([model.share(texts[p]) for p in batches(texts)])
    model.coefficients = fit_logistic(share, good, np.array([-2.0, 4.0]), strength=0.05)
    return model


def line_quality(text: Column, model: LineQualityModel) -> Column:
    """Struct ``score``: from 0 to 1 for each whole text; null and empty texts are one empty line."""
    return scored(text, model.score, "score double")

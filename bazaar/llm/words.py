"""Words of a batch of texts as numpy arrays, for tasks that read every word of a corpus.

A word is a run of letters and digits, compared in lower case. Its 64-bit hash
comes from prefix sums over the batch's characters, so hashing a word, a stem
or a run of words costs a few array operations for the whole batch and no
Python loop over words.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters handled at once; a longer text is a batch of its own.
BATCH_CHARS = 1 << 20
BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


@cache
def _table(test: str) -> np.ndarray:
    """For each code point, whether ``str.<test>`` holds."""
    return np.fromiter((getattr(chr(i), test)() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def char_class(codes: np.ndarray, test: str) -> np.ndarray:
    return _table(test)[codes]


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 … base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BATCH_CHARS + 1024), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can index a table."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def code_points(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each followed by a line feed, and where each text begins (and the end)."""
    known = [t if isinstance(t, str) else "" for t in texts]
    codes = np.frombuffer("".join(f"{t}\n" for t in known).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.concatenate([[0], np.cumsum([len(t) + 1 for t in known], dtype=np.int64)])


@dataclass
class Words:
    """Words of a batch: ``bounds[i]:bounds[i + 1]`` are those of text i; starts and ends index ``codes``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    sums: np.ndarray

    def stems(self, length: int) -> np.ndarray:
        """Hashes of the words' first ``length`` characters; a shorter word gives its own hash."""
        return _span_hashes(self.sums, self.starts, np.minimum(self.starts + length, self.ends))

    def texts(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def _span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    back = _power(pow(BASE, -1, 1 << 64), len(sums))
    return mixed((sums[ends] - sums[starts]) * back[starts])


def words(texts: Sequence[str | None]) -> Words:
    codes, begins = code_points([t.lower() if isinstance(t, str) else "" for t in texts])
    inside = np.concatenate([[False], char_class(codes, "isalnum"), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _power(BASE, len(codes)))])
    return Words(_span_hashes(sums, starts, ends), np.searchsorted(starts, begins), starts, ends, codes, sums)


def word_hash(word: str) -> int:
    """The hash that ``words`` gives a single word."""
    return int(words([word]).hashes[0])


def runs(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a text, with their bounds per text.

    A text with fewer words has one run, all of its words; one without words has none.
    """
    counts = np.diff(bounds)
    total = hashes.copy()
    factor = 1
    for k in range(1, size):
        factor = factor * BASE & _MASK
        total[:-k or None] += hashes[k:] * np.uint64(factor)
    position = np.arange(len(hashes)) - np.repeat(bounds[:-1], counts)
    whole = position + size <= np.repeat(counts, counts)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        at = bounds[i]
        total[at] = np.sum(hashes[at:bounds[i + 1]] * _power(BASE, int(counts[i]))) + np.uint64(counts[i])
        whole[at] = True
    kept = np.concatenate([[0], np.cumsum(whole)])
    return mixed(total[whole]), kept[bounds]


def batches(texts: Sequence[str | None]) -> Iterator[slice]:
    """Slices of ``texts`` of about BATCH_CHARS characters."""
    start = size = 0
    for i, t in enumerate(texts):
        more = len(t) if isinstance(t, str) else 0
        if i > start and size + more > BATCH_CHARS:
            yield slice(start, i)
            start, size = i, 0
        size += more
    if start < len(texts):
        yield slice(start, len(texts))


def scored(text: Column, score: Callable[[list], pd.DataFrame], schema: str) -> Column:
    """A struct column of what ``score`` says about each whole text, computed in Arrow batches."""

    def apply(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part.tolist()
            found = [score(texts[s]) for s in batches(texts)]
            yield pd.concat(found, ignore_index=True) if found else score([])

    return F.pandas_udf(apply, schema)(text)

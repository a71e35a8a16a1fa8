"""Language identification: multinomial naive Bayes over hashed character n-grams.

Runs of one to three letters are hashed into a fixed number of buckets; a
language is a column of log-probabilities. A text's score is the sum over its
n-grams, read from that matrix in whole batches. Anything but letters counts as
a word boundary, so numbers, markup and punctuation say nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.sampling import training_texts
from bazaar.llm.words import batches, char_class, code_points, scored

#: Buckets for the n-grams of each length.
BUCKETS = 1 << 15
LENGTHS = (1, 2, 3)
UNKNOWN = "und"


def _letters(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts with one zero at each gap, and the bounds of each text."""
    codes, begins = code_points([t.lower() if isinstance(t, str) else "" for t in texts])
    letter = char_class(codes, "isalpha")
    keep = letter | np.concatenate([[True], letter[:-1]])
    keep[begins[1:] - 1] = True  # every text has one element at least
    kept = np.concatenate([[0], np.cumsum(keep)])
    return np.where(letter, codes, 0)[keep].astype(np.uint32), kept[begins]


def _grams(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each length, the bucket of the n-gram that begins at each letter."""
    total = letters.copy()
    for k, n in enumerate(LENGTHS):
        if k:
            total[:-k or None] += letters[k:] * np.uint32(0x01000193 ** k & 0xFFFFFFFF)
        yield ((total * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64) + k * BUCKETS


@dataclass
class LanguageModel:
    """``weights[language, bucket]`` are log-probabilities, ``priors`` the languages' log-shares."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list) -> pd.DataFrame:
        letters, bounds = _letters(texts)
        known = np.zeros(len(texts), bool)
        sums = np.tile(self.priors, (len(texts), 1))
        if len(texts) and self.languages:
            known = np.add.reduceat((letters > 0).astype(np.int64), bounds[:-1]) > 0
            for buckets in _grams(letters):
                for i, row in enumerate(self.weights):
                    sums[:, i] += np.add.reduceat(row[buckets], bounds[:-1], dtype=np.float64)
        if not self.languages:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))})
        best = sums.argmax(axis=1)
        share = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        return pd.DataFrame({"lang_pred": np.where(known, np.array(self.languages, object)[best], UNKNOWN),
                             "score": np.where(known, share, 0.0)})


def fit_languages(labelled: DataFrame, rows: int = 6000, max_chars: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from documents with ``doc_id``, ``text`` and a non-null ``lang``.

    ``rows`` and ``max_chars`` bound the training sample. With nothing to learn from,
    the model calls every text ``und``.
    """
    sample = training_texts(labelled, labelled, "lang", rows, max_chars)
    languages = sorted(sample["label"].unique())
    counts = np.zeros((len(languages), BUCKETS * len(LENGTHS)))
    for i, language in enumerate(languages):
        texts = sample.loc[sample["label"] == language, "text"].tolist()
        for part in batches(texts):
            for buckets in _grams(_letters(texts[part])[0]):
                counts[i] += np.bincount(buckets, minlength=counts.shape[1])
    weights = []
    for k in range(len(LENGTHS)):
        part = counts[:, k * BUCKETS:(k + 1) * BUCKETS] + smoothing
        part[:, 0] = 1  # gaps between words say nothing about the language
        weights.append(np.log(part / part.sum(axis=1, keepdims=True)))
    priors = np.log(sample["label"].value_counts().reindex(languages).to_numpy(dtype=float) / max(1, len(sample)))
    flat = np.concatenate(weights, axis=1).astype(np.float32)
    flat[:, ::BUCKETS] = 0
    return LanguageModel(languages, priors, flat)


def language(text: Column, model: LanguageModel) -> Column:
    """Struct ``lang_pred`` (a learned language, ``und`` for null texts and texts without letters) and ``score``."""
    return scored(text, model.predict, "lang_pred string, score double")


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1) for each whole text; columns of these names are replaced."""
    found = documents.withColumn("_language", language(F.col("text"), model))
    return (found.withColumn("lang_pred", F.col("_language.lang_pred"))
            .withColumn("score", F.col("_language.score")).drop("_language"))

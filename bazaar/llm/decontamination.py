"""Find benchmark passages in training documents with spaced seeds.

A seed hashes some words of a short window and ignores the others, at positions
that a fixed mask names, so a changed word only breaks the seeds that look at
it. Seeds that documents and benchmark items share are joined, and the words
around each shared seed are compared position by position: a passage counts if
most of a longer stretch agrees, whichever words were replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.sampling import free_name, stored
from bazaar.llm.words import BASE, batches, mixed, words

#: Word positions that a seed looks at.
MASKS = ("1101100101", "1011010011", "1110010110")
SPAN = len(MASKS[0])
#: Items of fewer words than this are found as they stand. They also occur in ordinary text, so they drop no document.
LEAST_WORDS = 5
#: Words compared on either side of a seed, and how many of a stretch must agree.
STRETCH = 13
AGREE = 0.8
#: Bits of the filter that documents' seeds pass first; its size is fixed, however large the benchmark.
FILTER_BITS = 22


def _short_masks(n: int) -> list[str]:
    """Masks for an item of n words, SPAN at most: all of them, or all but one where one may have changed.

    In an item of SPAN words, MASKS miss only a changed first word."""
    if n == SPAN:
        return ["0" + "1" * (n - 1)]
    return ["1" * n] if n < LEAST_WORDS else ["1" * i + "0" + "1" * (n - 1 - i) for i in range(n)]


def _seeds(hashes: np.ndarray, bounds: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of every window inside a text, and the word at which each begins."""
    n = len(hashes) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(n, int(mask + "1", 2) * len(mask), np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            total += hashes[k:k + n] * np.uint64(pow(BASE, k + 1, 1 << 64))
    text_end = np.repeat(bounds[1:], np.diff(bounds))[:n]
    at = np.flatnonzero(np.arange(n) + len(mask) <= text_end)
    return mixed(total[at]), at


def _around(hashes: np.ndarray, bounds: np.ndarray, at: np.ndarray, outside: int) -> np.ndarray:
    """Short hashes of the words from STRETCH before each position to STRETCH after a seed there; ``outside`` beyond the text."""
    short = (hashes & np.uint64(0x7FFFFFFF)).astype(np.int32) | 2
    place = at[:, None] + np.arange(-STRETCH, SPAN + STRETCH)
    text = np.searchsorted(bounds, at, side="right") - 1
    inside = (place >= bounds[text][:, None]) & (place < bounds[text + 1][:, None])
    return np.where(inside, short[np.clip(place, 0, len(short) - 1)], np.int32(outside))


_FOUND = "seed long, around binary"


def _found(name: str, ids: np.ndarray, text: np.ndarray, seeds: np.ndarray, around: np.ndarray, **more: np.ndarray) -> pd.DataFrame:
    """Seeds with the words around them. Those that a text repeats count once, or a table full of zeros would have them by the thousands."""
    rows = pd.DataFrame({"text": text, "seed": seeds.view(np.int64), "around": [row.tobytes() for row in around], **more}).drop_duplicates(["text", "seed", "around"])
    rows.insert(0, name, ids[rows.pop("text").to_numpy()])
    return rows


def _item_seeds(benchmark: DataFrame, least_words: int) -> DataFrame:
    """Seeds of all items of ``least_words`` or more; items shorter than a mask have masks of their own length."""

    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            w = words(frame["text"].tolist())
            counts = np.diff(w.bounds)
            for mask in (*MASKS, *(m for n in range(least_words, SPAN + 1) for m in _short_masks(n))):
                seeds, at = _seeds(w.hashes, w.bounds, mask)
                item = np.searchsorted(w.bounds, at, side="right") - 1
                if mask not in MASKS:
                    whole = counts[item] == len(mask)
                    seeds, at, item = seeds[whole], at[whole], item[whole]
                yield _found("item_id", frame["item_id"].to_numpy(), item, seeds, _around(w.hashes, w.bounds, at, 1), item_words=counts[item])

    return benchmark.select("item_id", "text").mapInPandas(apply, f"item_id {dict(benchmark.dtypes)['item_id']}, {_FOUND}, item_words int")


def contaminated(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", least_words: int = 1) -> DataFrame:
    """Pairs of a document and a benchmark item (item_id, text) whose passage it holds.

    Columns: ``id_column``, item_id, and agreeing_words, the most that agree in one stretch. A
    stretch is STRETCH words long, or the whole item if it is shorter. Items of fewer than
    ``least_words`` are left out. Null and empty texts hold
    nothing. Rows that repeat an id count as one document.
    """
    items = stored(_item_seeds(benchmark, least_words), "seeds")
    places = items.select(F.col("seed").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).cast("int").alias("place")).distinct()
    possible = np.zeros(1 << FILTER_BITS, bool)
    possible[places.toPandas()["place"].to_numpy(dtype=np.int64)] = True
    packed = np.packbits(possible)
    short = [r[0] for r in items.where(F.col("item_words") <= SPAN).select("item_words").distinct().collect()]
    masks = (*MASKS, *(m for n in sorted(short) for m in _short_masks(n)))

    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = np.unpackbits(packed).view(bool)
        for frame in frames:
            texts, ids = frame["text"].tolist(), frame[id_column].to_numpy()
            for part in batches(texts):
                w = words(texts[part])
                for mask in masks:
                    seeds, at = _seeds(w.hashes, w.bounds, mask)
                    hit = np.flatnonzero(known[(seeds & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)])
                    if len(hit):
                        text = np.searchsorted(w.bounds, at[hit], side="right") - 1
                        if len(mask) < LEAST_WORDS:  # one place in a text tells as much as all
                            first = np.sort(np.unique(np.stack([text, seeds[hit].view(np.int64)]), axis=1, return_index=True)[1])
                            hit, text = hit[first], text[first]
                        yield _found(id_column, ids[part], text, seeds[hit], _around(w.hashes, w.bounds, at[hit], 0))

    id_type = dict(documents.dtypes)[id_column]
    hits = documents.select(id_column, "text").mapInPandas(apply, f"`{id_column}` {id_type}, {_FOUND}")
    pairs = hits.join(items.withColumnRenamed("around", "item_around"), "seed")

    def agree(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            grid = lambda c: np.frombuffer(b"".join(frame[c]), np.int32).reshape(len(frame), -1)
            equal = np.cumsum(np.pad(grid("around") == grid("item_around"), ((0, 0), (1, 0))), axis=1)
            size = np.minimum(frame["item_words"].to_numpy(), STRETCH)
            best = np.zeros(len(frame), np.int64)
            for n in np.unique(size):
                rows = size == n
                best[rows] = (equal[rows, n:] - equal[rows, :-n]).max(axis=1)
            kept = frame[best >= np.ceil(AGREE * size)]
            yield kept[[id_column, "item_id"]].assign(agreeing_words=best[best >= np.ceil(AGREE * size)])

    found = pairs.select(id_column, "item_id", "item_words", "around", "item_around").mapInPandas(
        agree, f"`{id_column}` {id_type}, item_id {dict(benchmark.dtypes)['item_id']}, agreeing_words int")
    return found.groupBy(id_column, "item_id").agg(F.max("agreeing_words").alias("agreeing_words"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` that hold no passage of ``benchmark`` of LEAST_WORDS or more; null texts stay."""
    key = free_name(documents, "_text_key")
    keyed = documents.withColumn(key, F.md5("text"))
    leaks = stored(contaminated(keyed, benchmark, key, LEAST_WORDS).select(key).distinct(), "leaks")
    return keyed.join(leaks, key, "left_anti").select(*documents.columns)

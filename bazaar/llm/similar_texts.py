"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Equal texts are one text from the start. MinHash signatures, cut into bands, put
texts that may be similar into common buckets. Inside a bucket, pairs compare
their signatures a few values at a time, and a pair is dropped as soon as the
posterior probability that it reaches the threshold falls below a tolerance;
the pairs that remain are verified on the n-grams themselves.

Every pair is compared in one bucket only, the least of those that both texts
are in, and buckets with equal members are searched once. A large bucket is
split into blocks, of which every pair is searched. A task counts each text's
links and returns only as many of them as connect what they connect, so all
links are counted and a group of n similar texts still gives about n rows.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.sampling import free_name, stored
from bazaar.llm.words import batches, mixed, runs, words
from bazaar.operators.graph import connected_components

#: With 20 bands of 5 values, a pair of similarity 0.8 shares a bucket with a probability of 0.9996.
BANDS, BAND_SIZE = 20, 5
VALUES = BANDS * BAND_SIZE
#: Signature values compared before each decision to drop a pair.
STEP = 20
#: A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-4
#: Characters and texts in a block of a bucket.
BLOCK_CHARS, BLOCK_TEXTS = 16_000_000, 5_000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, VALUES, np.uint64)


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values of each text's n-grams; texts without any have all ones."""
    out = np.full((len(bounds) - 1, VALUES), 0xFFFFFFFF, np.uint32)
    filled = np.flatnonzero(np.diff(bounds) > 0)
    if len(filled):
        for i in range(VALUES):
            out[filled, i] = np.minimum.reduceat(((hashes * _FACTORS[i] + _SHIFTS[i]) >> np.uint64(32)).astype(np.uint32), bounds[:-1][filled])
    return out


def _bands(values: np.ndarray) -> np.ndarray:
    """Each text's bucket of every band."""
    bands = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(values), 1), np.uint64)
    for k in range(BAND_SIZE):
        bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + values[:, k::BAND_SIZE])
    return bands.view(np.int64)


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared values, the fewest matches with which a pair may still reach ``threshold``.

    With a uniform prior, m matches among n leave a Beta(m + 1, n - m + 1) posterior, whose mass
    above the threshold equals the chance of at most m successes in n + 1 draws at the threshold.
    """
    out = {}
    for n in range(STEP, VALUES + 1, STEP):
        mass, m = 0.0, -1
        while mass < tolerance:
            m += 1
            mass += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out[n] = m
    return out


def _sketched(texts: DataFrame, size: int) -> DataFrame:
    """text_key, chars, bands and signature of every text with words."""

    def apply(frames):
        for frame in frames:
            found = frame["text"].tolist()
            for part in batches(found):
                w = words(found[part])
                values = signatures(*runs(w.hashes, w.bounds, size))
                some = np.flatnonzero(np.diff(w.bounds) > 0)
                rows = frame.iloc[part].iloc[some]
                yield pd.DataFrame({"text_key": rows["text_key"], "row_key": rows["row_key"], "chars": rows["text"].str.len(),
                                    "bands": list(_bands(values[some])), "signature": [v.tobytes() for v in values[some]]})

    return texts.mapInPandas(apply, "text_key string, row_key long, chars long, bands array<long>, signature binary")


class Overlaps:
    """How many n-grams the texts of a block share.

    An n-gram that many texts hold is a bit, and bits are compared 64 at a time; for a rare one, its texts are listed.
    """

    def __init__(self, grams: list[np.ndarray]):
        self.counts = np.array([len(g) for g in grams])
        text = np.repeat(np.arange(len(grams)), self.counts)
        _, gram, held = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
        often = held > max(1, len(grams) // 256)
        common = often[gram]
        bit = (np.cumsum(often) - 1)[gram[common]]
        self.bits = np.zeros((len(grams), often.sum() // 64 + 1), np.uint64)
        place = text[common] * self.bits.shape[1] + bit // 64
        first = np.flatnonzero(np.diff(place, prepend=-1))
        if len(first):
            self.bits.reshape(-1)[place[first]] = np.bitwise_or.reduceat(np.uint64(1) << (bit % 64).astype(np.uint64), first)
        rare = (held[gram] > 1) & ~common
        self.rare, text = gram[rare], text[rare]
        self.own = np.searchsorted(text, np.arange(len(grams) + 1))
        self.holders = text[np.argsort(self.rare, kind="stable")]
        self.ends = np.cumsum(np.bincount(self.rare, minlength=len(held)))

    def similarity(self, x: int, others: np.ndarray) -> np.ndarray:
        """Jaccard similarity of text ``x`` to each of ``others``."""
        shared = np.bitwise_count(self.bits[others] & self.bits[x]).sum(axis=1, dtype=np.int64)
        rare = self.rare[self.own[x]:self.own[x + 1]]
        if len(rare):
            lists = [self.holders[self.ends[g - 1] if g else 0:self.ends[g]] for g in rare]
            shared += np.bincount(np.concatenate(lists), minlength=len(self.counts))[others]
        return shared / (self.counts[others] + self.counts[x] - shared)


def _search(size: int, threshold: float):
    """Number of links per text of one block, and the texts it is ``joined`` to: enough of them to connect all linked texts."""
    least = least_matches(threshold)

    def apply(rows: pd.DataFrame) -> pd.DataFrame:
        bucket, i, j = rows[["band", "i", "j"]].iloc[0]
        rows = rows.drop_duplicates("text_key").sort_values(["own", "text_key"], ignore_index=True)
        keys, texts = rows["text_key"].to_numpy(), rows["text"].tolist()
        values = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(len(rows), VALUES)
        steps = [np.ascontiguousarray(values[:, n - STEP:n]) for n in least]
        bands = np.ascontiguousarray(_bands(values).T)
        grams = []
        for part in batches(texts):
            w = words(texts[part])
            hashes, bounds = runs(w.hashes, w.bounds, size)
            grams += [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        overlaps = Overlaps(grams)
        # Two parts of a bucket are compared with each other, a single one with itself.
        ours = int((rows["own"] == i).sum())
        other = ours if i != j else 0
        links, group = np.zeros(len(rows), np.int64), np.arange(len(rows))
        joined = [[] for _ in keys]
        for x in range(ours):
            near = np.arange(max(other, x + 1), len(rows))
            for k in np.flatnonzero(bands[:, x] < bucket):
                near = near[bands[k, near] != bands[k, x]]
            matches = np.zeros(len(near), np.int64)
            for step, fewest in zip(steps, least.values()):
                matches += np.count_nonzero(step[near] == step[x], axis=1)
                near, matches = near[matches >= fewest], matches[matches >= fewest]
            if not len(near):
                continue
            near = near[overlaps.similarity(x, near) >= threshold]
            links[x] += len(near)
            links[near] += 1
            groups, first = np.unique(group[near], return_index=True)
            new = groups != group[x]
            if new.any():
                joined[x] = keys[near[first[new]]].tolist()
                group[np.isin(group, groups[new])] = group[x]
        return pd.DataFrame({"text_key": keys, "links": links, "joined": joined})[links > 0]

    return apply


def linked_texts(documents: DataFrame, size: int = 5, threshold: float = 0.8, block_chars: int = BLOCK_CHARS,
                 block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Different texts, named by their MD5, that are linked by a similarity of at least ``threshold``.

    A text may have several rows, whose ``links`` add up to the number of other texts it is similar to.
    ``joined`` names some of these; together they connect all texts that links connect.
    """
    texts = documents.where(F.col("text").isNotNull()).select(
        F.md5("text").alias("text_key"), F.xxhash64("doc_id").alias("row_key"), "text")
    sketches = stored(_sketched(texts, size).groupBy("text_key").agg(
        F.min("row_key").alias("row_key"), *(F.first(c).alias(c) for c in ("chars", "bands", "signature"))), "sketches")
    placed = sketches.select(F.explode("bands").alias("band"), "text_key", "chars")
    buckets = placed.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.sum("chars").alias("chars"), F.min("text_key").alias("first"),
        F.bit_xor(F.xxhash64("text_key")).alias("members")).where("n > 1")
    parts = F.greatest(F.ceil(F.col("chars") / block_chars), F.ceil(F.col("n") / block_texts)).cast("int")
    once = buckets.groupBy("n", "chars", "first", "members").agg(F.min("band").alias("band")).select("band", parts.alias("parts"))
    own = F.pmod(F.xxhash64("text_key"), F.col("parts")).cast("int")
    members = stored(placed.join(once, "band")
                     .select("band", "text_key", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
                     .select("band", "text_key", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")), "buckets")
    needed = sketches.select("text_key", "row_key", "signature").join(members.select("text_key").distinct(), "text_key")
    contents = texts.join(needed, ["text_key", "row_key"]).dropDuplicates(["text_key", "row_key"]).drop("row_key")
    found = members.join(contents, "text_key").groupBy("band", "i", "j").applyInPandas(
        _search(size, threshold), "text_key string, links long, joined array<string>")
    return stored(found, "links")


def similar_groups(documents: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per document (doc_id, text): doc_id, text_key, group_key, group_id and links.

    ``group_id`` is the smallest doc_id among all documents that equal texts and pairs at or above
    ``threshold`` connect; ``links`` counts the other texts to which the document's text is similar.
    Texts with fewer than ``size`` words have one n-gram, all their words. Texts without words are
    similar only to equal ones, null texts to none.
    """
    linked = linked_texts(documents, size, threshold)
    degrees = linked.groupBy("text_key").agg(F.sum("links").alias("links"))
    connected = connected_components(linked.select(F.col("text_key").alias("a"), F.explode("joined").alias("b"))).select(F.col("node").alias("text_key"), "component")
    rows = documents.select("doc_id", F.md5("text").alias("text_key"))
    placed = (rows.join(connected.join(degrees, "text_key"), "text_key", "left")
              .withColumn("component", F.coalesce("component", "text_key")))
    least = placed.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("group_id"))
    return (placed.join(least, "component", "left")
            .select("doc_id", "text_key", F.col("component").alias("group_key"), F.coalesce("group_id", "doc_id").alias("group_id"), F.coalesce("links", F.lit(0)).alias("links")))


def first_of_groups(documents: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``documents`` with one row left of each group: that with the smallest doc_id. Null texts all stay."""
    known = similar_groups(documents, size, threshold).where(F.col("group_key").isNotNull())
    first = known.groupBy("group_key").agg(F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")).alias("first"))
    row_key, text_key = free_name(documents, "_row_key"), free_name(documents, "_text_key")
    kept = first.select(F.xxhash64("first.doc_id").alias(row_key), F.col("first.text_key").alias(text_key))
    rows = documents.withColumn(row_key, F.xxhash64("doc_id")).withColumn(text_key, F.md5("text"))
    one = rows.join(kept, [row_key, text_key]).dropDuplicates([row_key, text_key])
    return one.select(*documents.columns).unionByName(documents.where(F.col("text").isNull()))

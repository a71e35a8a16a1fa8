"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents longer than a sequence are cut into full pieces; everything else stays
whole. Each partition packs its pieces best-fit decreasing, and lower bounds
from dual feasible functions certify how few sequences it could have used.
Partitions that reach their bound without gaps are done. The others keep their
full sequences, exchange the documents of all sequences with gaps and pack
again, in as few partitions as those documents fill, until one partition holds
them all or a round no longer helps.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.sampling import stored

#: Token ids remembered per worker, so that common words are tokenized once.
REMEMBERED = 1_000_000
_MARKS = ".,;:!?|%&$*#"
#: White space to Python, but not to every tokenizer.
_DOUBTFUL = ("\x1c", "\x1d", "\x1e", "\x1f", "\x85")


class TokenIds(dict):
    """Little-endian 32-bit token ids of text chunks between white space, which tokenizers of words never join.

    If the tokenizer ignores case and parts words from the marks after them, as most do, a chunk
    that is new only by its capitals or marks is put together from what is known.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.parts = self._ids("Word,") == self._ids("word") + self._ids(",") and self._ids("ÄB") == self._ids("äb")

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if self.parts and max(chunk) < "\u0180" and (core := chunk.rstrip(_MARKS).lower()) and core != chunk and core[-1].isalpha():
            marks = chunk[len(chunk.rstrip(_MARKS)):]
            ids = self[core] + (self[marks] if marks else b"")
        else:
            ids = self._ids(chunk)
        if len(self) < REMEMBERED and len(chunk) < 64:
            self[chunk] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        if not isinstance(text, str):
            return b""
        if any(c in text for c in _DOUBTFUL):
            return self._ids(text)
        return b"".join(map(self.__getitem__, text.split()))


_loaded: dict[str, TokenIds] = {}


def token_ids(path: str) -> TokenIds:
    """The tokenizer in ``path``, loaded once per worker. It must drop white space and split at it."""
    if path not in _loaded:
        _loaded[path] = TokenIds(path)
    return _loaded[path]


def pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Pieces of each document: its ids and then ``end_id``, cut every ``capacity`` tokens.

    Columns doc_id, piece, start, length, ids_crc32 (of little-endian unsigned 32-bit ids) and,
    if asked for, ids (those bytes). A null text is an empty one: it has ``end_id`` alone.
    """
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = token_ids(tokenizer)
        for frame in frames:
            rows = []
            for doc, text in zip(frame["doc_id"], frame["text"]):
                ids = known.of(text) + end
                for k, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part), part if keep_ids else None))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out if keep_ids else out.drop(columns="ids")

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, packed best-fit decreasing.

    Bins are kept by free room; a bit mask of the rooms that occur finds the tightest fit in one step.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << room - size
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that any packing needs: the best of a family of dual feasible functions.

    For a threshold t, pieces over capacity - t count as full, pieces under t as nothing, the
    others as they are. Pieces over half the capacity can't share a bin, whatever else is there.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    mass = np.cumsum(counts * np.arange(capacity + 1))
    number = np.cumsum(counts)
    t = np.arange(capacity // 2 + 1)
    full = number[-1] - number[capacity - t]
    middle = mass[capacity - t] - np.where(t > 0, mass[np.maximum(t - 1, 0)], 0)
    return int((full + -(-middle // capacity)).max(initial=0))


def packed(pieces: DataFrame, capacity: int, group_rows: int = 250_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: every piece in one sequence, offsets from 0 without gaps.

    ``pieces`` needs ``length`` from 1 to ``capacity``; other columns are kept. ``group_rows`` is the
    size of the partitions, each packed in one task.
    """
    names = [n for n in pieces.columns if n not in ("sequence_id", "offset")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*names).schema)
    schema += ", sequence_id long, offset long, done boolean"
    order = [n for n in ("doc_id", "piece") if n in names]

    def pack(round_number: int, last: bool):
        def apply(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.drop(columns="_group").sort_values(order, kind="stable") if order else rows.drop(columns="_group")
            lengths = rows["length"].to_numpy()
            bins, offsets = best_fit(lengths, capacity)
            used = bins.max(initial=-1) + 1
            full = np.bincount(bins, lengths, used) >= capacity
            certified = last or used == fewest_bins(lengths, capacity) == -(-int(lengths.sum()) // capacity)
            sequence = (round_number << 56 | int(key[0]) << 32) + bins
            return rows.assign(sequence_id=sequence, offset=offsets, done=full[bins] | certified)

        return apply

    open_rows, finished, round_number = stored(pieces.select(*names), "pieces"), [], 0
    before = float("inf")
    while True:
        left = open_rows.count()
        groups = max(1, -(-left // group_rows))
        last = groups == 1 or left > 0.9 * before
        before = left
        # Sorted by length and dealt in turn, every partition gets the same mix of lengths. All columns
        # take part in the order, so a task that runs again deals the same way.
        mixed = open_rows.orderBy("length", *(n for n in names if n != "length")) if groups > 1 else open_rows
        group = (F.monotonically_increasing_id() % groups).cast("int")
        result = stored(mixed.withColumn("_group", group).groupBy("_group").applyInPandas(
            pack(round_number, last), schema), "packing")
        finished.append(result.where("done").drop("done"))
        open_rows = result.where("not done").drop("done", "sequence_id", "offset")
        if last or open_rows.isEmpty():
            break
        round_number += 1
    out = finished[0]
    for more in finished[1:]:
        out = out.unionByName(more)
    return out


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Tokenize and pack all ``documents`` (doc_id, text): a row per piece with its sequence and offset."""
    return packed(pieces(documents, tokenizer, capacity, end_id, keep_ids), capacity)

"""Pack tokenised documents into fixed windows with sum-of-squares placement.

A document that is longer than a window first fills whole windows. What remains
goes where it keeps the fill levels of the partly filled windows most even: of
all levels that have room, it takes the one that leaves the smallest sum of
squared window counts per level. An array with the number of open windows at
each level is all that the choice needs, so a document is placed as it arrives.

Each task packs the documents of its own partition. At its end the windows that
are still open are joined and cut anew, the last of them at powers of two, so
that no window needs padding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.shared import slices
from skyfold.session import ship_package

#: How byte-level BPE splits a text before it merges bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WINDOW = 1024

#: Id that ends every document.
END_ID = 0

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> tiktoken.Encoding:
    """Byte-level BPE from a rank file. Names of special tokens in a text are ordinary text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def rank_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """Ids of each whole text; a null text has none."""
    bpe = byte_bpe(path)
    for text in texts:
        yield np.asarray(bpe.encode_to_numpy(text.as_py() or "", disallowed_special=()), dtype="<u4")


class Levels:
    """Open windows by fill level, and the choice of the level for the next piece."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(window + 1)]

    def place(self, piece: tuple, length: int) -> list | None:
        """Put a piece into an open or a new window; return the window once it is full."""
        counts = self.counts
        # A window that moves from level h to h + length changes the sum of squares by this.
        cost = 2 * (counts[length:] - counts[: self.window - length + 1]) + 2
        cost[-1] = 1 - 2 * counts[self.window - length]
        cost[counts[: len(cost)] == 0] = np.iinfo(np.int64).max
        cost[0] = 2 * counts[length] + 1
        level = int(cost.argmin())
        target = self.open[level].pop() if level else []
        counts[level] -= level > 0
        target.append(piece)
        if level + length == self.window:
            return target
        self.open[level + length].append(target)
        counts[level + length] += 1
        return None

    def rest(self) -> Iterator[list]:
        """Cut what the open windows hold anew, into whole windows and then powers of two."""
        left = [piece for level in self.open for target in level for piece in target]
        total = sum(len(ids) for _, _, ids, _ in left)
        sizes = [self.window] * (total // self.window) + [1 << k for k in reversed(range(self.window.bit_length())) if (total % self.window) >> k & 1]
        for size in sizes:
            target: list = []
            while size:
                doc, start, ids, n = left.pop()
                target.append((doc, start, ids[:size], n))
                if len(ids) > size:
                    left.append((doc, start + size, ids[size:], n))
                size -= len(target[-1][2])
            yield target


def _rows(windows: list[list], first: int) -> pa.RecordBatch:
    columns: dict[str, list] = {k: [] for k in ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")}
    for number, target in enumerate(windows, first):
        offset = 0
        for doc, start, ids, n in target:
            for name, value in zip(columns, (doc, start, len(ids), ids.tobytes(), n, number, offset), strict=True):
                columns[name].append(value)
            offset += len(ids)
    return pa.record_batch({k: pa.array(v, pa.binary() if k == "ids" else pa.int64()) for k, v in columns.items()})


def _pack(batches: Iterator[pa.RecordBatch], ranks: str | None, window: int) -> Iterator[pa.RecordBatch]:
    levels, number = Levels(window), TaskContext.get().partitionId() << 40
    path = ranks or rank_file()
    for part in slices(batches):
        full = []
        for doc, ids in zip(part["doc_id"].to_pylist(), encode(part["text"], path), strict=True):
            ids = np.append(ids, np.array([END_ID], "<u4"))
            cut = len(ids) // window * window
            full += [[(doc, start, ids[start : start + window], len(ids))] for start in range(0, cut, window)]
            if cut < len(ids) and (done := levels.place((doc, cut, ids[cut:].copy(), len(ids)), len(ids) - cut)):
                full.append(done)
        yield _rows(full, number)
        number += len(full)
    yield _rows(list(levels.rest()), number)


def packed(docs: DataFrame, ranks: str | None = None, window: int = WINDOW) -> DataFrame:
    """Token sequences of ``docs`` (columns doc_id and text), one row for each piece of a document.

    ``ids`` holds the piece's ids as little-endian unsigned 32-bit numbers,
    ``start`` the ids of its document before it and ``doc_tokens`` all of them,
    with the closing END_ID. Pieces of one ``sequence_id`` follow each other by
    ``offset`` without gaps. A null or empty text is its END_ID alone. A document
    that comes twice is packed twice. ``ranks`` is a rank file on every executor;
    by default it is found through TOKENIZER_DIR. ``window`` is a power of two.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(partial(_pack, ranks=ranks, window=window), PIECE_SCHEMA)

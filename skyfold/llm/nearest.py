"""Approximate nearest neighbours by cross-polytope hashing.

A vector is rotated at random and assigned to the nearest signed axis. Rotations
are three rounds of random signs and a Hadamard transform. A cell of a table
combines as many such hashes as the number of vectors asks for, so cells keep
their size while tables grow. A query looks into its nearest cells in every
table, and what it finds is ranked by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.llm.shared import stored
from skyfold.session import ship_package

#: Tables of the index, and the vectors that a cell holds on average, at least half of them.
TABLES, CELL = 6, 32

#: A query looks into this power of the number of cells. On vectors without clusters the recall stayed at 0.94 from 2,000 to 50,000 vectors.
REACH = 0.6

#: Vectors that a task holds in memory at a time, on average; a cell with more of them is split.
BLOCK = 10_000

#: Queries that are hashed together.
STEP = 500


def usable(vector: str) -> Column:
    """Whether a vector has numbers only, all finite, and not all zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return v.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(v, lambda x: x != 0)


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the width is a power of two."""
    out, step = vectors, 1
    while step < vectors.shape[1]:
        pairs = out.reshape(len(out), -1, 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), -1)
        step *= 2
    return out / np.sqrt(vectors.shape[1])


def cells(vectors: np.ndarray, table: int, bits: int, count: int) -> np.ndarray:
    """The ``count`` nearest of the 2**bits cells of ``table`` for each vector, nearest first.

    Each hash gives the bits that tell its signed axes apart; the last one uses only
    as many axes as there are bits left. A cell is the farther, the more its axes fall
    short of the nearest ones, in squares.
    """
    width = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    padded = np.pad(vectors / np.abs(vectors).max(axis=1, keepdims=True), ((0, 0), (0, width - vectors.shape[1])))
    code, gap = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
    draw = np.random.default_rng(table)
    while bits > 0:
        own = min(bits, width.bit_length())
        turned = padded
        for signs in draw.choice([-1.0, 1.0], (3, width)):
            turned = hadamard(turned * signs)
        along = np.concatenate([turned[:, : 1 << (own - 1)], -turned[:, : 1 << (own - 1)]], axis=1)
        axes = np.argsort(-along, axis=1, kind="stable")[:, :count]
        along = np.take_along_axis(along, axes, axis=1)
        # Among the best ``count`` sums of two sorted lists, places i and j satisfy (i + 1) * (j + 1) <= count.
        i, j = np.array([(i, j) for i in range(code.shape[1]) for j in range(min(axes.shape[1], count // (i + 1)))]).T
        gap = gap[:, i] + (along[:, :1] - along[:, j]) ** 2
        code = code[:, i] << own | axes[:, j]
        best = np.argsort(gap, axis=1, kind="stable")[:, :count]
        gap, code = np.take_along_axis(gap, best, axis=1), np.take_along_axis(code, best, axis=1)
        bits -= own
    return code


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _by_length(batches: Iterator[pa.RecordBatch], step: int) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Pieces of at most ``step`` vectors of one length, with that length."""
    for batch in batches:
        lengths = np.asarray(batch["vector"].value_lengths())
        for length in np.unique(lengths):
            own = batch.take(pa.array(np.flatnonzero(lengths == length)))
            for start in range(0, len(own), step):
                piece = own.slice(start, step)
                yield int(length), piece, _matrix(piece["vector"]).astype(np.float64)


def _cell_sizes(batches: Iterator[pa.RecordBatch], tables: int, bits: int) -> Iterator[pa.RecordBatch]:
    for _, _, vectors in _by_length(batches, BLOCK):
        for table in range(tables):
            found, sizes = np.unique(cells(vectors, table, bits, 1), return_counts=True)
            yield pa.record_batch({"cell": pa.array(table << 48 | found), "n": pa.array(sizes, pa.int64())})


def _placed(batches: Iterator[pa.RecordBatch], tables: int, bits: int, probes: int, blocks: int, large: dict[int, int], asked: bool) -> Iterator[pa.RecordBatch]:
    """Each vector once for every block that holds some of its cells, with the list of these cells.

    A large cell has blocks of its own. Vectors are dealt out over them in turn, queries go to all.
    """
    names, parts = np.array(sorted(large), np.int64), np.array([large[c] for c in sorted(large)], np.int64)
    for length, piece, vectors in _by_length(batches, STEP if asked else BLOCK):
        for table in range(tables):
            near = cells(vectors, table, bits, probes)
            row, cell = np.repeat(np.arange(len(near)), near.shape[1]), table << 48 | near.ravel()
            place, part = table << 48 | cell % blocks, np.full(len(cell), -1)
            if len(names):
                at = np.minimum(np.searchsorted(names, cell), len(names) - 1)
                split = np.where(names[at] == cell, parts[at], 0)
                place = np.where(split > 0, cell, place)
                if asked:
                    copies = np.maximum(split, 1)
                    turn = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                    row, cell, place, split = (np.repeat(x, copies) for x in (row, cell, place, split))
                else:
                    turn = row
                part = np.where(split > 0, turn % np.maximum(split, 1), -1)
            order = np.lexsort((cell, part, place, row))
            row, cell, place, part = (x[order] for x in (row, cell, place, part))
            first = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(place) != 0) | (np.diff(part) != 0)]))
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(cell)), pa.int32()), pa.array(cell))
            taken = pa.array(row[first])
            yield pa.record_batch({
                "length": pa.array(np.full(len(first), length), pa.int32()), "place": pa.array(place[first]), "part": pa.array(part[first], pa.int32()),
                "asked": pa.array(np.full(len(first), asked)), "id": piece["id"].take(taken), "vector": piece["vector"].take(taken), "cells": lists,
            })


class _Block:
    """Vectors that lie in memory together, ordered by cell."""

    def __init__(self, pieces: list[pa.RecordBatch]) -> None:
        rows = pa.Table.from_batches(pieces)
        own = _matrix(rows["cells"])[:, 0]
        order = np.argsort(own, kind="stable")
        self.cells, self.ids = own[order], np.asarray(rows["id"])[order]
        self.vectors = _matrix(rows["vector"])[order].astype(np.float64)
        self.norms = (self.vectors**2).sum(axis=1)
        self.repeats = int(np.unique(self.ids, return_counts=True)[1].max())

    def nearest(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """The k nearest ids in the cells of each query; an id with several rows counts with its nearest."""
        query_ids, found, scores = [], [np.zeros(0, np.int64)], [np.zeros(0)]
        for query, vector, looks in zip(queries["id"].to_pylist(), _matrix(queries["vector"]).astype(np.float64), queries["cells"], strict=True):
            wanted = np.asarray(looks.values)
            start = np.searchsorted(self.cells, wanted, "left")
            sizes = np.searchsorted(self.cells, wanted, "right") - start
            rows = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            if not len(rows):
                continue
            rough = self.norms[rows] - 2 * self.vectors[rows] @ vector
            last = min(k * self.repeats, len(rows)) - 1
            # Rounding may swap near ties: all within its reach are measured exactly.
            near = rows[rough <= np.partition(rough, last)[last] + 1e-9 * (self.norms.max() + vector @ vector)]
            exact = np.sqrt(((self.vectors[near] - vector) ** 2).sum(axis=1))
            order = np.lexsort((self.ids[near], exact))
            order = order[np.sort(np.unique(self.ids[near][order], return_index=True)[1])[:k]]
            query_ids += [query] * len(order)
            found.append(self.ids[near][order])
            scores.append(exact[order])
        return pa.record_batch({"asked_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(np.concatenate(found)), "score": pa.array(np.concatenate(scores))})


def _matched(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Hold the vectors of one block after the other and let its queries, which follow them, pass by."""
    key, pieces, block = None, [], None
    for batch in batches:
        keys = np.stack([np.asarray(batch[c]).astype(np.int64) for c in ("length", "place", "part")] + [batch["asked"].to_numpy(zero_copy_only=False).astype(np.int64)], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
        for start, end in pairwise(cuts) if len(batch) else ():
            *own, asked = keys[start].tolist()
            if own != key:
                key, pieces, block = own, [], None
            if not asked:
                pieces.append(batch.slice(start, end - start))
            elif pieces:
                block = block or _Block(pieces)
                yield block.nearest(batch.slice(start, end - start), k)


def _best(found: DataFrame, query: str, k: int) -> DataFrame:
    """Rank what each query found, each id once, and keep k."""
    order = Window.partitionBy(query).orderBy("score", "vec_id")
    once = found.repartition(query).groupBy(query, "vec_id").agg(F.min("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(query, "rank", "vec_id", "score")


def _search(own: DataFrame, asked: DataFrame, total: int, k: int, tables: int, bits: int) -> DataFrame:
    """The k nearest of ``own`` in the nearest cells of each row of ``asked``; with 0 bits one cell holds all."""
    sizes = own.select("vector").mapInArrow(partial(_cell_sizes, tables=tables, bits=bits), "cell long, n long")
    # The driver receives one row for each BLOCK vectors of a table at most.
    large = sizes.groupBy("cell").agg(F.sum("n").alias("n")).where(F.col("n") > BLOCK).collect()
    how = {"tables": tables, "bits": bits, "blocks": -(-total // BLOCK) or 1, "large": {r["cell"]: -(-r["n"] // BLOCK) for r in large}}
    schema = f"length int, place long, part int, asked boolean, id long, vector {dict(own.dtypes)['vector']}, cells array<long>"
    index = own.mapInArrow(partial(_placed, probes=1, asked=False, **how), schema)
    looks = asked.mapInArrow(partial(_placed, probes=int(np.ceil(2 ** (bits * REACH))), asked=True, **how), schema)
    blocks = index.unionAll(looks).repartition("length", "place", "part").sortWithinPartitions("length", "place", "part", "asked")
    return _best(blocks.mapInArrow(partial(_matched, k=k), "asked_id long, vec_id long, score double"), "asked_id", k)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = TABLES) -> DataFrame:
    """The k nearest of ``vectors`` found for each of ``queries``: query_id, rank, vec_id, score.

    Both frames have the columns vec_id and embedding. score is the Euclidean
    distance in double precision; ties go to the smaller id, and a row never finds
    its own id. Vectors that are null or zero, or hold null or non-finite numbers,
    take no part. Vectors of different lengths have no distance, so each is compared
    with those of its own length. An id on several rows is found once, at its nearest.

    A query gets fewer than k rows only if there are no more candidates: one that
    finds too few in its cells is compared with all vectors. Queries with equal
    vectors, told by a 64-bit hash, are answered together.
    """
    ship_package(vectors.sparkSession)

    def rows(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")).where(usable("vector"))

    own, total = rows(vectors), rows(vectors).count()
    asked = rows(queries).withColumn("asked_id", F.xxhash64("vector"))
    one_each = asked.select(F.col("asked_id").alias("id"), "vector").distinct()

    # A query may find itself, so one more is looked for.
    bits = max(total // CELL, 1).bit_length() - 1
    found = stored(_search(own, one_each, total, k + 1, tables, bits), "nearest-in-cells")
    full = found.where(F.col("rank") == k + 1).select(F.col("asked_id").alias("id"))
    short = one_each.join(full, "id", "left_anti")
    if not short.isEmpty():
        found = found.join(full, found["asked_id"] == full["id"], "left_semi").unionAll(_search(own, short, total, k + 1, 1, 0))
    answers = asked.select(F.col("id").alias("query_id"), "asked_id").join(found, "asked_id").where("query_id != vec_id")
    return _best(answers, "query_id", k)

"""Helpers that several text operators share: stored steps, bit maps and batch slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.session import run_folder

#: Bits of a bit map; it takes 2 MB at any size of the input.
MAP_BITS = 24

#: Makes Spark delete the shuffle files of a query when it ends, not when the driver next collects garbage.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Bytes of text that one step of a Python worker handles together.
SLICE_BYTES = 2 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, which cuts its lineage.

    Nothing needs the shuffle files of the write afterwards, so they go at once.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(CLEANUP_CONF)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP_CONF, before)
    return spark.read.schema(df.schema).parquet(path)


def bit_map(df: DataFrame, slot: Column) -> np.ndarray:
    """A map of 2**MAP_BITS flags, set where some row has that slot.

    The driver receives one row for each 64 flags at most, whatever the number of rows.
    """
    s = slot.cast("long")
    flags = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(s, F.lit(64)).cast("int"))
    words = stored(df.groupBy(F.shiftright(s, 6).alias("word")).agg(F.bit_or(flags).alias("flags")), "bit-map").toPandas()
    out = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    out[words["word"].to_numpy(np.int64)] = words["flags"].to_numpy(np.int64).view(np.uint64)
    return out


def flagged(flags: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each slot is set in a bit map."""
    s = slots.astype(np.uint64)
    return (flags[s >> np.uint64(6)] >> (s & np.uint64(63))) & np.uint64(1) == 1


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about SLICE_BYTES of ``column``, or one row.

    Python workers live on after a task, so memory that Arrow no longer needs is
    given back after each piece.
    """
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
        piece = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(piece)) + 1, [len(piece)]]) if len(piece) else []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()

"""Find the documents in flat token files that have no index.

A token file holds nothing but ids of a fixed width, and one id ends each
document. Files are read in blocks by many tasks, which search their block for
that id as one array operation. A document that runs over block borders is put
together from sums over the blocks before it, which are a few numbers each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.llm.shared import stored
from skyfold.session import ship_package

BLOCK_BYTES = 8 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a URI or a plain path, for reads of parts of a file."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if "://" not in path else fs.FileSystem.from_uri(path)


def _ends(batches: Iterator[pa.RecordBatch], end_id: int, width: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Place of every end in its file, with its number in the block and the end before it there."""
    for batch in batches:
        for path, block in zip(batch["path"].to_pylist(), batch["block"].to_pylist(), strict=True):
            store, inner = open_store(path)
            with store.open_input_file(inner) as file:
                ids = np.frombuffer(file.read_at(block_bytes, block * block_bytes), f"<u{width}")
            ends = np.flatnonzero(ids == end_id) + block * (block_bytes // width)
            n = len(ends)
            yield pa.record_batch({
                "path": pa.array([path] * n, pa.string()), "block": pa.array(np.full(n, block), pa.int64()), "number": pa.array(np.arange(n), pa.int64()),
                "end": pa.array(ends, pa.int64()), "before": pa.array(np.concatenate([[0], ends[:-1]])[:n], pa.int64(), mask=np.arange(n) == 0),
            })


def documents_in(files: DataFrame, end_id: int = 0, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents in token files: path, document (from 0), start, n_tokens, ended.

    ``files`` has the columns path and length (in bytes), as Spark's binaryFile
    source lists them. ``width`` is the bytes of an id, 2, 4 or 8, little-endian.
    n_tokens counts the closing ``end_id``. Ids after the last one are a document
    with ended false. An empty file has no document. Bytes that don't fill an id
    at the end of a file are an error.
    """
    if width not in (2, 4, 8) or block_bytes % width:
        raise ValueError("ids have 2, 4 or 8 bytes, and blocks hold whole ids")
    ship_package(files.sparkSession)
    known = files.where("length > 0").select("path", "length")
    blocks = known.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / block_bytes))).alias("block"))
    ends = stored(
        blocks.repartition("path", "block").mapInArrow(partial(_ends, end_id=end_id, width=width, block_bytes=block_bytes), "path string, block long, number long, end long, before long"),
        "document-ends",
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = ends.groupBy("path", "block").agg(F.count("*").alias("found"), F.max("end").alias("last"))
    carried = sums.select("path", "block", F.coalesce(F.sum("found").over(earlier), F.lit(0)).alias("documents"), F.max("last").over(earlier).alias("reached"))
    start = F.coalesce("before", "reached", F.lit(-1)) + 1
    whole = ends.join(carried, ["path", "block"]).select("path", (F.col("documents") + F.col("number")).alias("document"), start.alias("start"), (F.col("end") - start + 1).alias("n_tokens"), F.lit(True).alias("ended"))
    totals = sums.groupBy("path").agg(F.sum("found").alias("found"), F.max("last").alias("last"))
    next_start = F.coalesce(F.col("last") + 1, F.lit(0))
    rest = F.expr(f"length div {width}") - next_start
    open_end = known.join(totals, "path", "left").where(rest > 0).select("path", F.coalesce("found", F.lit(0)).alias("document"), next_start.alias("start"), rest.alias("n_tokens"), F.lit(False).alias("ended"))
    return whole.unionAll(open_end)

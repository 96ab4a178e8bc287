"""Idempotent micro-batch sinks.

Structured Streaming may run a micro-batch again after a failure, with the
same batch id and the same rows. The sinks here key every write by that id
and the id of the streaming query, which lives in its checkpoint. They skip a
batch whose write has already committed, so a restarted query neither loses nor
repeats output. A query with a new checkpoint counts its batches from 0 again;
its own id keeps them apart from those of earlier queries.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.sources.store import join_path, list_dirs, path_exists

BATCH_COLUMN = "_batch"


def query_id(batch: DataFrame) -> str:
    """Id of the streaming query that hands out ``batch``; it stays the same for one checkpoint."""
    found = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not found:
        raise ValueError("not called for a micro-batch of a streaming query")
    return found


def batch_prefix(query: str, batch_id: int) -> str:
    return f"B{query}-{batch_id:012d}-"


def batch_load_id(query: str, batch_id: int) -> str:
    """A fresh load id for one attempt at writing a micro-batch."""
    return batch_prefix(query, batch_id) + uuid.uuid4().hex[:8]


class UpdateLog:
    """Append-only log of per-key updates, one numbered folder per micro-batch.

    Each micro-batch of an update-mode aggregation writes the new values of
    the keys it touched. The current table is the latest update of every
    key. :meth:`compact` writes that table once as a snapshot; readers then
    start from the newest committed snapshot and read only the batches
    after it, so reading cost stays bounded however long the stream runs.
    A query with a new checkpoint has to read its source from the start, since
    its updates replace those of earlier queries.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def _done(self, names: Sequence[str]) -> list[str]:
        return [n for n in names if path_exists(self.spark, join_path(self.root, n, "_SUCCESS"))]

    def _committed(self, prefix: str) -> list[str]:
        return self._done([n for n in list_dirs(self.spark, self.root) if n.startswith(prefix)])

    @staticmethod
    def _number(name: str) -> int:
        return int(name.split("=", 1)[1][:12])

    def _batches(self) -> list[str]:
        return self._committed("batch=")

    def _snapshot(self) -> tuple[str | None, int]:
        """Newest committed snapshot folder and the last folder number it covers."""
        snaps = self._committed("snapshot=")
        if not snaps:
            return None, -1
        best = max(snaps, key=self._number)
        return best, self._number(best)

    def write(self, updates: DataFrame, batch_id: int) -> None:
        """Add the updates of a micro-batch, unless an earlier attempt has committed them."""
        query = query_id(updates)
        names = [n for n in list_dirs(self.spark, self.root) if n.startswith(("batch=", "snapshot="))]
        if self._done([n for n in names if batch_prefix(query, batch_id) in n]):
            return
        number = max(map(self._number, names), default=-1) + 1
        path = join_path(self.root, f"batch={number:012d}{batch_load_id(query, batch_id)}")
        updates.withColumn(BATCH_COLUMN, F.lit(number).cast("bigint")).write.mode("errorifexists").parquet(path)

    def _log(self) -> DataFrame:
        snap, covered = self._snapshot()
        paths = [join_path(self.root, n) for n in self._batches() if self._number(n) > covered]
        if snap is not None:
            paths.insert(0, join_path(self.root, snap))
        if not paths:
            raise FileNotFoundError(f"no committed update under {self.root}")
        return self.spark.read.parquet(*paths).drop("batch", "snapshot")

    def _latest(self, log: DataFrame) -> DataFrame:
        rest = [c for c in log.columns if c not in self.keys and c != BATCH_COLUMN]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*rest, F.col(BATCH_COLUMN)), F.col(BATCH_COLUMN)).alias("_row")
        )
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in (*rest, BATCH_COLUMN)])

    def read(self, schema_columns: Sequence[str]) -> DataFrame:
        """The latest update of every key, in ``schema_columns`` order."""
        return self._latest(self._log()).select(*schema_columns)

    def compact(self) -> None:
        """Write the current table as a snapshot covering every committed batch."""
        batches = self._batches()
        if not batches:
            return
        last = max(self._number(n) for n in batches)
        _, covered = self._snapshot()
        if last <= covered:
            return
        path = join_path(self.root, f"snapshot={last:012d}-{uuid.uuid4().hex[:8]}")
        self._latest(self._log()).write.mode("errorifexists").parquet(path)

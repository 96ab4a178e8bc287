"""Table storage on any Hadoop-compatible file system.

Two kinds of table are needed:

* :class:`AppendTable` for Silver, which only ever grows. Appends are
  ordinary Spark writes into the table folder; a write that fails in any
  task is aborted by Spark's commit protocol and leaves the table as it was.
  An existing history can be attached read-only as a ``base`` instead of
  being copied.
* :class:`VersionedTable` for tables that are rebuilt (Gold, a repaired or
  re-laid-out Silver). Each rebuild writes a new version folder; readers take
  the newest version whose ``_SUCCESS`` marker exists, so a failed rebuild
  leaves the previous version readable. Old versions are kept.

Both are plain Parquet; nothing here parses SQL or plans queries.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as its object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


class AppendTable:
    """Append-only Parquet table, optionally on top of read-only base data.

    Every append lands in its own ``load=<id>`` folder, so the rows of one
    load can be read back on their own (for incremental downstream work)
    without any bookkeeping table. ``partition_by`` names derived columns
    used only as storage partitions below that folder; they are computed on
    append by their expressions and dropped on read.
    """

    LOAD_COLUMN = "load"

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 base: Sequence[str] = (), partition_by: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.base = tuple(base)
        self.partition_by = dict(partition_by or {})

    @property
    def data_path(self) -> str:
        return join_path(self.root, "data")

    def ensure(self) -> None:
        """Create the typed table if it does not exist; do nothing otherwise."""
        if path_exists(self.spark, self.data_path):
            return
        fs, p = file_system(self.spark, self.data_path)
        fs.mkdirs(p)

    def new_load_id(self) -> str:
        return f"L{int(time.time() * 1000):015d}{uuid.uuid4().hex[:8]}"

    def append(self, df: DataFrame, load_id: str | None = None) -> str:
        """Append ``df`` as one load and return the load's id.

        A failure in any task aborts the write, and the table keeps only
        what it held before.
        """
        self.ensure()
        load_id = load_id or self.new_load_id()
        out = df.select(*self.schema.fieldNames())
        for name, expr in self.partition_by.items():
            out = out.withColumn(name, expr)
        w = out.write.mode("errorifexists")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(join_path(self.data_path, f"{self.LOAD_COLUMN}={load_id}"))
        return load_id

    def loads(self, starting_with: str = "") -> list[str]:
        """Ids of the committed loads, or of those that start with a given text."""
        prefix = f"{self.LOAD_COLUMN}="
        done = [n for n in list_dirs(self.spark, self.data_path) if n.startswith(prefix + starting_with)]
        return [n[len(prefix):] for n in done
                if path_exists(self.spark, join_path(self.data_path, n, "_SUCCESS"))]

    def _read_loads(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self.schema)
        paths = [join_path(self.data_path, f"{self.LOAD_COLUMN}={n}") for n in names]
        reader = self.spark.read.option("basePath", self.data_path).schema(self._stored_schema())
        return reader.parquet(*paths).select(*self.schema.fieldNames())

    def _stored_schema(self) -> T.StructType:
        fields = list(self.schema.fields) + [T.StructField(self.LOAD_COLUMN, T.StringType())]
        for name, expr in self.partition_by.items():
            fields.append(T.StructField(name, T.DateType()))
        return T.StructType(fields)

    def read_load(self, load_id: str) -> DataFrame:
        """The rows of one committed load."""
        return self._read_loads([load_id])

    def read_appended(self) -> DataFrame:
        return self._read_loads(self.loads())

    def read_base(self) -> DataFrame | None:
        if not self.base:
            return None
        return self.spark.read.parquet(*self.base).select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        """Base data and every committed append, in schema order."""
        appended = self.read_appended()
        base = self.read_base()
        return appended if base is None else base.unionByName(appended)

    def read_span(self, column: str, lo_micros: int, hi_micros: int,
                  date_partition: str | None = None) -> DataFrame:
        """Rows whose timestamp ``column`` lies in ``[lo, hi]`` (epoch microseconds).

        The range reaches the Parquet scans as pushed filters (row groups
        outside it are skipped) and, when ``date_partition`` names a date
        partition of the appended data, prunes whole partition folders.
        """
        lo = F.timestamp_micros(F.lit(lo_micros))
        hi = F.timestamp_micros(F.lit(hi_micros))
        rng = (F.col(column) >= lo) & (F.col(column) <= hi)
        parts = []
        day_lo, day_hi = (F.date_from_unix_date(F.lit(t // 86_400_000_000)) for t in (lo_micros, hi_micros))
        if self.base:
            base = self.spark.read.parquet(*self.base)
            if date_partition in base.columns:
                base = base.filter(F.col(date_partition).between(day_lo, day_hi))
            parts.append(base.filter(rng).select(*self.schema.fieldNames()))
        names = self.loads()
        if names:
            paths = [join_path(self.data_path, f"{self.LOAD_COLUMN}={n}") for n in names]
            df = self.spark.read.option("basePath", self.data_path).schema(self._stored_schema()).parquet(*paths)
            if date_partition and date_partition in self.partition_by:
                df = df.filter(F.col(date_partition).between(day_lo, day_hi))
            parts.append(df.filter(rng).select(*self.schema.fieldNames()))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


class VersionedTable:
    """Parquet table replaced as a whole by writing a new version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self) -> list[str]:
        names = [n for n in list_dirs(self.spark, self.root) if n.startswith("v=")]
        return [n for n in names if path_exists(self.spark, join_path(self.root, n, "_SUCCESS"))]

    def current_path(self) -> str | None:
        done = self._committed()
        return join_path(self.root, done[-1]) if done else None

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as the new current version and return its path."""
        return self._write(df, self._new_version(), partition_by)

    def prepare(self, df: DataFrame) -> str:
        """Write ``df`` beside the versions, unseen by readers, for a later :meth:`publish`."""
        return self._write(df, f"prepared-{uuid.uuid4().hex}", ())

    def publish(self, prepared: str) -> None:
        """Make a prepared table the current version, by renaming its folder."""
        fs, source = file_system(self.spark, prepared)
        _, target = file_system(self.spark, join_path(self.root, self._new_version()))
        if not fs.rename(source, target):
            raise OSError(f"could not publish {prepared}")

    @staticmethod
    def _new_version() -> str:
        return f"v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

    def _write(self, df: DataFrame, name: str, partition_by: Sequence[str]) -> str:
        path = join_path(self.root, name)
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return path

    def read(self, drop: Sequence[str] = ()) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        df = self.spark.read.parquet(path)
        return df.drop(*drop) if drop else df

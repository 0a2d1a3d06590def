"""Table layouts on any Hadoop-compatible file system.

Two layouts cover every table the streaming jobs keep:

- An *append table* receives one directory per micro-batch, ``batch=<id>``. A
  batch already written completely (it has ``_SUCCESS``) is skipped when the
  micro-batch is replayed, so a restart never duplicates rows. Readers see the
  batches as one Parquet table with a ``batch`` partition column.
- A *snapshot table* keeps whole versions, ``v=<n>``. An upsert reads the
  newest complete version and writes the next one, so readers never see a
  half-written table and a failed write leaves the previous version in place.
  Every write replaces the whole table, which suits dimensions and reports;
  large tables with a key are kept by ``wardline.streaming.upsert``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def file_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()] if fs.exists(p) else []


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a file that must not exist yet; readers see all of it or nothing."""
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, draft, text)
    fs, p = _fs(spark, path)
    if fs.exists(p) or not fs.rename(_fs(spark, draft)[1], p):
        raise FileExistsError(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copies a small folder, such as a checkpoint, to a path that doesn't exist yet."""
    (fs, old), (other, new) = _fs(spark, source), _fs(spark, target)
    if fs.exists(old):
        other.mkdirs(new.getParent())
        spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(
            fs, old, other, new, False, spark.sparkContext._jsc.hadoopConfiguration()
        )


class AppendTable:
    """Append-only table written one micro-batch directory at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:010d}"

    def write_batch(self, df: DataFrame, batch_id: int) -> bool:
        """Writes the batch unless it is already complete; True when written."""
        target = self.batch_path(batch_id)
        if path_exists(self.spark, f"{target}/_SUCCESS"):
            return False
        df.write.mode("overwrite").parquet(target)
        return True

    def ensure(self) -> None:
        make_dirs(self.spark, self.path)

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """All complete batches; empty with ``schema`` when none exist yet."""
        if not any(n.startswith("batch=") for n in child_names(self.spark, self.path)):
            if schema is None:
                raise FileNotFoundError(self.path)
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path)

    def stream(self, schema: T.StructType, max_files: int | None = None) -> DataFrame:
        """New rows since the last run of a query that checkpoints this stream."""
        self.ensure()
        reader = self.spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(self.path)


class SnapshotTable:
    """A table replaced as a whole by each upsert, kept as numbered versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _versions(self, complete: bool) -> list[int]:
        out = []
        for name in child_names(self.spark, self.path):
            if name.startswith("v=") and name[2:].isdigit():
                if not complete or path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                    out.append(int(name[2:]))
        return sorted(out)

    def latest_path(self) -> str | None:
        done = self._versions(complete=True)
        return f"{self.path}/v={done[-1]:010d}" if done else None

    def exists(self) -> bool:
        return self.latest_path() is not None

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """The newest complete version, or an empty table with ``schema``."""
        latest = self.latest_path()
        if latest is None:
            if schema is None:
                raise FileNotFoundError(self.path)
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(latest)

    def write(self, df: DataFrame) -> str:
        """Writes the next version and returns its path."""
        started = self._versions(complete=False)
        target = f"{self.path}/v={(started[-1] + 1 if started else 1):010d}"
        df.write.mode("overwrite").parquet(target)
        return target


class CountedBatches:
    """A ``foreachBatch`` function that counts the micro-batches it has completed.

    A query's own progress list forgets all but the latest ones.
    """

    def __init__(self, function):
        self.function = function
        self.count = 0

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.function(batch, batch_id)
        self.count += 1

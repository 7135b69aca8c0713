"""Hadoop file system helpers and scratch storage shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def hadoop_uri(path: str) -> str:
    """Normalize a path for Hadoop by mapping ``s3://`` to the ``s3a://`` connector and stripping trailing slashes."""
    return re.sub(r"^s3://", "s3a://", str(path)).rstrip("/")


class Location:
    """A file or directory on a Hadoop file system, for file operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.uri = hadoop_uri(path)
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    @property
    def qualified_uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names_backwards(self) -> Iterator[str]:
        """Yield this directory's entry names in descending order, fetching each from the JVM lazily."""
        entries = self._fs.globStatus((self / "*")._path) or []
        for index in reversed(range(len(entries))):
            yield entries[index].getPath().getName()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to this file, which must not already exist."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths that the caller created during the current run."""
        self._fs.delete(self._path, True)

    def rename(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(
                f"Could not create {target.uri}; is another job writing there?"
            )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


class ScratchDir:
    """A temporary directory under ``spark.checkpoint.dir``, deleted on :meth:`discard` or application exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._folder = Location(
            spark, f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
        )
        self._folder.make_folder()
        self._folder._fs.deleteOnExit(self._folder._path)

    def __truediv__(self, name: str) -> str:
        return f"{self._folder.uri}/{name}"

    def discard(self) -> None:
        self._folder.remove()
        self._folder._fs.cancelDeleteOnExit(self._folder._path)


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Collect metrics during the write to avoid a second pass. The row count is reported as ``rows``."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, F.count(lit(1)).alias("rows"), *metric_columns),
        observation,
    )


class Staged:
    """A DataFrame materialized to shared scratch storage.

    Reading it back truncates the lineage, tolerates executor loss, and gives the optimizer accurate size statistics.
    ``rows`` is the staged data, ``count`` is its row count, and ``measures`` holds the requested metrics. When used as
    a context manager, it deletes the staged files on exit.
    """

    def __init__(self, rows: DataFrame, **metrics: Column):
        spark = rows.sparkSession
        self._scratch = ScratchDir(spark, "staged")
        observed_df, self._observation = observe_metrics(rows, **metrics)
        observed_df.write.parquet(self._scratch / "rows")
        self.rows = spark.read.schema(rows.schema).parquet(self._scratch / "rows")

    @cached_property
    def measures(self) -> dict:
        return self._observation.get

    @property
    def count(self) -> int:
        return self.measures["rows"]

    def discard(self) -> None:
        self._scratch.discard()

    def __enter__(self) -> "Staged":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse. Its files remain in scratch storage until the application exits."""
    return Staged(rows).rows

"""Locating named tables and per-run work folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: The folders that ``materialize`` made inside the current ``temporary_tables`` block.
_MADE: ContextVar[list[str] | None] = ContextVar("made", default=None)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """The shared folder for materialised stages, snapshots and stream state.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a private folder, which is then registered as
    the session's checkpoint directory so ``DataFrame.checkpoint`` works too.
    """
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", None) or ""
    if not master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="ledgerline-")
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        return root
    return (_configured_checkpoint_dir(spark) or root).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the work root for one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the work root and return it read back.

    Used at stage boundaries where a plan fans out, so later branches start
    from stored files instead of recomputing (and re-shuffling) the lineage.
    Survives lost executors because the files live in the shared folder.
    """
    path = new_run_dir(spark, name)
    if (made := _MADE.get()) is not None:
        made.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` stores inside the block when the block ends.

    What is used afterwards must not read them: results belong in a snapshot.
    """
    made: list[str] = []
    token = _MADE.set(made)
    try:
        yield
    finally:
        _MADE.reset(token)
        for path in made:
            _delete(spark, path)


def _delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


class Workspace:
    """The intermediate Parquet tables of one run, below the shared work folder.

    ``drop`` deletes a table that this workspace stored itself, once no later
    step reads it, so a long run does not keep every stage on disk.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_dir(spark, name)
        self._stored: dict[str, str] = {}
        self._count = 0

    def path(self, name: str) -> str:
        """A fresh path for files that a step writes itself."""
        self._count += 1
        return f"{self.root}/{name}-{self._count}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under ``name`` and return it read back; an earlier table of that name stays."""
        path = self.path(name)
        df.write.mode("errorifexists").parquet(path)
        self._stored[path] = name
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str, keep_latest: bool = False) -> None:
        """Delete the stored tables of these names, or all of them but the latest of each name."""
        for name in names:
            paths = [path for path, stored in self._stored.items() if stored == name]
            for path in paths[:-1] if keep_latest else paths:
                _delete(self.spark, path)
                del self._stored[path]


def arrival_pattern(data_dir: str, name: str) -> str:
    """Glob matching the files of table ``name`` that land in ``data_dir``.

    A file stream over this pattern picks up ``<name>.parquet`` and every later
    delivery in the same folder named ``<name>-<anything>.parquet``, but no
    other table whose name begins alike.
    """
    return f"{data_dir.rstrip('/')}/{name}{{,-*}}.parquet"

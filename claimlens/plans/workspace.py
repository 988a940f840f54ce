"""Shared output folders for jobs that write tables.

On a cluster, outputs and lineage cuts must live on storage every executor sees.  The
cluster names that place in ``spark.checkpoint.dir``; jobs read it from the session and
make a fresh subfolder per run there.  A session that names no checkpoint folder falls
back to its SQL warehouse folder, the other location a cluster configures as shared.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, else a folder in its warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/_claimlens_runs"
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared folder."""
    return f"{checkpoint_root(spark)}/claimlens/{name}-{uuid.uuid4().hex}"


_INSIDE: ContextVar[list[WorkTables] | None] = ContextVar("work tables of the block", default=None)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """The tables that ``WorkTables`` write inside the block, results included, go at its end;
    what the block makes of them has to be written elsewhere by then."""
    made: list[WorkTables] = []
    before = _INSIDE.set(made)
    try:
        yield
    finally:
        _INSIDE.reset(before)
        for tables in made:
            tables.drop(result=True)


class WorkTables:
    """The tables one run writes to cut lineage, and what remains of them.

    ``keep`` writes a frame and reads it back, so later steps start from files that
    survive a lost executor.  ``result`` writes the run's outcome the same way, then
    removes every table ``keep`` made; only the outcome stays on the shared storage.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = run_folder(spark, name)
        self._made: list[str] = []
        self._count = 0
        self._path_of: dict[int, str] = {}
        self._result: str | None = None
        if (inside := _INSIDE.get()) is not None:
            inside.append(self)

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        self._count += 1
        path = f"{self.folder}/work/{self._count:03d}-{name}"
        kept = self._write(df, path)
        self._made.append(path)
        self._path_of[id(kept)] = path
        return kept

    def release(self, kept: DataFrame) -> None:
        """Remove one table that ``keep`` made and no later step reads."""
        self._remove([self._path_of.pop(id(kept))])

    def result(self, df: DataFrame) -> DataFrame:
        out = self._write(df, f"{self.folder}/result")
        self.drop()
        self._result = f"{self.folder}/result"
        return out

    def drop(self, result: bool = False) -> None:
        """Remove the tables that ``keep`` made in this run, and the result if asked to."""
        if result and self._result:
            self._made.append(self._result)
            self._result = None
        self._remove(list(self._made))

    def _remove(self, paths: list[str]) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for path in paths:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)
            self._made.remove(path)

"""Materialize intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trailmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/trailmart-{label}-{uuid.uuid4().hex}"


class _ScratchDir:
    """A unique directory under the scratch root. These are the only directories the library ever deletes."""

    def __init__(self, spark: SparkSession, label: str):
        self.path = new_scratch_path(spark, label)
        self._folder = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def remove(self) -> None:
        self._system.delete(self._folder, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._folder)

    def make(self) -> None:
        self._system.mkdirs(self._folder)


class _MaterializedResult(_ScratchDir):
    def __init__(self, rows: DataFrame, spark: SparkSession):
        super().__init__(spark, "intermediate")
        rows.write.parquet(self.path)
        self.rows = spark.read.schema(rows.schema).parquet(self.path)


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted when the application exits."""
    scratch_dir = _ScratchDir(spark, label)
    scratch_dir.make()
    scratch_dir.remove_on_exit()
    return scratch_dir.path


_scope: ContextVar[list[_MaterializedResult] | None] = ContextVar(
    "scratch_scope", default=None
)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using ``spark`` if given or else the DataFrame's session.

    This truncates the lineage and gives the planner accurate size statistics. The data is deleted when the
    enclosing ``scratch_scope`` exits, or on application exit if there is no scope.
    """
    return _register_intermediate(_MaterializedResult(rows, spark or rows.sparkSession))


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute``, then immediately delete any intermediates it materialized."""
    with scratch_scope():
        df = compute()
        intermediate = _MaterializedResult(df, df.sparkSession)
    return _register_intermediate(intermediate)


def _register_intermediate(intermediate: _MaterializedResult) -> DataFrame:
    scope = _scope.get()
    if scope is None:
        intermediate.remove_on_exit()
    else:
        scope.append(intermediate)
    return intermediate.rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's ``materialize`` output on exit, so long-running jobs do not accumulate scratch data."""
    intermediates: list[_MaterializedResult] = []
    token = _scope.set(intermediates)
    try:
        yield
    finally:
        _scope.reset(token)
        for intermediate in intermediates:
            intermediate.remove()

"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage and makes it resilient to executor loss. It also gives
Spark an accurate on-disk size for deciding whether the table can be broadcast.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

from playmart.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar["ScratchScope | None"] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be set except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
        )
    return _get_local_dir()


@cache
def _get_local_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="playmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files are deleted when the current scope exits."""
    return _write(df, _current_scope.get())


def in_own_scope[**Arguments](
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate ``job`` to materialize its result and clean up its intermediate tables."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with ScratchScope() as scope:
            return scope.keep(job(*args, **kwargs))

    return wrapper


def _write(df: DataFrame, scope: "ScratchScope | None") -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    if scope:
        scope.written.append(Folder(spark, path))
    return spark.read.schema(df.schema).parquet(path)


class ScratchScope:
    """Context manager that tracks the intermediate tables written inside it and deletes them on exit."""

    def __init__(self) -> None:
        self.written: list[Folder] = []
        self._outer = _current_scope.get()

    def __enter__(self) -> "ScratchScope":
        _current_scope.set(self)
        return self

    def __exit__(self, *_exc_info: object) -> None:
        _current_scope.set(self._outer)
        for folder in self.written:
            folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the enclosing scope, if any, so that it outlives this one."""
        return _write(df, self._outer)

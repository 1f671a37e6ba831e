"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a DataFrame truncates its lineage, survives executor loss and gives the optimizer
accurate size statistics. Tables written inside a ``ScratchScope`` are deleted when the scope exits.
The others back DataFrames still in use by a caller and are left to the directory's retention policy.
"""

from __future__ import annotations

import tempfile
import uuid
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, lit

from tallyhouse.session import is_local
from tallyhouse.sources.paths import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[ScratchScope | None] = ContextVar("open_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file:{Path(_get_local_temp_dir().name).as_posix()}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/tallyhouse/{prefix}-{uuid.uuid4().hex}"


class ScratchScope:
    """Context manager that deletes, on exit, the tables ``materialize`` wrote within it.

    Tables are read back in the scope's session, even if a streaming query's own session wrote them.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folders: list[str] = []
        self._folder_of: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchScope:
        self._enclosing = _active_scope.get()
        _active_scope.set(self)
        return self

    def __exit__(self, *_exc_info: object) -> None:
        _active_scope.set(self._enclosing)
        for folder in self._folders:
            self._remove(folder)

    def new_folder(self) -> str:
        """Return a unique path that is deleted when this scope exits."""
        folder = new_folder(self.spark, "table")
        self._folders.append(folder)
        return folder

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a result that has to outlive this scope."""
        return _materialize_in_scope(self._enclosing, df)

    def release_all_but(self, *retained_dfs: DataFrame | None) -> None:
        """Delete this scope's tables except ``retained_dfs``, e.g. to clean up earlier iterations."""
        for df in self._folder_of.keys() - set(retained_dfs):
            self._remove(self._folder_of.pop(df))

    def _remove(self, folder: str) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self.spark, folder)
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame backed by the written files."""
    return _materialize_in_scope(_active_scope.get(), df)


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and, in the same pass, count all rows or those matching ``condition``."""
    observation = Observation()
    count_expr = count(lit(1)) if condition is None else count_if(condition)
    return (
        materialize(df.observe(observation, count_expr.alias("rows"))),
        observation.get["rows"],
    )


def _materialize_in_scope(scope: ScratchScope | None, df: DataFrame) -> DataFrame:
    spark = scope.spark if scope else df.sparkSession
    folder = scope.new_folder() if scope else new_folder(spark, "table")
    df.write.parquet(folder)
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    if scope:
        scope._folder_of[materialized_df] = folder
    return materialized_df

"""Intermediate tables written to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ladle.sources.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Table folders for each active ``temporary_tables`` scope, outermost first.
_temp_table_scopes: ContextVar[tuple[list[ManagedFolder], ...]] = ContextVar(
    "temporary_tables", default=()
)
_folders_by_dataframe: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where none is set, a session on a single machine gets a temporary folder. A cluster does
    not, since its executors would each see a different one.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="ladle-")


def materialise(df: DataFrame, use_parent_scope: bool = False) -> DataFrame:
    """Write ``df`` to an intermediate Parquet table and read it back.

    This truncates lineage and, unlike ``checkpoint``, gives the planner accurate size statistics
    and allows column pruning downstream. The table is deleted when the enclosing
    ``temporary_tables`` scope exits, or otherwise on application exit. With ``use_parent_scope``,
    it outlives the innermost scope.
    """
    spark = df.sparkSession
    folder = ManagedFolder(spark, get_shared_folder(spark), "intermediate")
    if scopes := (
        _temp_table_scopes.get()[:-1] if use_parent_scope else _temp_table_scopes.get()
    ):
        scopes[-1].append(folder)
    df.write.mode("append").parquet(folder.path)
    materialised_df = spark.read.schema(df.schema).parquet(folder.pattern)
    _folders_by_dataframe[materialised_df] = folder
    return materialised_df


def release(*dfs: DataFrame) -> None:
    """Delete ``materialise`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _folders_by_dataframe.pop(df, None):
            folder.remove()


def materialise_and_release(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialise the next iteration's DataFrame, then release the one it was computed from."""
    materialised_df = materialise(next_df)
    release(previous_df)
    return materialised_df


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Open a scope in which tables created by ``materialise`` are deleted on exit."""
    folders: list[ManagedFolder] = []
    token = _temp_table_scopes.set((*_temp_table_scopes.get(), folders))
    try:
        yield
    finally:
        _temp_table_scopes.reset(token)
        for folder in folders:
            folder.remove()

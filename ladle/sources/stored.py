"""Versioned result tables with atomic writes.

Each write goes to its own Parquet directory and is committed by creating an empty marker file
with the same name. Readers never see a partial write, an interrupted job leaves the previous
version intact, and nothing is ever deleted::

    <table>/00000002-rows-5f1c09aa/part-....parquet
    <table>/_finished/00000002-rows-5f1c09aa
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from ladle.sources.files import HadoopPath
from ladle.sources.scratch import get_shared_folder

log = logging.getLogger(__name__)

_MARKERS = "_finished"
_NOTES_FILE = "_write.json"


class WriteVersion(NamedTuple):
    """Identifier of a write. ``attempt`` distinguishes it from earlier, uncommitted attempts."""

    number: int
    label: str
    attempt: str

    @classmethod
    def parse(cls, name: str) -> WriteVersion:
        number, rest = name.split("-", 1)
        return cls(int(number), *rest.rsplit("-", 1))

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{self.label}-{self.attempt}"


class Layer(NamedTuple):
    """An upsert by ``key``, an overwrite of the rows matching ``where``, or a full overwrite.

    A compacted layer supersedes all earlier writes from version ``first`` onward.
    """

    rows: DataFrame
    key: Sequence[str] | None = None
    where: str | None = None
    first: int | None = None
    row_count: int = 0


class StoredTable:
    """A result table made up of the committed writes in a directory. Single writer only."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = HadoopPath(spark, path)

    def versions(self) -> list[WriteVersion]:
        """Return the committed versions, oldest first."""
        return sorted(map(WriteVersion.parse, (self.folder / _MARKERS).names()))

    def latest(self) -> WriteVersion | None:
        """Return the latest committed version, or None if there is none."""
        return max(self.versions(), default=None)

    def layers(self, before: float = math.inf) -> list[Layer]:
        """Return the active layers below version ``before``, from the last full overwrite on."""
        layers = []
        for version in reversed(self.versions()):
            if version.number >= before:
                continue
            data_dir = self.folder / version.name
            metadata = json.loads(data_dir.read_text(_NOTES_FILE))
            schema = StructType.fromJson(metadata["schema"])
            df = (
                self.spark.read.schema(schema)
                .parquet(data_dir.pattern)
                .select(*schema.names)
            )
            before = metadata.get("first", version.number)
            row_count = metadata.get("rows", 0)
            layers.insert(
                0, Layer(df, metadata["key"], metadata["where"], before, row_count)
            )
            if not (metadata["key"] or metadata["where"]):
                break
        return layers

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        if layers := self.layers():
            return flatten(layers)
        raise FileNotFoundError(f"no finished table at {self.folder.path}")

    def write(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        where: str | None = None,
        label: str = "rows",
    ) -> DataFrame:
        """Overwrite all rows, or those matching the SQL predicate ``where``; return the table."""
        latest = self.latest()
        if where and latest is None:
            raise ValueError(
                f"{self.folder.path} has no rows yet of which to replace a part"
            )
        self.add(
            Layer(rows, where=where),
            latest.number + 1 if latest else 1,
            partition_by,
            label,
        )
        return self.read()

    def add(
        self,
        layer: Layer,
        version_number: int,
        partition_by: Sequence[str] = (),
        label: str = "rows",
    ) -> None:
        """Write a layer and commit it under the given version number."""
        version = WriteVersion(version_number, label, uuid.uuid4().hex[:8])
        data_dir = self.folder / version.name
        layer.rows.write.partitionBy(*partition_by).parquet(data_dir.path)
        metadata = {
            "schema": layer.rows.schema.jsonValue(),
            "key": layer.key,
            "where": layer.where,
        }
        if layer.first is not None:
            written_df = self.spark.read.schema(layer.rows.schema).parquet(
                data_dir.pattern
            )
            metadata |= {"first": layer.first, "rows": written_df.count()}
        data_dir.create_file(_NOTES_FILE, json.dumps(metadata))
        (self.folder / _MARKERS).create_file(version.name)
        log.info("stored %s", data_dir.path)


def flatten(layers: Sequence[Layer]) -> DataFrame:
    """Merge a base layer with its deltas, which must be all upserts or all partial overwrites."""
    df, deltas = layers[0].rows, layers[1:]
    if not deltas:
        return df
    if key := deltas[0].key:
        versioned_dfs = [
            layer.rows.withColumn("_write", lit(i)) for i, layer in enumerate(deltas)
        ]
        recency_rank = row_number().over(
            Window.partitionBy(*key).orderBy(desc("_write"))
        )
        changes_df = reduce(DataFrame.unionByName, versioned_dfs).withColumn(
            "_write", recency_rank
        )
        changes_df = changes_df.filter("_write = 1").drop("_write").alias("new")
        join_condition = [
            col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in key
        ]
        return (
            df.alias("old")
            .join(changes_df, join_condition, "left_anti")
            .unionByName(changes_df)
        )
    for layer in deltas:
        df = df.filter(f"({layer.where}) IS NOT TRUE").unionByName(layer.rows)
    return df


class OutputFolder:
    """A job's output directory: the given path, or a new directory under the shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(
            path or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
        ).rstrip("/")

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{name}")

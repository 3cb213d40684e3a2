"""Typed scans and table snapshots.

``typed_scan`` reads one Parquet table and fails when the file's columns or
types differ from the declaration, instead of casting or inferring. Only the
Parquet footers are consulted for that check, so it costs no data pass.

``Tables`` is a snapshot of the HR tables: each table is scanned on first use
and the scans are lazy DataFrames, so a job reads only the tables and the
columns it uses (Catalyst prunes columns and pushes filters into the scan).
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orgscope.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless names, order and types agree (nullability aside)."""
    if _shape(actual) != _shape(declared):
        raise SchemaMismatch(
            f"{name}: stored columns {_shape(actual)} differ from declared {_shape(declared)}")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def typed_scan(spark: SparkSession, path: str, schema: T.StructType, name: str = "") -> DataFrame:
    """Read a Parquet table under its declared schema; fail if any of its files differs."""
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, name or path)
    files = df.inputFiles()
    if len(files) > 1:
        # Spark takes the schema from one file and fills columns that others lack with nulls.
        with ThreadPoolExecutor(16) as pool:
            for file, found in zip(files, pool.map(lambda f: spark.read.parquet(unquote(f)).schema, files)):
                check_schema(found, schema, f"{name or path}, file {file}")
    return df


class Tables(Mapping):
    """A snapshot of named DataFrames, read lazily from a folder of Parquet files.

    ``with_tables`` returns a new snapshot where some tables are replaced, e.g.
    by the employees a change feed produced, without touching the others.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Tables":
        return cls(spark, folder)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = typed_scan(
                self.spark, table_path(self.folder, name), SCHEMAS[name], name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def __iter__(self):
        names = set(self._frames)
        if self.folder is not None:
            names |= set(SCHEMAS)
        return iter(sorted(names))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.folder, merged)

"""Schema-checked Parquet loads.

Each source is read with its stored schema, checked against the declared
one, and pruned to the declared columns. The check only touches file
footers; Catalyst then pushes every later filter and projection into the
scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from unitecon.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def source_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def check_schema(shown: str, df: DataFrame, name: str | None = None) -> None:
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in SOURCE_SCHEMAS[name or shown].fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"column {field.name} is {stored[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{shown}: " + "; ".join(problems))


def load_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Typed read of one source table; fails on a missing or mistyped column."""
    df = spark.read.parquet(source_path(source_dir, name))
    check_schema(name, df)
    return df.select(*[f.name for f in SOURCE_SCHEMAS[name].fields])


def _unlike(name: str):
    """Part files whose footer does not have the declared columns, or can't be opened by Arrow."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for uri in batch.column(0).to_pylist():
                try:
                    system, path = pa.fs.FileSystem.from_uri(uri)
                    with system.open_input_file(path) as file:
                        stored = pq.read_schema(file)
                    alike = all(stored.get_field_index(f.name) >= 0 and from_arrow_type(
                        stored.field(f.name).type, prefer_timestamp_ntz=True) == f.dataType
                        for f in SOURCE_SCHEMAS[name].fields)
                except (OSError, pa.ArrowException, PySparkTypeError):
                    alike = False
                if not alike:
                    found.append(uri)
            yield pa.record_batch([pa.array(found, pa.string())], names=["part"])
    return run


def check_files(spark: SparkSession, source_dir: str, name: str) -> None:
    """Check the schema of each part file; a plain read looks at one and fills gaps in others with NULL.

    Tasks read the footers. Spark then opens only the parts that seem to differ, which decides; on a file
    system that Arrow can't open, these are all parts.
    """
    parts = spark.read.parquet(source_path(source_dir, name)).inputFiles()
    if len(parts) < 2:
        return
    tasks = min(len(parts), 4 * spark.sparkContext.defaultParallelism)
    paths = spark.createDataFrame([(part,) for part in parts], "part string").repartition(tasks)
    for row in paths.mapInArrow(_unlike(name), "part string").toLocalIterator():
        check_schema(f"{name} ({row.part})", spark.read.parquet(row.part), name)


class Sources:
    """Lazily loaded, typed source tables of one folder.

    Attribute access (``src.gl_lines``) returns the checked DataFrame; each
    table is opened at most once per instance, so a composed job reuses the
    same scan node and Spark can reuse its exchanges.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise KeyError(f"unknown source table {name}")
        if name not in self._cache:
            self._cache[name] = load_source(self.spark, self.source_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

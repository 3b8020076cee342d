"""Typed scans of the stored tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Scans use the declared schemas, so column pruning and filter pushdown reach the
Parquet reader and nothing is inferred at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roostline import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Scan one stored table with its declared schema."""
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    max_bytes: int | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Open one stored table as a streaming source with its declared schema; ``max_bytes`` bounds the files of a micro-batch."""
    reader = spark.readStream.schema(schema or schemas.TABLES[name])
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(stream_pattern(root, name))


def stream_pattern(root: str, name: str) -> str:
    """A glob for a table's files, whether it is stored as one file or as a folder of parts.

    File stream sources list a folder or a glob; a bare file path is not accepted.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).telemetry``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

"""Export the validated fact tables to a relational database and read them back.

Writes go through Spark's JDBC sink in batched inserts, one connection per
partition; reads are split into parallel range queries on the time column.
The database and its driver jar are provided by the user.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10_000,
                partitions: int | None = None, properties: dict[str, str] | None = None) -> None:
    """Insert ``df`` into ``table`` in batches; ``partitions`` caps concurrent connections."""
    out = df.coalesce(partitions) if partitions else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


def read_table(spark: SparkSession, url: str, table: str, column: str | None = None,
               lower: datetime | int | None = None, upper: datetime | int | None = None, partitions: int = 8,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table``; with a column and bounds, as ``partitions`` parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if column is not None and lower is not None and upper is not None:
        reader = (
            reader.option("partitionColumn", column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", partitions)
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def export_validated(tables: dict[str, DataFrame], url: str, prefix: str = "", **kwargs) -> None:
    """Write each validated fact table to ``<prefix><name>``."""
    for name, df in tables.items():
        write_table(df, url, f"{prefix}{name}", **kwargs)

"""Random shards of a corpus by a two-pass external shuffle.

The first pass scatters the rows: seeded hashes of the key choose a shard and,
within it, a bucket small enough for the memory of one task. The second pass
shuffles each bucket by itself (``shuffle`` is a Fisher-Yates shuffle) and lays
the buckets of a shard end to end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ShardingParams:
    """Number of shards, seed of all hashes and shuffles, and the intended text bytes of a bucket."""

    shards: int = 40
    seed: int = 17
    bucket_bytes: int = 4 << 20


def _weight(key: Column, shard: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), shard, key)


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard with the highest hash for ``key``; one more shard can only win rows, not move others."""
    weights = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(_weight(key, s, seed).alias("weight"), s.alias("shard")))
    return F.array_max(weights)["shard"]


def into_shards(rows: DataFrame, key: str, size: Column, params: ShardingParams = ShardingParams()) -> DataFrame:
    """Return all columns of ``rows`` with ``shard``, ``grown_shard`` and ``slot``.

    The key and the number of shards alone decide the shard; ``grown_shard``
    is the shard if there were one more. Slots run from 0 without gaps in each
    shard. ``size`` gives the bytes of a row and decides only how many buckets
    there are. Rows that repeat a key share its bucket, null keys count as one
    key, and columns that already bear one of the three names are replaced.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    buckets = int(total // (params.shards * params.bucket_bytes)) + 1
    place = {
        "shard": shard_of(F.col(key), params.shards, params.seed),
        "bucket": F.pmod(F.xxhash64(F.lit(params.seed + 1), key), F.lit(buckets)).cast("int"),
    }
    counts = rows.select(key).select(*[c.alias(n) for n, c in place.items()]).groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))

    records = rows.select(F.struct(key, F.struct("*").alias("row")).alias("record"), *[c.alias(n) for n, c in place.items()])
    filled = records.repartition("shard", "bucket").groupBy("shard", "bucket").agg(F.array_sort(F.collect_list("record")).alias("records"))
    shuffled = filled.join(offsets, ["shard", "bucket"]).select("shard", "offset", F.posexplode(F.shuffle("records", params.seed)).alias("at", "record"))
    added = F.lit(params.shards)
    won = _weight(F.col("record")[key], added, params.seed) > _weight(F.col("record")[key], F.col("shard"), params.seed)
    names = ("shard", "grown_shard", "slot")
    return shuffled.select(
        *[F.col("record.row").getField(c).alias(c) for c in rows.columns if c not in names],
        "shard",
        F.when(won, added).otherwise(F.col("shard")).alias("grown_shard"),
        (F.col("offset") + F.col("at")).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard at ``path``, which must not exist; within a file, rows are in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.option("compression", "zstd").partitionBy("shard").parquet(path)

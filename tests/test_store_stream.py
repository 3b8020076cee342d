import glob
import os
from datetime import timedelta

import pytest
from helpers import coops as coop_table
from helpers import ts
from pyspark.sql import Window
from pyspark.sql import functions as F

from roostline import schemas
from roostline.functions.time import floor_to, minus
from roostline.operators import alerts, decode, validate
from roostline.plans import ingest, maintenance
from roostline.sources import store
from roostline.sources.tables import Tables


def test_append_is_idempotent_per_batch(spark, sf001, scratch):
    t = Tables(spark, sf001)
    target = ingest.CheckedStore(f"{scratch}/store")
    ingest.append_telemetry(t.telemetry, t.coops, target, "b1")
    n1 = target.accepted(spark, ingest.STORED_TELEMETRY).count()
    ingest.append_telemetry(t.telemetry, t.coops, target, "b1")
    again = target.accepted(spark, ingest.STORED_TELEMETRY)
    assert again.count() == n1 == validate.valid_telemetry(t.telemetry, t.coops).count()
    quarantined = target.quarantined(spark, ingest.STORED_TELEMETRY)
    assert quarantined.where(F.size("reasons") == 0).count() == 0
    assert n1 + quarantined.count() == t.telemetry.count()
    assert again.drop("date").exceptAll(validate.valid_telemetry(t.telemetry, t.coops)).count() == 0


def test_cold_compact_keeps_every_row(spark, sf001, scratch):
    t = Tables(spark, sf001).telemetry
    maintenance.compact_cold_days(t, f"{scratch}/cold", "2026-12-31 00:00:00", "7 days")
    cold = spark.read.parquet(f"{scratch}/cold").drop("date")
    cutoff = floor_to(minus("2026-12-31 00:00:00", "7 days"), "1 day")
    untouched = t.where(F.col("time") >= F.lit(cutoff))
    assert cold.select(*t.columns).unionByName(untouched).exceptAll(t).count() == 0
    assert t.exceptAll(cold.select(*t.columns).unionByName(untouched)).count() == 0


def test_purge_plus_orphans_equal_input(spark, sf001, scratch):
    tb = Tables(spark, sf001)
    maintenance.purge_removed_coops(tb.telemetry, tb.coops, f"{scratch}/purged")
    purged = spark.read.schema(schemas.TELEMETRY).parquet(f"{scratch}/purged")
    orphans = validate.orphan_check({"telemetry": tb.telemetry}, tb.coops).agg(F.sum("orphan_rows")).first()[0]
    assert purged.count() + orphans == tb.telemetry.count()


def _split_into_files(df, folder, parts):
    # Arrival order by seq, written as several files so a stream sees several batches.
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("seq")))
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")


def arrivals(spark, folder, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part{i:02d}")
    return lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/part*")


def test_a_rerun_moves_rows_between_accepted_and_quarantined(spark, scratch):
    rows = spark.createDataFrame([(1, ts("2026-12-02 00:00:00"), 1, 20.0, 50.0, None), (2, ts("2026-12-03 00:00:00"), 9, 20.0, 50.0, None)], schemas.TELEMETRY)
    target = ingest.CheckedStore(f"{scratch}/store")
    for known, accepted in (([1], {1}), ([9], {2}), ([1, 9], {1, 2})):
        houses = coop_table(spark, [(i, f"House {i}", "cage", 10, None) for i in known])
        ingest.append_telemetry(rows, houses, target, "same batch")
        found = target.everything(spark, ingest.STORED_TELEMETRY).collect()
        assert sorted(r.seq for r in found) == [1, 2]
        assert {r.seq for r in found if r.outcome == "accepted"} == accepted == {r.seq for r in found if not r.reasons}


def test_partitioned_writes_make_few_files(spark, scratch):
    start = ts("2026-12-01 00:00:00")
    rows = [(i, start + timedelta(hours=i % 96), 1, 20.0, 50.0, None) for i in range(2000)]
    facts = spark.createDataFrame(rows, schemas.TELEMETRY).repartition(16)
    ingest.append_telemetry(facts, coop_table(spark), ingest.CheckedStore(f"{scratch}/store"), "b")
    files = [os.path.join(d, f) for d, _, names in os.walk(f"{scratch}/store/rows") for f in names if f.endswith(".parquet")]
    assert len({os.path.dirname(f) for f in files}) == 4 and len(files) <= 8


def in_parts(spark, table, folder, key, parts, first):
    """Write ``table`` as ``parts`` files, whole keys together; the ones from ``first`` on are returned as a function that adds them."""
    dealt = table.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))

    def write(numbers):
        for i in numbers:
            dealt.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")

    write(range(first))
    return lambda: write(range(first, parts))

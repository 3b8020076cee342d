from collections import defaultdict

from pyspark.sql import functions as F

from roostline.llm.sharding import ShardingParams, into_shards, write_shards

SCHEMA = "doc_id long, text string, slot string"
PARAMS = ShardingParams(shards=5, bucket_bytes=200)


def sharded(spark, rows, params=PARAMS):
    return into_shards(spark.createDataFrame(rows, SCHEMA), "doc_id", F.octet_length(F.coalesce("text", F.lit(""))), params)


def test_slots_have_no_gaps_and_all_rows_stay(spark):
    rows = [(i, "x" * (i % 40), "old") for i in range(500)] + [(None, None, None), (7, "again", None)]
    slots, texts = defaultdict(list), []
    for r in sharded(spark, rows).collect():
        slots[r.shard].append(r.slot)
        texts.append((r.doc_id, r.text))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(5))
    assert sorted(map(str, texts)) == sorted(str((d, t)) for d, t, _ in rows)


def test_one_more_shard_only_takes_rows(spark):
    rows = [(i, "text", None) for i in range(600)]
    before = {r.doc_id: (r.shard, r.grown_shard) for r in sharded(spark, rows).collect()}
    after = {r.doc_id: r.shard for r in sharded(spark, rows, ShardingParams(shards=6, bucket_bytes=200)).collect()}
    assert all(grown == after[d] and grown in (shard, 5) for d, (shard, grown) in before.items())
    assert 50 < sum(shard == 5 for shard in after.values()) < 150


def test_order_is_shuffled_and_written(spark, scratch):
    found = sharded(spark, [(i, "text", None) for i in range(300)])
    in_order = [r.doc_id for r in found.where("shard = 0").orderBy("slot").collect()]
    assert in_order != sorted(in_order)
    write_shards(found, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == 300


def test_no_rows(spark):
    assert sharded(spark, []).count() == 0

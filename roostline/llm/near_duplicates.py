"""Near-duplicate documents by a join on the coordinates of MinHash signatures.

Each distinct text is posted under every (coordinate, value) pair of its
signature. Two signatures that agree in ``min_matches`` of ``coordinates``
places share at least one of the ``coordinates - min_matches + 1`` rarest
pairs of each (prefix filter), so only those are merged; frequent pairs are
skipped. Documents that meet in a posting list form candidate groups. Inside a
group, collisions are counted for all signatures at once, and the pairs above
the threshold are confirmed on the full shingle sets.

Tables of ids are joined by sorting ("merge"): their files compress so well
that Spark would take them for small and gather them on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostline.llm import words
from roostline.llm.components import connected_components
from roostline.llm.scratch import stored
from roostline.llm.similar_sets import in_blocks, linked_sets, with_texts


@dataclass(frozen=True)
class NearDuplicateParams:
    """What counts as a near duplicate, and how widely candidates are sought.

    With 64 coordinates, a pair at a similarity of 0.85 agrees in fewer than
    40 about once in 100,000 times; at 0.8, twice in 1,000.
    """

    shingle_words: int = 5
    similar_percent: int = 80
    coordinates: int = 64
    min_matches: int = 36


SIGNATURES = "doc_id long, n_shingles long, set_sum long, set_xor long, signature array<long>"


def signatures(docs: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """One row per document: set size, two checksums that equal sets share, and the MinHash signature.

    The low bits of each value hold its coordinate, so a value names its
    (coordinate, value) pair by itself. Texts without words have no signature.
    """
    k, size = params.coordinates, params.shingle_words

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = words.mix(np.arange(1, k + 1, dtype=np.uint64)) | np.uint64(1)
        tags = np.arange(k, dtype=np.uint64)
        mask = ~np.uint64((1 << int(k - 1).bit_length()) - 1)
        for batch in batches:
            rows = []
            for found in words.shingle_sets(batch.column(1), size):
                if len(found) == 0:
                    rows.append((0, 0, 0, None))
                    continue
                lows = np.full(k, np.iinfo(np.uint64).max, dtype=np.uint64)
                for at in range(0, len(found), 4096):
                    np.minimum(lows, (found[at : at + 4096, None] * factors).min(axis=0), out=lows)
                mixed = words.mix(found)
                rows.append((len(found), mixed.sum().view(np.int64), np.bitwise_xor.reduce(found).view(np.int64), ((lows & mask) | tags).view(np.int64)))
            n, total, xor, signed = zip(*rows) if rows else ((), (), (), ())
            columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(total, pa.int64()), pa.array(xor, pa.int64()), pa.array(signed, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_sum", "set_xor", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, SIGNATURES)


def candidate_groups(signed: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """(node, component): signatures that meet in a posting list of their rarest pairs, directly or through others."""
    postings = signed.select("doc_id", F.explode("signature").alias("pair"))
    shared = postings.groupBy("pair").agg(F.count("*").alias("times")).where("times > 1")
    # A pair that no other document has takes a place in the prefix, but has nothing to merge.
    ranked = postings.join(shared, "pair").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("times", "pair"))).alias("pairs"))
    merged = F.size("pairs") - F.lit(params.min_matches) + 1
    lists = stored(ranked.where(merged > 0).select("doc_id", F.explode(F.slice("pairs", 1, merged)["pair"]).alias("pair")), "near_duplicates")
    first = lists.groupBy("pair").agg(F.min("doc_id").alias("first"))
    return connected_components(lists.join(first.hint("merge"), "pair").where("doc_id != first"), "doc_id", "first")


def near_duplicates(docs: DataFrame, params: NearDuplicateParams = NearDuplicateParams()) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept), one row per row of ``docs``.

    Documents are linked when the Jaccard similarity of their shingle sets is
    at least ``similar_percent`` / 100; ``component_id`` is the smallest
    doc_id reachable over links, and ``kept`` marks the document that bears
    it. A null text, or one without words, has the empty set and is linked
    with nothing. Equal sets are linked through one representative. Rows that
    repeat a doc_id share its component; a row without doc_id has none and is
    kept. Other columns are ignored.
    """
    signed = stored(signatures(docs, params), "near_duplicates")
    same_set = ["n_shingles", "set_sum", "set_xor"]
    filled = signed.where("n_shingles > 0")
    # Written before it is joined, so that Spark can split a set that very many documents share.
    classes = stored(filled.groupBy(*same_set).agg(F.min("doc_id").alias("first")), "near_duplicates").hint("merge")
    alone = filled.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "n_shingles", "signature").dropDuplicates(["doc_id"])
    alone = stored(alone, "near_duplicates")

    groups = stored(in_blocks(candidate_groups(alone, params), alone.select("doc_id", "n_shingles")), "near_duplicates")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    links = linked_sets(with_texts(groups, alone, texts), params.shingle_words, params.similar_percent, params.min_matches)
    found = stored(connected_components(links, "doc_id", "first").withColumnRenamed("node", "first"), "near_duplicates")

    component = F.coalesce("component", "first", "doc_id")
    return (
        signed.select("doc_id", *same_set)
        .join(classes, same_set, "left")
        .join(found.hint("merge"), "first", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
    )

"""Exact set similarity inside candidate groups, compared block by block.

A group is cut into chunks of bounded size, and each pair of chunks is one
block, so memory does not depend on the size of a group. A block returns links
that connect the same documents as all of its similar pairs would, at most one
per document, never the pairs themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostline.llm import words

CHUNK_DOCS = 1_000
CHUNK_SHINGLES = 500_000
COLUMNS = 4_096  # shingles per slice of the membership matrix


def in_blocks(groups: DataFrame, sizes: DataFrame) -> DataFrame:
    """Deal the members of each group to blocks: (doc_id, component, left, right).

    ``groups`` has (node, component), ``sizes`` has (doc_id, n_shingles). A
    group of c chunks makes c (c - 1) / 2 blocks, or one block if c is 1.
    """
    members = groups.withColumnRenamed("node", "doc_id").hint("merge").join(sizes, "doc_id")
    chunks = F.greatest(F.ceil(F.count("*") / CHUNK_DOCS), F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES))
    dealt = members.join(members.groupBy("component").agg(chunks.cast("int").alias("chunks")), "component")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int"))
    others = F.when(F.col("chunks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("chunks") - 1), F.col("own")))
    return dealt.withColumn("other", F.explode(others)).select("doc_id", "component", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))


def with_texts(blocks: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the signature and text of each document to its rows of ``blocks``.

    A large group has a row for each document and block. They fill few bytes on
    disk but many in memory, so they are joined by sorting, never broadcast.
    """
    return blocks.hint("merge").join(signed.select("doc_id", "signature"), "doc_id").hint("merge").join(texts, "doc_id")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets, by a product of slices of their membership matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for at in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [at, at + COLUMNS])
        present = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        present[owner[a:b], column[a:b] - at] = 1
        total += present @ present.T
    return total


def reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that can be reached from it."""
    first = np.full(len(linked), -1)
    for i in range(len(linked)):
        edge = np.array([i]) if first[i] < 0 else np.zeros(0, dtype=int)
        first[edge] = i
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & (first < 0))
            first[edge] = i
    return first


def linked_sets(members: DataFrame, shingle_words: int, similar_percent: int, min_matches: int) -> DataFrame:
    """(doc_id, first): links that span the similar documents of each block.

    ``members`` has (component, left, right, doc_id, signature, text). Pairs of
    signatures with at least ``min_matches`` equal values are compared on the
    shingle sets of their whole texts.
    """

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        ids = block.column("doc_id").to_numpy()
        signed = block.column("signature").to_pylist()
        near = reachable(overlaps([np.array(s) for s in signed]) >= min_matches)
        docs, firsts = [], []
        for one, size in zip(*np.unique(near, return_counts=True)):
            if size == 1:
                continue
            rows = np.flatnonzero(near == one)
            texts = block.column("text").take(pa.array(rows)).combine_chunks()
            sets = list(words.shingle_sets(texts, shingle_words))
            n, both = np.array([len(s) for s in sets], dtype=np.float64), overlaps(sets).astype(np.float64)
            found = reachable(100 * both >= similar_percent * (n[:, None] + n - both))
            apart = found != np.arange(len(found))
            docs.append(ids[rows[apart]])
            firsts.append(ids[rows[found[apart]]])
        empty = [np.zeros(0, dtype=np.int64)]
        return pa.table({"doc_id": np.concatenate(docs or empty), "first": np.concatenate(firsts or empty)})

    return members.groupBy("component", "left", "right").applyInArrow(compare, "doc_id long, first long")

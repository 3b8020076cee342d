"""Packing of tokenised documents into training sequences by concatenating and cutting.

All documents are laid end to end. The first pass tokenises them and notes
each one's offset inside its partition; prefix sums over the partitions' totals
turn these into offsets in the whole corpus. The second pass cuts at every
multiple of the sequence length, so only the last sequence can need padding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roostline.llm.scratch import stored

#: How a byte-level vocabulary of this family splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ID_BYTES = 4


@dataclass(frozen=True)
class PackingParams:
    """Sequence length, the id that ends each document, the rank file of the vocabulary and its special token, which has the id after the last rank."""

    length: int = 2048
    end_id: int = 1
    special_token: str = "<|endoftext|>"
    ranks_path: str = field(default_factory=lambda: os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@cache
def _encoding(path: str, special_token: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={special_token: len(ranks)})


def tokenized(docs: DataFrame, params: PackingParams) -> DataFrame:
    """(part, before, doc_id, ids): each document's ids as little-endian 32-bit integers, in the order of its partition.

    ``before`` counts the ids that precede the document in partition ``part``.
    The special token's name in a text stands for its id.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, before = _encoding(params.ranks_path, params.special_token), TaskContext.get().partitionId(), 0
        end = np.array([params.end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                piece = batch.slice(at, 256)
                ids = [encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes() + end for text in piece.column(1).to_pylist()]
                sizes = np.array([len(i) // ID_BYTES for i in ids], dtype=np.int64)
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                columns = [pa.array(np.full(len(ids), part, dtype=np.int32)), pa.array(starts), piece.column(0), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "before", "doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "part int, before long, doc_id long, ids binary")


def pack(docs: DataFrame, params: PackingParams | None = None) -> DataFrame:
    """Return one row per piece: (doc_id, start, length, doc_tokens, sequence_id, offset, ids).

    ``start`` counts the document's ids before the piece, ``offset`` those of
    the sequence before it; ``ids`` holds the piece's ids as little-endian
    32-bit integers. Every id lies in exactly one piece, and every sequence but
    the last is full. A null or empty text is its end id alone. Repeated rows
    are packed as often as they occur, and other columns are ignored.
    """
    params = params or PackingParams()
    length = params.length
    written = stored(tokenized(docs, params), "packing").withColumn("doc_tokens", (F.octet_length("ids") / ID_BYTES).cast("long"))
    totals = written.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # two numbers per partition: small enough for one task and a broadcast
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))

    placed = written.join(F.broadcast(bases), "part").withColumn("first", F.col("base") + F.col("before"))
    last = F.col("first") + F.col("doc_tokens") - 1
    windows = F.sequence(F.floor(F.col("first") / length), F.floor(last / length))
    begin = F.greatest(F.col("first"), F.col("sequence_id") * length)
    end = F.least(F.col("first") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * length)
    return (
        placed.withColumn("sequence_id", F.explode(windows))
        .select("doc_id", (begin - F.col("first")).alias("start"), (end - begin).alias("length"), "doc_tokens", "sequence_id", (begin - F.col("sequence_id") * length).alias("offset"), "ids")
        .withColumn("ids", F.expr(f"substring(ids, cast(start * {ID_BYTES} + 1 as int), cast(length * {ID_BYTES} as int))"))
    )

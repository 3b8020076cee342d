"""From raw documents to packed training sequences, in stages that each read what the one before has written.

Every stage keeps the columns of its input. Rows that repeat a doc_id are one
document and stay or go together; a row without doc_id cannot be told apart
from others, so no stage removes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roostline.llm.contamination import find_leaks
from roostline.llm.jobs import corpus_table
from roostline.llm.language import UNDETERMINED, identify_languages, learn_profiles
from roostline.llm.near_duplicates import near_duplicates
from roostline.llm.packing import pack
from roostline.llm.scratch import stored
from roostline.llm.secrets import find_secrets, redacted


def without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among ``removed``."""
    return docs.join(removed.select("doc_id").distinct(), "doc_id", "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents without a recognisable language; if no label teaches any, only null texts and texts without a letter."""
    profiles = stored(learn_profiles(docs), "profiles")
    if profiles.isEmpty():
        return without(docs, docs.where(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))))
    found = identify_languages(docs, profiles)
    return without(docs, found.where(F.col("lang_pred") == UNDETERMINED))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest doc_id of each group of near duplicates."""
    return without(docs, near_duplicates(docs).where("not kept"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold an item of ``benchmark``."""
    return without(docs, find_leaks(docs, corpus_table(spark, sf_dir, "benchmark")))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark in the text, and bring ``n_chars`` in line with it."""
    others = [c for c in docs.columns if c != "text"]
    found = find_secrets(docs.select(F.struct(*others).alias("document"), "text"), keep_text=True)
    clean = found.withColumn("clean", redacted(F.col("text"), F.col("secrets")))
    changed = {"text": F.col("clean"), "n_chars": F.when(F.size("secrets") > 0, F.length("clean").cast("long")).otherwise(F.col("document")["n_chars"])}
    return clean.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all documents and pack them into training sequences."""
    return pack(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark_leaks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

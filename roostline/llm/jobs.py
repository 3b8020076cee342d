"""Corpus jobs over a table folder: each takes (spark, root) and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roostline.llm.contamination import find_leaks
from roostline.llm.language import identify_languages, learn_profiles
from roostline.llm.licenses import find_licenses
from roostline.llm.near_duplicates import NearDuplicateParams, near_duplicates
from roostline.llm.packing import pack
from roostline.llm.passages import repeated_passages
from roostline.llm.secrets import as_text, find_secrets
from roostline.llm.scratch import stored
from roostline.llm.sharding import into_shards
from roostline.llm.spelling import spelling_variants, word_counts
from roostline.llm.subwords import decode_ids, encode_texts
from roostline.llm.url_filter import ALLOW, BLOCK, Rule, canonical, declared_links, judge_urls
from roostline.sources.tables import table_path

URL_RULES = [
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
]


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the corpus, with the schema that its files declare."""
    return spark.read.parquet(table_path(root, name))


def held_out() -> Column:
    """Whether a document is kept from what the language profiles are learned from: a quarter of all, by doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters of ``documents``."""
    docs = corpus_table(spark, root, "documents")
    found = identify_languages(docs, learn_profiles(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their runs of three words, over ``documents``."""
    params = NearDuplicateParams(shingle_words=3, similar_percent=85, min_matches=40)
    return near_duplicates(corpus_table(spark, root, "documents"), params)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` in training sequences of 2048 ids, with a checksum of each piece's ids."""
    pieces = pack(corpus_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each of ``pages`` may be used, by its URL, redirects and canonical links."""
    pages = corpus_table(spark, root, "pages")
    written = pages.select("url", canonical(F.col("url")).alias("target"))
    return judge_urls(pages, declared_links(pages).unionAll(written), URL_RULES)


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` in 40 random shards, with each document's shard, place, size and checksum."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text) + 16
    docs = into_shards(corpus_table(spark, root, "documents"), "doc_id", size)
    columns = [size.cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law")]
    return docs.select("doc_id", *columns, "shard", "slot", "grown_shard")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the texts of ``documents``: counts and a checksum of the known forms, and all spans."""
    found = find_secrets(corpus_table(spark, root, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(as_text(known), 256).alias("base_sha256"), as_text(F.col("secrets")).alias("spans"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which ``documents`` hold which items of ``benchmark``, verbatim or lightly reworded."""
    return find_leaks(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that several ``documents`` hold, with the copy to keep of each."""
    return repeated_passages(corpus_table(spark, root, "documents"))


def source_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences of every one of ``source_files``, by the catalogue ``licence_texts``."""
    return find_licenses(corpus_table(spark, root, "source_files"), corpus_table(spark, root, "licence_texts"))


def subword_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` encoded in subwords and decoded again, with a checksum of the ids and of the decoded text."""
    encoded = encode_texts(corpus_table(spark, root, "documents"))
    counted = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode_ids(counted).select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def spelling_groups(docs: DataFrame) -> DataFrame:
    """The words of at least seven letters in all texts of ``docs``, each with the frequent word it is a variant of."""
    return spelling_variants(stored(word_counts(docs), "words"))

"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent runs of one to three characters
in order of frequency. A document gets the language whose profile its own most
frequent runs are least out of place in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
SLICE_CHARS = 1 << 18
GAP = 1
HASH_RANGE = 1 << 30


@dataclass(frozen=True)
class LanguageParams:
    """Length of the profiles, and how many labelled documents, to within chance, each language is learned from at most."""

    profile_grams: int = 400
    documents_per_language: int = 5_000


@cache
def _letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of one to three characters of a text, and how often each occurs.

    Letters are lower-cased; all else counts as one kind of gap, which may only
    begin or end a run. A run is the number whose 21-bit digits are its code
    points, with 1 for a gap.
    """
    text = text.lower()
    grams, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for at in range(0, len(text), SLICE_CHARS):
        piece = (text[at - 1] if at else " ") + text[at : at + SLICE_CHARS + 1] + (" " if at + SLICE_CHARS >= len(text) else "")
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
        letters = _letters()[codes]
        codes[~letters] = GAP
        here = np.flatnonzero(letters[1:-1]) + 1  # each run is counted where its middle, or last, letter is
        before, own, after = codes[here - 1], codes[here], codes[here + 1]
        pairs = before << 21 | own
        ends = own[after == GAP] << 21 | GAP
        found, n = np.unique(np.concatenate([own, pairs, ends, pairs << 21 | after]), return_counts=True)
        if len(grams):
            found, place = np.unique(np.concatenate([grams, found]), return_inverse=True)
            n = np.bincount(place, weights=np.concatenate([counts, n])).astype(np.int64)
        grams, counts = found, n
    return grams, counts


def learn_profiles(labelled: DataFrame, params: LanguageParams = LanguageParams()) -> DataFrame:
    """(lang, gram, place): the most frequent runs of each language, from place 0.

    ``labelled`` has doc_id, text and lang; rows without text or lang teach
    nothing. Of a language with more than ``documents_per_language`` documents,
    that share is taken whose hashes of doc_id are lowest, which favours no
    source or age.
    """
    named = labelled.where("text is not null and lang is not null")
    sizes = named.groupBy("lang").agg(F.count("*").alias("documents"))
    share = F.lit(params.documents_per_language) / F.col("documents")
    # A share of the hash range, so that no language has to be sorted in one place; sizes has one row per language.
    chosen = named.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(HASH_RANGE)) < share * HASH_RANGE)
    texts = chosen.select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams, counts = gram_counts(text)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "times": counts})

    counted = texts.mapInArrow(count, "lang string, gram long, times long")
    totals = counted.groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    return totals.withColumn("nth", place).where(F.col("nth") <= params.profile_grams).select("lang", "gram", (F.col("nth") - 1).alias("place"))


class Profiles:
    """The profiles of all languages as one table of places, which tasks can share."""

    def __init__(self, rows: list, params: LanguageParams) -> None:
        self.langs = sorted({row.lang for row in rows})
        self.length = params.profile_grams
        self.grams = np.unique(np.array([row.gram for row in rows], dtype=np.int64))
        self.places = np.full((len(self.grams) + 1, len(self.langs)), -1, dtype=np.int64)
        column = {lang: i for i, lang in enumerate(self.langs)}
        for row in rows:
            self.places[np.searchsorted(self.grams, row.gram), column[row.lang]] = row.place

    def classify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its closeness, from 0 (no run in common) to 1 (the same order)."""
        grams, counts = gram_counts(text or "")
        if not len(grams) or not self.langs:
            return UNDETERMINED, 0.0
        top = grams[np.argsort(-counts, kind="stable")[: self.length]]
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        places = self.places[at]
        apart = np.where(places < 0, self.length, np.abs(places - np.arange(len(top))[:, None]))
        distance = apart.sum(axis=0) / (self.length * len(top))
        best = int(distance.argmin())
        return self.langs[best], float(1 - distance[best])


def identify_languages(docs: DataFrame, profiles: DataFrame, params: LanguageParams = LanguageParams()) -> DataFrame:
    """Return (doc_id, lang_pred, score), one row per row of ``docs``, from doc_id and the whole text only.

    A null text, or one without a letter, is ``und`` with score 0, and so is
    every text if there are no profiles. Between equally near languages the
    first by name wins. The profiles are sent to every task; their size is
    the number of languages times ``profile_grams``.
    """
    shared = Profiles(profiles.collect(), params)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = [shared.classify(text.as_py()) for text in batch.column(1)]
            langs, scores = pa.array([n[0] for n in named], pa.string()), pa.array([n[1] for n in named], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), langs, scores], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(classify, "doc_id long, lang_pred string, score double")

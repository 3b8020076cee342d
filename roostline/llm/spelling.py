"""Spelling variants: words that differ by one character from a far more frequent one.

A word's letter counts change by at most one in two letters when one character
is inserted, deleted or replaced, so the squared distance of two near words'
counts is one or two. Blocked NumPy products give these distances for whole
blocks of words at once, and only pairs at most two apart are compared letter
by letter.

Blocks hold words of adjacent lengths. They are made small by the counts of
letter groups: a word stands in the block of its own group counts, and in one
block for each group with one letter less. Two near words then meet in exactly
one block, and its size follows the number of words that look alike, not the
vocabulary. A crowded block is cut into parts that are compared in pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostline.llm.scratch import stored

#: A word is a longest run of these letters; only A-Z are lower-cased.
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTER_GROUPS = 16
WHOLE = -1  # stands for "no letter less"
PART_LETTERS = 1 << 15
PRODUCT_ROWS = 768
COMPARED_LETTERS = 1 << 22
LINKS = "word string, near string, near_n long"


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): how often each word of at least ``min_length`` letters occurs in ``text``, if ``min_count`` times or more."""
    lowered = F.translate(F.col("text").cast("string"), UPPER, LOWER)
    words = docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _blocks(words: DataFrame) -> DataFrame:
    """(block, less, word, n): each word in the blocks where its near words stand; ``less`` names the group with one letter less.

    A block is named by the sum of a hash for each letter's group, so taking a
    letter away is a subtraction. Sums stay below 2**52.
    """
    space = 1 << 52

    def value(group: Column) -> Column:
        return F.pmod(F.xxhash64(group), F.lit(space))

    letters = F.filter(F.split("word", ""), lambda c: c != "")
    group = F.transform(letters, lambda c: F.pmod(F.ascii(c), F.lit(LETTER_GROUPS)))
    home = F.aggregate(group, F.lit(0).cast("long"), lambda total, g: F.pmod(total + value(g), F.lit(space)))
    placed = words.select("word", "n", home.alias("home"), F.explode(F.array_append(F.array_distinct(group), F.lit(WHOLE))).alias("less"))
    less = F.when(F.col("less") == WHOLE, F.lit(0)).otherwise(value(F.col("less")))
    return placed.select(F.pmod(F.col("home") - less, F.lit(space)).alias("block"), "less", "word", "n")


def _compared_parts(rows: DataFrame) -> DataFrame:
    """Add the parts of a crowded block that a row takes part in comparing: ``part`` is its own, ``first`` and ``second`` the pair.

    A block of ordinary size has one part. A part holds a bounded number of
    letters, so neither many nor very long words fill a task's memory.
    """
    letters = rows.groupBy("block").agg(F.sum(F.length("word") + 1).alias("letters"), F.count(F.lit(1)).alias("words")).where("words > 1")
    parts = letters.select("block", F.ceil(F.col("letters") / PART_LETTERS).cast("int").alias("parts"))
    dealt = rows.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    other = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return other.select("block", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"), "part", "less", "word", "n")


def _one_edit_apart(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether different words ``a`` and ``b`` share all but one letter of the longer, counting from both ends."""
    a, b = np.where(lengths[a] <= lengths[b], a, b), np.where(lengths[a] <= lengths[b], b, a)
    width = lengths[a]
    begin = np.cumsum(width) - width
    at = np.arange(width.sum()) - np.repeat(begin, width)
    whole = np.repeat(width, width)
    shared = np.zeros(len(a), dtype=np.int64)
    for step, one, other in ((1, starts[a], starts[b]), (-1, starts[a] + lengths[a] - 1, starts[b] + lengths[b] - 1)):
        equal = letters[np.repeat(one, width) + step * at] == letters[np.repeat(other, width) + step * at]
        shared += np.minimum.reduceat(np.where(equal, whole, at), begin)
    return shared >= lengths[b] - 1


def _near_pairs(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of near words in ``rows``, which hold whole comparisons one after another."""
    run, part, less = (rows.column(name).to_numpy() for name in ("run", "part", "less"))
    crossing = (rows.column("first").to_numpy() != rows.column("second").to_numpy())
    words = rows.column("word").to_pylist()
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(lengths) - lengths
    letters = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8)
    counts = np.bincount(np.repeat(np.arange(len(words)), lengths) * 256 + letters, minlength=len(words) * 256).reshape(-1, 256)
    counts = counts[:, counts.any(axis=0)].astype(np.float32 if lengths.max() < 4096 else np.float64)
    norms = (counts * counts).sum(axis=1)
    ends = np.searchsorted(run, run, side="right")
    for at in range(0, len(words), PRODUCT_ROWS):
        stop = min(at + PRODUCT_ROWS, len(words))
        block, others = slice(at, stop), slice(at, ends[stop - 1])
        distances = norms[block, None] + norms[None, others] - 2 * (counts[block] @ counts[others].T)
        a, b = (found + at for found in np.nonzero((distances > 0.5) & (distances < 2.5)))
        meet = (a < b) & (run[a] == run[b]) & ((less[a] != less[b]) | (less[a] == WHOLE)) & (~crossing[a] | (part[a] != part[b]))
        a, b = a[meet], b[meet]
        share = np.cumsum(lengths[a]) // COMPARED_LETTERS
        for cut in np.split(np.arange(len(a)), np.flatnonzero(np.diff(share)) + 1):
            if len(cut):
                near = _one_edit_apart(letters, starts, lengths, a[cut], b[cut])
                yield a[cut][near], b[cut][near]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each run of rows with equal (block, first, second); at most one unfinished run is held over."""
    def links(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for a, b in _near_pairs(rows) if rows.num_rows else ():
            one, other = rows.take(np.concatenate([a, b])), rows.take(np.concatenate([b, a]))
            yield from pa.table([one["word"], other["word"], other["n"]], ["word", "near", "near_n"]).combine_chunks().to_batches()

    rest, runs, last = None, 0, None
    for batch in batches:
        keys = [batch.column(name).to_numpy() for name in ("block", "first", "second")]
        if not batch.num_rows:
            continue
        new = np.append(last != tuple(k[0] for k in keys), np.any([k[1:] != k[:-1] for k in keys], axis=0))
        run = runs + np.cumsum(new)
        runs, last = int(run[-1]), tuple(k[-1] for k in keys)
        rows = pa.Table.from_batches([batch]).append_column("run", pa.array(run))
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        whole = int(np.searchsorted(rows.column("run").to_numpy(), runs))
        yield from links(rows.slice(0, whole))
        rest = rows.slice(whole)
    if rest is not None:
        yield from links(rest)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of distinct ``words`` that differ by one character, in both directions."""
    rows = _compared_parts(stored(_blocks(words), "spelling"))
    keys = ["block", "first", "second"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare, LINKS)


def _roots(forms: DataFrame, ratio: int) -> DataFrame:
    """(word, root): where following ``form`` leads; as each step multiplies n by ``ratio``, few rounds reach every end."""
    most = forms.agg(F.max("form_n")).first()[0] or 1
    steps = int(math.log(most, ratio)) + 1
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):  # the steps covered double with each round
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling")
    return roots


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Group the distinct ``words`` (word, n) by the frequent word that each is a variant of.

    Returns (word, form, root, n, n_near, form_n). ``n_near`` counts the words
    that differ by exactly one inserted, deleted or replaced character. ``form``
    is the most frequent of them, the first in code-point order among equals, if
    it occurs at least ``ratio`` (2 or more) times as often as the word; else
    null. ``root`` is the end of the chain of forms, or the word itself. Words
    consist of ``LETTERS``. An empty table gives an empty table.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("less_n"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less_n") >= ratio * F.col("n")
    form, form_n = F.when(frequent, F.col("best.form")), F.when(frequent, -F.col("best.less_n"))
    grouped = words.join(near, "word", "left").select("word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), form_n.alias("form_n"))
    grouped = stored(grouped, "spelling")
    found = grouped.join(_roots(grouped.where("form is not null"), ratio), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

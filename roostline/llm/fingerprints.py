"""Order-independent document fingerprints that can be updated and compared.

Every paragraph, and every sentence in it, is hashed to a vector of +1 and -1.
A fingerprint is the sum of these vectors over the document. So the order of
paragraphs does not matter, paragraphs can be added or taken away without
reading the rest, and the scalar product of two fingerprints estimates how
many parts the documents share.

A sum is stored as counts of +1, three to an integer, each modulo 2**21.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANE_BITS = 21
LANES = (0, LANE_BITS, 2 * LANE_BITS)
LANE = (1 << LANE_BITS) - 1
TOPS = sum(1 << at + LANE_BITS - 1 for at in LANES)  # the highest bit of every lane
BELOW_TOPS = sum(LANE << at for at in LANES) - TOPS
HALF = 32  # while parts are counted, an integer holds two counts that can't run over
SEEDS = (1, 2)  # each seed gives 63 coordinates


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """Return the key columns and ``fingerprint``, the number of parts followed by the packed counts.

    ``texts`` has the columns ``keys`` and ``text``; rows with equal keys are
    taken as one document. A null or blank text has no parts and a fingerprint
    of zeros. Texts of any length keep the rules of ``change``. Only rows with equal keys
    can have more than 2**31 parts together; counts that large read as 0.
    """
    text = F.coalesce("text", F.lit(""))
    parts = F.filter(F.concat(F.split(text, "\n"), F.split(text, "[.!?\n]")), lambda part: F.trim(part) != "")
    hashes = [F.when(F.col("part").isNotNull(), F.xxhash64(F.lit(seed), "part")).alias(f"hash{seed}") for seed in SEEDS]
    hashed = texts.select(*keys, F.explode_outer(parts).alias("part")).select(*keys, *hashes)
    both, one = (1 << HALF) + 1, 1  # the last pair would take in the sign, so it holds one bit
    sums = [
        F.try_sum(F.shiftrightunsigned(f"hash{seed}", bit).bitwiseAND(both if bit < HALF - 1 else one)).alias(f"sum{seed}_{bit}")
        for seed in SEEDS
        for bit in range(HALF)
    ]
    counted = hashed.groupBy(*keys).agg(F.count(f"hash{SEEDS[0]}").alias("parts"), *sums)

    def packed(seed: int, shift: int) -> Column:
        bits = [shift + at for at in LANES]
        counts = [F.shiftrightunsigned(f"sum{seed}_{bit % HALF}", bit // HALF * HALF).bitwiseAND(LANE) for bit in bits]
        return F.coalesce(reduce(Column.__add__, [F.shiftleft(count, at) for count, at in zip(counts, LANES)]), F.lit(0))

    return counted.select(*keys, F.array("parts", *[packed(seed, shift) for seed in SEEDS for shift in range(LANE_BITS)]).alias("fingerprint"))


def _plus(x: Column, y: Column) -> Column:
    """Sum of two packed integers, lane by lane and modulo 2**21: the highest bits are added without a carry."""
    return (x.bitwiseAND(BELOW_TOPS) + y.bitwiseAND(BELOW_TOPS)).bitwiseXOR(x.bitwiseXOR(y).bitwiseAND(TOPS))


def _minus(x: Column, y: Column) -> Column:
    """Difference of two packed integers, lane by lane and modulo 2**21."""
    return (x.bitwiseOR(TOPS) - y.bitwiseAND(BELOW_TOPS)).bitwiseXOR(x.bitwiseXOR(y).bitwiseXOR(F.lit(TOPS)).bitwiseAND(TOPS))


def change(fingerprint: Column, added: Column, removed: Column) -> Column:
    """The fingerprint after the paragraphs behind ``added`` came in and those behind ``removed`` went."""
    size = len(SEEDS) * LANE_BITS
    counts, more, fewer = (F.slice(x, 2, size) for x in (fingerprint, added, removed))
    parts = fingerprint[0] + added[0] - removed[0]
    return F.concat(F.array(parts), F.zip_with(F.zip_with(counts, more, _plus), fewer, _minus))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 per integer."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def _product(one: Column, other: Column) -> Column:
    """Scalar product of two fingerprints, each coordinate being twice its count of +1 less the number of parts.

    A coordinate is known modulo 2**22 and taken as the value nearest to 0.
    """

    def coordinate(packed: Column, parts: Column, lane: int) -> Column:
        double = F.shiftrightunsigned(packed, lane).bitwiseAND(LANE) * 2
        return (double - parts + (1 << LANE_BITS)).bitwiseAND(2 * LANE + 1).cast("double") - (1 << LANE_BITS)

    def term(x: Column, y: Column) -> Column:
        return reduce(Column.__add__, [coordinate(x, one[0], lane) * coordinate(y, other[0], lane) for lane in LANES])

    size = len(SEEDS) * LANE_BITS
    return F.aggregate(F.zip_with(F.slice(one, 2, size), F.slice(other, 2, size), term), F.lit(0.0), lambda total, x: total + x)


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of parts in common, from 0 to 1; equal fingerprints give 1.

    The standard error is about 0.09 for unrelated documents.
    """
    share = 2 * _product(one, other) / (_product(one, one) + _product(other, other))
    return F.when(one == other, 1.0).when((one[0] == 0) | (other[0] == 0), 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)))

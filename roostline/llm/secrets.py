"""Secrets in text: known forms, and strings that look random although nothing names them.

A long unbroken string is assigned the smallest encoding that covers it. Its
chi-squared value and serial correlation must be those of evenly drawn symbols,
which rules out repeated and counted-up strings. Then the same three properties
are held against ordinary writing, each as a log-likelihood ratio: how evenly
the letters of the alphabet occur, how often letters, capitals, digits and signs
change, and how little a letter depends on the one before it. Their sum bounds
the chance that ordinary writing looks like this. The level that it must reach
follows from false-discovery control over the corpus, separately for each class
of length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roostline.llm.scratch import stored

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 12
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
UNBROKEN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: From the smallest to the largest; a string has the first that holds all its characters.
ENCODINGS = (DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER, UPPER, UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER, DIGITS + LOWER + UPPER, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_", UPPER + LOWER + DIGITS + "+/-_")

#: Occurrences of a to z in a thousand letters of writing, averaged over English, German, Spanish and French.
LETTERS_IN_WRITING = (84, 16, 32, 45, 140, 14, 19, 30, 68, 4, 6, 45, 28, 76, 62, 19, 6, 67, 74, 68, 41, 12, 11, 2, 8, 5)
VOWELS = "aeiou"
#: Share of vowels among the letters of writing: of all, after a vowel, and after a consonant.
VOWELS_IN_WRITING, AFTER_VOWEL, AFTER_CONSONANT = 0.40, 0.15, 0.57

CHUNK = 256  # matches whose positions are added up at a time
SPANS = "array<struct<start:int,end:int,match:string>>"


@dataclass(frozen=True)
class RandomnessParams:
    """Levels of the tests: share of false alarms, usual rate of changes in writing, and limits in standard deviations."""

    false_discoveries: float = 0.001
    changes_in_writing: float = 0.15
    limit: float = 4.0


def _matches(text: Column, pattern: str) -> Column:
    """Start, end and string of the leftmost non-overlapping matches, in code points.

    Positions are added up within chunks first, as growing one long array match by match would copy it each time.
    """
    gaps = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    steps = F.filter(gaps, lambda s: s["match"].isNotNull())
    begin = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {SPANS})").alias("spans"))

    def span(start: Column, end: Column, match: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), match.alias("match"))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["match"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span(start, end, step["match"]))).alias("spans"))

    def append(done: Column, chunk: Column) -> Column:
        moved = F.transform(chunk["spans"], lambda s: span(s["start"] + done["at"], s["end"] + done["at"], s["match"]))
        return F.struct((done["at"] + chunk["at"]).alias("at"), F.concat(done["spans"], moved).alias("spans"))

    def in_chunks(steps: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1)), F.lit(CHUNK))
        return F.transform(firsts, lambda first: F.aggregate(F.slice(steps, first, F.lit(CHUNK)), begin, add))

    # The one-element array names the steps, so that they are not searched for again in each chunk.
    chunks = F.flatten(F.transform(F.array(steps), in_chunks))
    return F.aggregate(chunks, begin, append, lambda done: done["spans"])


def _of_kind(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("nth"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _unlike_letters(match: Column) -> Column:
    """Log-likelihood ratio of evenly drawn letters to those of writing; other characters count nothing."""
    gains = [0.0, *(math.log(1000 / 26 / times) for times in LETTERS_IN_WRITING)]
    return _total(F.transform(F.split(F.lower(match), ""), lambda c: F.get(F.array(*map(F.lit, gains)), F.instr(F.lit(LOWER), c))))


def _unlike_pairs(match: Column) -> Column:
    """Log-likelihood ratio of independent letters to writing, where vowels and consonants tend to alternate."""
    sounds = F.translate(F.lower(match), LOWER + DIGITS + "+/_-", "".join("v" if c in VOWELS else "c" for c in LOWER) + "-" * 14)
    gains = {
        "v(?=v)": math.log(VOWELS_IN_WRITING / AFTER_VOWEL),
        "v(?=c)": math.log((1 - VOWELS_IN_WRITING) / (1 - AFTER_VOWEL)),
        "c(?=v)": math.log(VOWELS_IN_WRITING / AFTER_CONSONANT),
        "c(?=c)": math.log((1 - VOWELS_IN_WRITING) / (1 - AFTER_CONSONANT)),
    }
    return reduce(Column.__add__, [gain * F.regexp_count(sounds, F.lit(pair)) for pair, gain in gains.items()])


def _tested(span: Column, params: RandomnessParams) -> Column:
    """The span with its length class and its evidence against ordinary writing, 0 if its symbols aren't evenly drawn."""
    match, n = span["match"], F.length(span["match"]).cast("double")
    alphabet = F.coalesce(*[F.when(F.translate(match, e, "") == "", F.lit(e)) for e in ENCODINGS])
    size = F.length(alphabet)

    counts = F.transform(F.array_distinct(F.split(match, "")), lambda c: n - F.length(F.replace(match, c, F.lit(""))))
    squares = size * _total(F.transform(counts, lambda c: c * c)) / n - n
    spread = 2.0 / (9 * (size - 1))
    uneven = (F.cbrt(squares / (size - 1)) - (1 - spread)) / F.sqrt(spread)  # chi-squared as a standard normal value

    values = F.transform(F.split(match, ""), lambda c: F.instr(alphabet, c).cast("double"))
    middle = (size + 1) / 2.0
    centred = F.transform(values, lambda v: v - middle)
    lagged = F.zip_with(F.slice(centred, F.lit(1), F.size(centred) - 1), F.slice(centred, F.lit(2), F.size(centred) - 1), lambda x, y: x * y)
    serial = _total(lagged) / _total(F.transform(centred, lambda v: v * v)) * F.sqrt(n)

    classes = F.translate(match, LOWER + UPPER + DIGITS + "+/-_", "a" * 26 + "A" * 26 + "0" * 10 + "++++")
    changes = F.length(F.regexp_replace(classes, r"(.)\1*", "x")) - 1
    usual, rate = F.lit(params.changes_in_writing), F.least(changes / (n - 1), F.lit(0.999))
    changing = F.when(rate > usual, (n - 1) * (rate * F.log(rate / usual) + (1 - rate) * F.log((1 - rate) / (1 - usual)))).otherwise(0.0)
    surprise = (changing + _unlike_letters(match) + _unlike_pairs(match)) / math.log(10)
    random = (surprise > 0) & (uneven < params.limit) & (F.abs(serial) < params.limit)
    return F.struct(
        span["start"].alias("start"),
        span["end"].alias("end"),
        F.least(F.floor(F.log2(n)), F.lit(8)).cast("int").alias("band"),
        F.when(random, F.least(F.floor(surprise * 10), F.lit(1000))).otherwise(0).cast("int").alias("evidence"),
    )


def _scanned(docs: DataFrame, params: RandomnessParams) -> DataFrame:
    """Add ``known``, the spans of known forms, and ``unbroken``, the other long strings with their evidence."""
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(_matches(text, ASSIGNED), lambda s: F.length(F.regexp_extract(s["match"], ASSIGNED, 2)) >= ASSIGNED_CHARS)
    known = F.concat(_of_kind(assigned, "assign"), _of_kind(_matches(text, ACCESS_KEY), "access"), _of_kind(_matches(text, HEX), "hex"))
    scanned = docs.withColumn("known", F.array_sort(known)).withColumn("unbroken", _matches(text, UNBROKEN))
    # Strings that hold a key or hexadecimal digits are told by themselves, so only assignments need a look at other spans.
    plain = F.filter("unbroken", lambda s: ~s["match"].rlike(f"{ACCESS_KEY}|{HEX}"))
    assignments = F.filter("known", lambda k: k["kind"] == "assign")
    apart = F.flatten(F.transform(F.array(assignments), lambda known: F.filter(plain, lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))))
    return scanned.withColumn("unbroken", F.transform(apart, lambda s: _tested(s, params)))


def _least_evidence(scanned: DataFrame, params: RandomnessParams) -> Column:
    """For each length class, the weakest evidence (tenths of -log10 p) at which false discoveries stay within their share."""
    each = scanned.select(F.explode("unbroken").alias("s")).groupBy("s.band", "s.evidence").agg(F.count("*").alias("times"))
    # At most 1,001 grades in each of a few classes, so the windows are small however large the corpus.
    at_least = F.sum("times").over(Window.partitionBy("band").orderBy(F.desc("evidence")))
    all_of = F.sum("times").over(Window.partitionBy("band"))
    graded = each.select("band", "evidence", (F.pow(F.lit(10.0), -F.col("evidence") / 10) * all_of <= params.false_discoveries * at_least).alias("enough"))
    rows = graded.where("enough and evidence > 0").groupBy("band").agg(F.min("evidence").alias("evidence")).collect()
    return F.create_map(*[F.lit(x) for row in rows for x in (row.band, row.evidence)]).cast("map<int,int>")


def find_secrets(docs: DataFrame, keep_text: bool = False, params: RandomnessParams = RandomnessParams()) -> DataFrame:
    """Return every row of ``docs`` with ``secrets``, an array of (start, nth, end, kind) in order of start and kind.

    Positions count code points, the end is exclusive. A ``random`` span never
    overlaps one of a known form. A null text has no secrets. Columns named
    ``known``, ``unbroken`` or ``secrets`` are replaced, and the text is left out
    unless ``keep_text`` is set.
    """
    scanned = _scanned(docs.drop("known", "unbroken", "secrets"), params)
    scanned = stored(scanned if keep_text else scanned.drop("text"), "secrets")
    least = _least_evidence(scanned, params)
    random = F.filter("unbroken", lambda s: s["evidence"] >= F.coalesce(F.element_at(least, s["band"]), F.lit(1 << 30)))
    return scanned.withColumn("secrets", F.array_sort(F.concat("known", _of_kind(random, "random")))).drop("known", "unbroken")


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with each run of overlapping spans replaced by ``mask``."""

    def cut(done: Column, s: Column) -> Column:
        gap = F.when(s["start"] >= done["at"], F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["text"], gap).alias("text"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, begin, cut, rest)).otherwise(text)

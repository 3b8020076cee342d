"""Passages that recur across documents, wherever they stand in a text.

Every run of ``paragraph_words`` words is a paragraph. Its MinHash values are
the least hashes of its five-word shingles, one for each band, and paragraphs
that overlap mostly share them, so one posting serves all paragraphs with the
same least shingle. An exact copy of a paragraph always collides with it; one
with a similarity of 0.8 does so in each band with that probability, and a
longer passage has several chances. Colliding paragraphs are aligned on the
shared shingle and compared word by word; where that fails, as after an inserted
or a deleted word, their shingle sets are compared. Overlapping matches of a document
make one passage, and connected passages are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roostline.llm import words
from roostline.llm.components import connected_components
from roostline.llm.scratch import stored

SHINGLE_WORDS = 5
SPLIT_ROWS = 1_000  # collisions with one posting that are compared with its first place in one task
RARE_ROWS = 32  # places of one group that may share a shingle and are all compared with each other
WHOLE = -1  # the split of a group that is not dealt to several tasks


@dataclass(frozen=True)
class PassageParams:
    """Shortest passage in words, MinHash bands, and the least Jaccard similarity of two copies."""

    paragraph_words: int = 50
    bands: int = 2
    similarity: float = 0.8

    @property
    def shingles(self) -> int:
        return self.paragraph_words - SHINGLE_WORDS + 1

    @property
    def least_shared(self) -> int:
        """Shared shingles s of two paragraphs with s / (2 n - s) at the least similarity."""
        return int(np.ceil(2 * self.shingles * self.similarity / (1 + self.similarity) - 1e-9))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _anchors(found: np.ndarray, begins: np.ndarray, params: PassageParams, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the shingles that are the least of some paragraph."""
    most = np.iinfo(np.uint64).max
    if len(found) < params.paragraph_words:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(found) - SHINGLE_WORDS + 1, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        total = total * np.uint64(words.MULTIPLIER) + found[k : k + len(total)]
    total = words.mix(total + np.uint64(band))
    least = _sliding(total, params.shingles, np.minimum)
    inside = np.zeros(len(found) + 1, dtype=bool)  # where a paragraph begins that ends in the same text
    for a, b in zip(begins[:-1], begins[1:]):
        inside[a : max(a, b - params.paragraph_words + 1)] = True
    least = np.where(inside[: len(least)], least, 0)
    edge = np.zeros(params.shingles - 1, dtype=np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), params.shingles, np.maximum) == total)
    at = at[total[at] < most]
    values = total[at]
    # Of a word repeated on and on, one place in each paragraph is enough, and both ends of the run.
    goes_on = (np.diff(at) == 1) & (values[1:] == values[:-1])
    starts, ends = np.concatenate([[True], ~goes_on])[: len(at)], np.concatenate([~goes_on, [True]])[: len(at)]
    since = np.arange(len(at)) - np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))
    kept = ends | (since % params.shingles == 0)
    return at[kept], values[kept]


def _postings(texts: DataFrame, params: PassageParams) -> DataFrame:
    """(value, doc_id, at): the least shingles of all paragraphs."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                piece = batch.slice(low, 1000)
                found, begins = words.word_hashes(piece.column(1))
                for band in range(params.bands):
                    at, values = _anchors(found, begins, params, band)
                    doc = np.searchsorted(begins, at, side="right") - 1
                    yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), piece.column(0).take(pa.array(doc)), pa.array((at - begins[doc]).astype(np.int32))], ["value", "doc_id", "at"])

    return texts.mapInArrow(post, "value long, doc_id long, at int")


def _surroundings(texts: DataFrame, params: PassageParams) -> DataFrame:
    """Replace the text by ``around``, for each wanted place the 16-bit hashes of all words that a paragraph with it can hold."""
    before, after = params.paragraph_words - SHINGLE_WORDS, params.paragraph_words

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, begins = words.word_hashes(batch.column("text"))
            short = np.maximum(found >> np.uint64(48), 1).astype("<u2")
            wanted = batch.column("wanted")
            doc, rows = np.repeat(np.arange(batch.num_rows), wanted.value_lengths().to_numpy()), wanted.flatten()
            place = begins[doc] + rows.field("at").to_numpy()
            for low in range(0, len(place), 10_000):
                some = slice(low, low + 10_000)
                index = place[some, None] + np.arange(-before, after)
                own = (index >= begins[doc[some], None]) & (index < begins[doc[some] + 1, None])
                around = np.where(own, short[np.clip(index, 0, len(short) - 1)], 0).astype("<u2")
                columns = [batch.column("doc_id").take(pa.array(doc[some])), *(rows.field(c).slice(low, 10_000) for c in ("at", "value", "split", "is_first")), pa.array([a.tobytes() for a in around], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "at", "value", "split", "is_first", "around"])

    return texts.mapInArrow(cut, "doc_id long, at int, value long, split int, is_first boolean, around binary")


def _aligned(read: np.ndarray, other: np.ndarray, params: PassageParams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether any paragraphs around the shared shingle match, row by row, and where the first begins and the last ends."""
    inside = ((read != 0) & (other != 0)).T  # both texts reach so far
    same = inside & (read == other).T
    shared = np.cumsum(_sliding(same, SHINGLE_WORDS, np.logical_and), axis=0, dtype=np.int16)
    held = np.vstack([shared[params.shingles - 1 : params.shingles], shared[params.shingles :] - shared[: -params.shingles]]) >= params.least_shared
    held &= inside[: len(held)] & inside[-len(held) :]
    return held.any(axis=0), *_reach(held, params)


def _reach(held: np.ndarray, params: PassageParams) -> tuple[np.ndarray, np.ndarray]:
    """Where the first held paragraph begins and the last one ends; the first axis has one entry per paragraph."""
    return held.argmax(axis=0), len(held) - 1 - held[::-1].argmax(axis=0) + params.paragraph_words


def _shingled(around: np.ndarray) -> np.ndarray:
    """Hashes of the shingles of each row; 0 where one reaches beyond the text."""
    count = around.shape[1] - SHINGLE_WORDS + 1
    total, inside = np.zeros((len(around), count), dtype=np.uint64), np.ones((len(around), count), dtype=bool)
    for k in range(SHINGLE_WORDS):
        total = total * np.uint64(words.MULTIPLIER) + around[:, k : k + count]
        inside &= around[:, k : k + count] != 0
    return np.where(inside, words.mix(total) | np.uint64(1), np.uint64(0))


def _with_company(around: np.ndarray, value: np.ndarray, params: PassageParams) -> np.ndarray:
    """Which rows have a paragraph that may be similar to one of another row with the same value; never misses any.

    A paragraph is out if too many of its shingles stand nowhere else in the group.
    Work and memory grow with the rows, not with their pairs.
    """
    count = around.shape[1] - SHINGLE_WORDS + 1
    bits = np.uint64(64 - int(2 * len(around) * count).bit_length())
    last = np.zeros(1 << (64 - int(bits)), dtype=np.uint32)  # the last shingle that fell into each bucket
    again = np.zeros(len(last), dtype=bool)
    slices = [slice(low, low + 2000) for low in range(0, len(around), 2000)]

    def buckets(s: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = _shingled(around[s])
        bucket = (words.mix(found + value[s, None].view(np.uint64)) >> bits).astype(np.int64)
        return found, bucket, (s.start * count + np.arange(found.size)).reshape(found.shape)

    for s in slices:
        _, bucket, number = buckets(s)
        last[bucket] = number
    for s in slices:
        _, bucket, number = buckets(s)
        again[bucket[last[bucket] != number]] = True
    most = int(params.shingles * (1 - params.similarity) + 1e-9)
    kept = []
    for s in slices:
        found, bucket, _ = buckets(s)
        alone = np.where(found == 0, params.shingles, ~again[bucket]).cumsum(axis=1)
        inside = np.concatenate([alone[:, params.shingles - 1 : params.shingles], alone[:, params.shingles :] - alone[:, : -params.shingles]], axis=1)
        kept.append((inside <= most).any(axis=1))
    return np.concatenate(kept)


def _rare_pairs(around: np.ndarray, value: np.ndarray, params: PassageParams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows (later, earlier) with the same value that share a rare shingle, and which rows may be similar to others without one.

    Two similar paragraphs share a rare shingle, or most shingles of both are frequent ones.
    """
    count = around.shape[1] - SHINGLE_WORDS + 1
    keys, weights = np.empty((len(around), count), dtype=np.uint64), np.empty((len(around), count), dtype=np.float32)
    for s in (slice(low, low + 2000) for low in range(0, len(around), 2000)):
        found = _shingled(around[s])
        keys[s] = np.where(found == 0, 0, words.mix(found + value[s, None].view(np.uint64)) | np.uint64(1))
    keys, flat = keys.ravel(), weights.ravel()
    flat[keys == 0] = params.shingles  # no paragraph reaches beyond the text
    pairs = [np.zeros(0, dtype=np.int64)]
    parts = len(around) // 5000 + 1  # the shingles are counted part by part, to bound the memory
    bounds = [int(k * (1 << 64) / parts) for k in range(parts)] + [(1 << 64) - 1]
    for low, high in zip(bounds[:-1], bounds[1:]):
        place = np.flatnonzero((keys > np.uint64(low)) & (keys <= np.uint64(high)))
        if not len(place):
            continue
        place = place[np.argsort(keys[place], kind="stable")]
        key, row = keys[place], place // count
        fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (row[1:] != row[:-1])])
        repeats = np.diff(np.append(np.flatnonzero(fresh), len(key)))  # how often a row holds each of its shingles
        key, row = key[fresh], row[fresh]
        times = np.diff(np.append(np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])), len(key)))
        times = np.repeat(times, times)
        flat[place] = np.repeat(np.where(times > RARE_ROWS, 0, 1 / repeats), repeats)
        some = (times > 1) & (times <= RARE_ROWS)
        key, row = key[some], row[some]
        for step in range(1, RARE_ROWS):
            same = key[step:] == key[:-step]
            if not same.any():
                break
            pairs.append(np.unique(row[step:][same] * len(around) + row[:-step][same]))
        pairs = [np.unique(np.concatenate(pairs))]
    often = np.zeros(len(around), dtype=bool)
    for s in (slice(low, low + 2000) for low in range(0, len(around), 2000)):
        total = weights[s].cumsum(axis=1)
        rare = np.concatenate([total[:, params.shingles - 1 : params.shingles], total[:, params.shingles :] - total[:, : -params.shingles]], axis=1)
        often[s] = (rare <= params.shingles * (1 - params.similarity) + 1e-2).any(axis=1)
    later, earlier = np.divmod(pairs[0], len(around))
    return later, earlier, often


def _may_be_similar(one: np.ndarray, other: np.ndarray, params: PassageParams) -> np.ndarray:
    """Rows whose shingles stand in the other text often enough for two similar paragraphs; never misses any."""
    rows, buckets = np.arange(len(one))[:, None], [(x >> np.uint64(52)).astype(np.int64) for x in (one, other)]
    tables = [np.zeros((len(one), 1 << 12), dtype=bool) for _ in buckets]
    for table, bucket in zip(tables, buckets):
        table[rows, bucket] = True
    shared = (tables[1][rows, buckets[0]] & (one != 0)).sum(axis=1)
    # A set counts a repeated shingle once; what lies outside a text fills one bucket.
    repeats = np.maximum(*((x != 0).sum(axis=1) - table.sum(axis=1) + (x == 0).any(axis=1) for x, table in zip((one, other), tables)))
    return np.flatnonzero(shared >= params.least_shared - repeats)


def _paragraph_sets(found: np.ndarray, params: PassageParams) -> tuple[np.ndarray, np.ndarray]:
    """Row by row and for each paragraph, which shingles stand in it for the first time, and whether it lies inside the text."""
    count = found.shape[1]
    at, begin = np.arange(count), np.arange(count - params.shingles + 1)[:, None]
    earlier = (found[:, :, None] == found[:, None, :]) & np.tri(count, k=-1, dtype=bool)
    last = (earlier * (at + 1).astype(np.int16)).max(axis=2) - 1  # the nearest equal shingle before each, or -1
    within = (at >= begin) & (at < begin + params.shingles)
    return (within & (last[:, None, :] < begin)).astype(np.float32), ~(within & (found == 0)[:, None, :]).any(axis=2)


def _similar(read: np.ndarray, other: np.ndarray, params: PassageParams) -> tuple[np.ndarray, ...]:
    """The rows with paragraphs around the shared shingle whose sets are similar, and where these begin and end in either text."""
    found = [(np.zeros(0, dtype=np.int64),) * 5]
    for low in range(0, len(read), 1000):
        one, two = _shingled(read[low : low + 1000]), _shingled(other[low : low + 1000])
        possible = _may_be_similar(one, two, params)
        for some in (possible[k : k + 50] for k in range(0, len(possible), 50)):
            (a, a_inside), (b, b_inside) = (_paragraph_sets(x[some], params) for x in (one, two))
            equal = (one[some][:, :, None] == two[some][:, None, :]).astype(np.float32)
            shared = a @ equal @ b.transpose(0, 2, 1)
            sizes = a.sum(axis=2)[:, :, None] + b.sum(axis=2)[:, None, :]
            held = (shared >= params.similarity * (sizes - shared) - 1e-3) & a_inside[:, :, None] & b_inside[:, None, :]
            good = held.any(axis=(1, 2))
            mine, theirs = held[good].any(axis=2).T, held[good].any(axis=1).T
            found.append((low + some[good], *_reach(mine, params), *_reach(theirs, params)))
    return tuple(map(np.concatenate, zip(*found)))


def _matches(around: DataFrame, params: PassageParams) -> DataFrame:
    """(doc_id, at, begin, end, first_id, first_at, begin_drift, end_drift): places whose paragraphs match those of an earlier place with the same shingle.

    The drifts say how much farther from the shared shingle the match begins and ends in the first text.
    Rows come in groups that belong together. Each is compared with its group's
    first place. Those that do not match it are compared with each other where they
    share a rare shingle; if they hold mostly frequent ones, with the first of
    themselves, and so on, as one shingle can stand in several passages. Of a
    group dealt to several splits, the places that do not match the first are
    returned with their ``value`` and ``around``, to be compared with each other.
    """
    width = 2 * params.paragraph_words - SHINGLE_WORDS
    schema = "doc_id long, at int, begin int, end int, first_id long, first_at int, begin_drift byte, end_drift byte, value long, around binary"

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        ids, at, value, split = (table.column(c).to_numpy() for c in ("doc_id", "at", "value", "split"))
        read = np.frombuffer(b"".join(table.column("around").to_pylist()), dtype="<u2").reshape(-1, width)

        def linked(row: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, pa.RecordBatch]:
            """Which rows match the other given for each, and these matches."""
            slices = [slice(low, low + 4000) for low in range(0, len(row), 4000)]
            good, begin, end = map(np.concatenate, zip(*(_aligned(read[row[s]], read[first[s]], params) for s in slices)))
            drift = np.zeros((2, len(row)), dtype=np.int8)
            apart = np.flatnonzero(~good)
            for s in (apart[low : low + 4000] for low in range(0, len(apart), 4000)):
                also, *spans = _similar(read[row[s]], read[first[s]], params)
                also = s[also]
                good[also], begin[also], end[also] = True, spans[0], spans[1]
                drift[:, also] = spans[2] - spans[0], spans[3] - spans[1]
            row, first = row[good], first[good]
            offset = at[row] - (params.paragraph_words - SHINGLE_WORDS)
            nothing = {"value": pa.nulls(len(row), pa.int64()), "around": pa.nulls(len(row), pa.binary())}
            return good, pa.RecordBatch.from_pydict({"doc_id": ids[row], "at": at[row], "begin": (offset + begin[good]).astype(np.int32), "end": (offset + end[good]).astype(np.int32), "first_id": ids[first], "first_at": at[first], "begin_drift": drift[0, good], "end_drift": drift[1, good]} | nothing)

        left = np.flatnonzero((split != WHOLE) | _with_company(read, value, params))
        first_round = True
        while True:
            new = np.ones(len(left), dtype=bool)
            new[1:] = (value[left[1:]] != value[left[:-1]]) | (split[left[1:]] != split[left[:-1]])
            leader = left[np.maximum.accumulate(np.where(new, np.arange(len(left)), 0))]
            left, leader = left[~new], leader[~new]
            if not len(left):
                break
            good, batch = linked(left, leader)
            yield batch
            left = left[~good]
            if first_round and len(left):
                first_round = False
                later = pa.array(left[split[left] != WHOLE])
                if len(later):
                    none = {f.name: pa.nulls(len(later), f.type) for f in batch.schema if f.name not in table.column_names}
                    rest = table.take(later)
                    yield from pa.table({f.name: none[f.name] if f.name in none else rest[f.name] for f in batch.schema}).to_batches()
                left = left[split[left] == WHOLE]
                if len(left):
                    row, first, often = _rare_pairs(read[left], value[left], params)
                    for low in range(0, len(row), 100_000):
                        yield linked(left[row[low : low + 100_000]], left[first[low : low + 100_000]])[1]
                    left = left[often]

    def by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            value, split = batch.column("value").to_numpy(), batch.column("split").to_numpy()
            changes = np.flatnonzero((value != value[-1:]) | (split != split[-1:]))
            whole = int(changes[-1]) + 1 if len(changes) else 0  # the last group may go on in the next batch
            if whole or held and (held[-1].column("value")[-1].as_py(), held[-1].column("split")[-1].as_py()) != (value[0], split[0]):
                yield from compare(pa.Table.from_batches([*held, batch.slice(0, whole)]))
                held = []
            held.append(batch.slice(whole))
        if held:
            yield from compare(pa.Table.from_batches(held))

    return around.mapInArrow(by_group, schema)


def repeated_passages(docs: DataFrame, params: PassageParams = PassageParams()) -> DataFrame:
    """Return (doc_id, begin, end, first_id, first_begin, kept), one row per passage that another document also has.

    Positions count the words of a text, the end is exclusive. Copies of a
    passage are connected; ``first_id`` and ``first_begin`` name the one with the
    lowest doc_id, which is ``kept``, and the others can be removed. Null texts,
    texts shorter than a paragraph, and repeats inside one document give no row.
    Rows that repeat a doc_id count as one document; null ids and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null and text is not null")
    # Dealt by value once, for the groups and for the join with them.
    postings = stored(_postings(texts, params), "passages").repartition("value")
    # The first place of the first document is what all others are compared with, also those of the same document.
    groups = postings.groupBy("value").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last_id"), F.count("*").alias("times")).where("first.doc_id < last_id")
    groups = groups.select("value", "first", F.ceil(F.col("times") / SPLIT_ROWS).cast("int").alias("splits"))
    leading = groups.select("first.doc_id", "first.at", "value", F.explode(F.when(F.col("splits") == 1, F.array(F.lit(WHOLE))).otherwise(F.sequence(F.lit(0), F.col("splits") - 1))).alias("split"), F.lit(True).alias("is_first"))
    colliding = postings.join(groups, "value").where("doc_id != first.doc_id or at != first.at")
    dealt = F.when(F.col("splits") == 1, WHOLE).otherwise(F.pmod(F.xxhash64("doc_id", "at"), F.col("splits")).cast("int"))
    others = colliding.select("doc_id", "at", "value", dealt.alias("split"), F.lit(False).alias("is_first"))
    wanted = leading.unionAll(others).groupBy("doc_id").agg(F.collect_list(F.struct("at", "value", "split", "is_first")).alias("wanted"))

    around = _surroundings(texts.join(wanted, "doc_id"), params)
    # Descending, as true comes after false.
    placed = around.repartition("value", "split").sortWithinPartitions("value", "split", F.desc("is_first"), "doc_id", "at")
    compared = stored(_matches(placed, params), "passages")
    # What does not match the first place of a large group meets again, whatever split it was in.
    rest = compared.where("around is not null").select("doc_id", "at", "value", F.lit(WHOLE).alias("split"), "around")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # given, as these few rows take long to compare
    among_rest = stored(_matches(rest.repartition(tasks, "value").sortWithinPartitions("value", "doc_id", "at"), params), "passages")
    matches = compared.where("around is null").unionAll(among_rest).drop("value", "around")

    shift = F.col("first_at") - F.col("at")
    places = matches.select("doc_id", "at", "begin", "end").unionAll(matches.select("first_id", "first_at", F.col("begin") + shift + F.col("begin_drift"), F.col("end") + shift + F.col("end_drift")))
    places = places.groupBy("doc_id", "at").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    in_order = Window.partitionBy("doc_id").orderBy("begin", "at")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = places.withColumn("opens", F.when(reached.isNull() | (F.col("begin") > reached), F.col("begin")))
    joined = stored(opened.withColumn("passage", F.struct("doc_id", F.max("opens").over(in_order).alias("begin"))), "passages")

    passage_of = joined.select("doc_id", "at", "passage")
    first_of = passage_of.select(F.col("doc_id").alias("first_id"), F.col("at").alias("first_at"), F.col("passage").alias("first_passage"))
    links = matches.join(passage_of, ["doc_id", "at"]).join(first_of, ["first_id", "first_at"]).where("passage != first_passage").select("passage", "first_passage").distinct()
    copies = connected_components(links, "passage", "first_passage")
    # What only one document repeats is no shared passage. Few copies stand in the first document, so only these are looked up.
    elsewhere = copies.where("node.doc_id != component.doc_id")
    copies = elsewhere.unionAll(copies.where("node.doc_id = component.doc_id").join(elsewhere.select("component").distinct(), "component", "left_semi").select(*copies.columns))
    spans = joined.groupBy("passage").agg(F.max("end").alias("end"))
    return spans.join(copies, spans["passage"] == copies["node"]).select(
        "passage.doc_id", "passage.begin", "end", F.col("component.doc_id").alias("first_id"), F.col("component.begin").alias("first_begin"), (F.col("passage") == F.col("component")).alias("kept")
    )

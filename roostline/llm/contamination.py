"""Benchmark passages in a corpus, also lightly reworded ones, by latent semantic retrieval.

Every passage of the corpus is a row of a sparse matrix of TF-IDF weights over
the words of the benchmark. A randomised factorisation, distributed over the
corpus, gives its main directions; together with the benchmark items they span
the latent space. As the items lie inside it, a passage is never less similar to
an item there than by its plain TF-IDF weights. Similar passages, and all that
hold as much of an item as a copy does, are then compared with it word by word.
Every word has a positive weight, so an item stays in reach however ordinary its
words are and however often it was copied. Long items are searched for in pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from roostline.llm import words
from roostline.llm.scratch import stored

SEPARATORS = words.SPACES + words.PUNCTUATION


@dataclass(frozen=True)
class ContaminationParams:
    """Passage length in words, the latent space, and what counts as a leak.

    A leak holds ``copied`` of an item's words in order, or ``reworded`` of
    them if it also holds ``answer`` of the last quarter, where the answer is.
    The same share must hold for the words that are not common in the corpus
    apart from the item's copies or, if it has none, for its pairs of words.
    """

    passage_words: int = 32
    common_share: float = 0.01  # words in more of the passages than this are common
    corpus_directions: int = 32
    items_at_once: int = 256  # each piece of a long item counts
    least_cosine: float = 0.3
    least_cover: float = 0.15  # share of a piece's weight that a passage must hold
    copied: float = 0.8
    reworded: float = 0.6
    answer: float = 0.5
    broadcast_rows: int = 200_000

    def pieces(self, item: np.ndarray) -> list[np.ndarray]:
        """The item in even pieces of one to two passage lengths, so that a copy of a piece touches three passages at most."""
        return np.array_split(item, max(1, len(item) // self.passage_words))


def _passage_terms(docs: DataFrame, vocabulary: np.ndarray, params: ContaminationParams) -> DataFrame:
    """(doc_id, passages, terms): for each document the non-zero entries of its passages' rows, as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        possible = np.zeros(1 << 20, dtype=bool)
        possible[vocabulary >> np.uint64(44)] = True
        for batch in batches:
            found, begins = words.word_hashes(batch.column(1), SEPARATORS)
            at = np.flatnonzero(possible[found >> np.uint64(44)])
            term = np.minimum(np.searchsorted(vocabulary, found[at]), len(vocabulary) - 1)
            known = vocabulary[term] == found[at]
            at, term = at[known], term[known]
            passages, terms = [], []
            for begin, a, b in zip(begins, *(np.searchsorted(at, begins[i:][: batch.num_rows]) for i in (0, 1))):
                entries = np.unique((at[a:b] - begin) // params.passage_words * len(vocabulary) + term[a:b])
                passages.append((entries // len(vocabulary)).astype("<i4").tobytes())
                terms.append((entries % len(vocabulary)).astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(passages, pa.binary()), pa.array(terms, pa.binary()), pa.array((np.diff(begins) + params.passage_words - 1) // params.passage_words)], ["doc_id", "passages", "terms", "n_passages"])

    return docs.mapInArrow(read, "doc_id long, passages binary, terms binary, n_passages long")


def _rows(batch: pa.RecordBatch, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row starts, terms and weights of all passages of a batch, and each row's document and passage number."""
    terms = np.frombuffer(b"".join(batch.column("terms").to_pylist()), dtype="<i4")
    passages = np.frombuffer(b"".join(batch.column("passages").to_pylist()), dtype="<i4")
    doc = np.repeat(np.arange(batch.num_rows), [len(t) // 4 for t in batch.column("terms").to_pylist()])
    new = np.ones(len(terms), dtype=bool)
    new[1:] = (passages[1:] != passages[:-1]) | (doc[1:] != doc[:-1])
    starts = np.flatnonzero(new)
    return starts, terms, weights[terms], doc[starts], passages[starts]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, 150) for at in range(0, batch.num_rows, 150))


def _frequencies(entries: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """In how many passages of the whole corpus each term stands, and the number of passages."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, total = np.zeros(size, dtype=np.int64), 0
        for batch in batches:
            times += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype="<i4"), minlength=size)
            total += sum(batch.column(1).to_pylist())
        yield pa.RecordBatch.from_pydict({"term": np.arange(-1, size), "times": np.concatenate([[total], times])})

    counted = entries.select("terms", "n_passages").mapInArrow(count, "term long, times long").groupBy("term").agg(F.sum("times").alias("times"))
    found = dict(counted.collect())  # one row per word of one block of items
    return np.array([found.get(term, 0) for term in range(size)]), found.get(-1, 0)


def _directions(entries: DataFrame, weights: np.ndarray, params: ContaminationParams) -> np.ndarray:
    """Terms by directions: the product of A'A and a random matrix, A being the normalised rows of all passages."""
    size, width = len(weights), params.corpus_directions
    start = np.random.default_rng(7).standard_normal((size, width)).astype(np.float32)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, width), dtype=np.float64)
        for batch in _slices(batches):
            starts, terms, values, _, _ = _rows(batch, weights)
            if not len(starts):
                continue
            lengths = np.diff(np.append(starts, len(terms)))
            squares = np.repeat(np.add.reduceat(values * values, starts), lengths)
            made = np.repeat(np.add.reduceat(values[:, None] * start[terms], starts), lengths, axis=0) * (values / squares)[:, None]
            order = np.argsort(terms, kind="stable")
            firsts = np.flatnonzero(np.diff(terms[order], prepend=-1))
            total[terms[order][firsts]] += np.add.reduceat(made[order], firsts)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_pydict({"term": used, "part": pa.array(list(total[used]), pa.list_(pa.float64()))})

    parts = entries.select("passages", "terms").mapInArrow(project, "term long, part array<double>")
    sums = parts.groupBy("term").agg(*[F.sum(F.col("part")[i]).alias(f"s{i}") for i in range(width)]).collect()
    out = np.zeros((size, width))
    for row in sums:
        out[row.term] = row[1:]
    return out


def _similar(entries: DataFrame, pieces: np.ndarray, weights: np.ndarray, params: ContaminationParams) -> DataFrame:
    """(doc_id, passage, piece): passages that may hold a copy of a piece; ``pieces`` has a row of weights for each."""
    main = _directions(entries, weights, params)
    space, kept = np.linalg.qr(np.hstack([pieces.T, main / np.maximum(np.linalg.norm(main, axis=0), 1e-9)]))
    space = space[:, np.abs(np.diag(kept)) > 1e-6].astype(np.float32)
    length = np.maximum(np.linalg.norm(pieces, axis=1), 1e-9)
    share = np.ascontiguousarray((pieces / length[:, None]).T ** 2, dtype=np.float32)
    # The fullest of the three passages that a reworded copy can touch holds a third of what is left of it.
    copy_cover = max(params.least_cover, params.reworded / 3)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            starts, terms, values, doc, passage = _rows(batch, weights)
            ends = np.append(starts[1:], len(terms))
            rows, nearest = [], []
            for low in range(0, len(starts), 2048):
                first, last = starts[low], ends[min(low + 2048, len(starts)) - 1]
                cover = np.add.reduceat(share[terms[first:last]], starts[low : low + 2048] - first)
                row, piece = np.nonzero(cover >= params.least_cover)
                if not len(row):
                    continue
                some, nth = np.unique(row, return_inverse=True)
                placed = np.array([values[a:b] @ space[terms[a:b]] for a, b in zip(starts[low + some], ends[low + some])])
                held = cover[row, piece]
                near = (held >= copy_cover) | (held * length[piece] >= params.least_cosine * np.linalg.norm(placed, axis=1)[nth])
                rows.append(low + row[near])
                nearest.append(piece[near])
            if rows:
                row = np.concatenate(rows)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc[row])), pa.array(passage[row], pa.int32()), pa.array(np.concatenate(nearest), pa.int32())], ["doc_id", "passage", "piece"])

    return entries.select("doc_id", "passages", "terms").mapInArrow(search, "doc_id long, passage int, piece int")


def common_subsequence(one: np.ndarray, other: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of ``one``."""
    places: dict[int, int] = {}
    for i, word in enumerate(one.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    everything = (1 << len(one)) - 1
    free = everything
    for word in other.tolist():
        hit = free & places.get(word, 0)
        free = (free + hit | free - hit) & everything
    return len(one) - free.bit_count()


def _pairs(text: np.ndarray) -> np.ndarray:
    """A hash of each word with the next one."""
    return text[:-1] * np.uint64(words.MULTIPLIER) + text[1:]


def _held(item: np.ndarray, rare: np.ndarray, around: np.ndarray) -> float:
    """The share of an item's words, and of its rare ones, that a text holds in order."""
    held = common_subsequence(item, around) / len(item)
    if len(rare):
        return min(held, common_subsequence(rare, around) / len(rare))
    if len(item) == 1:
        return held
    # Where a share of the words is left, about its square of the pairs is.
    return min(held, (common_subsequence(_pairs(item), _pairs(around)) / (len(item) - 1)) ** 0.5)


def _stretches(passages: list[int], item: np.ndarray, params: ContaminationParams) -> Iterator[tuple[int, int]]:
    """Where to look for an item near these passages; those within half its length are looked at together."""
    places = sorted({passage * params.passage_words for passage in passages})
    while places:
        together = [at for at in places if at <= places[0] + len(item) // 2]
        yield max(0, together[0] - len(item)), together[-1] + params.passage_words + len(item)
        places = places[len(together) :]


def _leaks(docs: DataFrame, near: DataFrame, names: list, items: list[np.ndarray], rare: list[np.ndarray], params: ContaminationParams) -> DataFrame:
    """(doc_id, item_id, overlap): the candidates that hold enough of their item, each pair once."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, begins = words.word_hashes(batch.column(1), SEPARATORS)
            out = []
            for i, (doc, near) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                best: dict[int, float] = {}
                text = found[begins[i] : begins[i + 1]]
                passages: dict[int, list[int]] = {}
                for n in near:
                    passages.setdefault(n["item"], []).append(n["passage"])
                for nth, item in ((nth, items[nth]) for nth in passages):
                    ending = item[-max(1, len(item) // 4) :]
                    for begin, end in _stretches(passages[nth], item, params):
                        around = text[begin:end]
                        held = _held(item, rare[nth], around)
                        if held >= params.copied or held >= params.reworded and common_subsequence(ending, around) >= params.answer * len(ending):
                            best[nth] = max(held, best.get(nth, 0.0))
                out += [(doc, names[nth], held) for nth, held in best.items()]
            doc, item, held = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(item, pa.int64()), pa.array(held, pa.float64())], ["doc_id", "item_id", "overlap"])

    near = near.groupBy("doc_id").agg(F.collect_set(F.struct("passage", "item")).alias("near"))
    small = near.count() <= params.broadcast_rows
    texts = docs.join(F.broadcast(near) if small else near, "doc_id")
    return texts.mapInArrow(compare, "doc_id long, item_id long, overlap double").groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"))


def _blocks(rows: Iterator[Row], params: ContaminationParams) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and word hashes of the items that have words, in blocks of about ``items_at_once`` pieces."""
    names, items, size = [], [], 0
    for row in rows:
        item, _ = words.word_hashes(pa.array([row.text], pa.string()), SEPARATORS)
        if not len(item):
            continue
        more = len(params.pieces(item))
        if items and size + more > params.items_at_once:
            yield names, items
            names, items, size = [], [], 0
        names.append(row.item_id)
        items.append(item)
        size += more
    if items:
        yield names, items


def find_leaks(docs: DataFrame, benchmark: DataFrame, params: ContaminationParams = ContaminationParams()) -> DataFrame:
    """Return (doc_id, item_id, overlap): which documents hold which items, and the share of the item's words found in order.

    Items are read and searched for ``items_at_once`` at a time. Null or empty
    texts on either side hold and match nothing. Rows that repeat an id count
    as one document or item.
    """
    found, lowered = [], F.lower(F.col("text").cast("string")).alias("text")
    docs = docs.select(F.col("doc_id").cast("long"), lowered)
    rows = benchmark.select(F.col("item_id").cast("long"), lowered).toLocalIterator()
    for names, items in _blocks(rows, params):
        found.append(_find_block(docs, names, items, params))
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, overlap double")
    return reduce(DataFrame.unionAll, found).groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"))


def _find_block(docs: DataFrame, names: list, items: list[np.ndarray], params: ContaminationParams) -> DataFrame:
    vocabulary = np.unique(np.concatenate(items))
    entries = stored(_passage_terms(docs, vocabulary, params), "contamination")
    times, total = _frequencies(entries, len(vocabulary))
    weights = (np.log((1 + total) / (1 + times)) + 1).astype(np.float32)
    pieces = [(nth, piece) for nth, item in enumerate(items) for piece in params.pieces(item)]
    matrix = np.zeros((len(pieces), len(vocabulary)), dtype=np.float32)
    for row, (_, piece) in zip(matrix, pieces):
        terms = np.searchsorted(vocabulary, piece)
        row[terms] = weights[terms]
    candidates = stored(_similar(entries, matrix, weights, params), "contamination")

    copies = dict(candidates.groupBy("piece").count().collect())  # one row per piece of the block
    rare: list[list[np.ndarray]] = [[] for _ in items]
    for number, (nth, piece) in enumerate(pieces):
        elsewhere = times[np.searchsorted(vocabulary, piece)] - copies.get(number, 0)
        rare[nth].append(piece[elsewhere <= params.common_share * total])
    item_of = F.array(*[F.lit(nth) for nth, _ in pieces])
    near = candidates.select("doc_id", "passage", F.get(item_of, F.col("piece")).alias("item"))
    return _leaks(docs, near, names, items, [np.concatenate(parts) for parts in rare], params)

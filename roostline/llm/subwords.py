"""Subword encoding and decoding with merge-type sentencepiece vocabularies, in Arrow batches.

Encoding keeps an agenda of adjacent symbol pairs, ordered by the score of the
piece that they make, and joins the best pair until none is left. No piece has
a space after another character, so words never merge with each other: each
distinct word of a batch is encoded once. The agendas of all short words are
worked off together in NumPy arrays, one merge per word and step; a long word
gets a heap of its own, so its cost grows with n log n.
"""

from __future__ import annotations

import codecs
import heapq
import os
from collections.abc import Callable, Iterator
from functools import cache
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space inside pieces
REPLACEMENT = "�"
UNKNOWN_SURFACE = " ⁇ "
ID_BYTES = 4
SHORT_WORD = 64
BATCH_BYTES = 4 << 20
NO_PIECE = 1 << 30


def _one_byte_at_a_time(error: UnicodeError) -> tuple[str, int]:
    return REPLACEMENT, error.start + 1


codecs.register_error("replace_single_bytes", _one_byte_at_a_time)


def _parts(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a large binary or string array."""
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[array.offset : array.offset + len(array) + 1]
    return offsets, np.frombuffer(data or b"", dtype=np.uint8)


def _binary(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    offsets = np.ascontiguousarray(offsets, dtype=np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


class Vocabulary:
    """The pieces of a merge-type model with byte fallback, no text normalisation and a space added in front.

    ValueError if the model is of another kind. A symbol is a piece's id, or
    ``size`` plus the code point of a character that is no piece.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        special = {i for i in range(self.size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.begin, self.end, self.unknown = model.bos_id(), model.eos_id(), model.unk_id()
        pieces = {model.id_to_piece(i).replace(SPACE, " "): i for i in range(self.size) if i not in special}
        spelled = {int(model.id_to_piece(i)[1:-1], 16): i for i in special if model.is_byte(i)}
        plain = model.normalize(" a  b ") == f"{SPACE * 2}a{SPACE * 2}b{SPACE}" and not any(map(model.is_unused, range(self.size)))
        if not plain or len(spelled) != 256 or any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError(f"{path} needs byte fallback, no normalisation, all pieces in use and spaces only in front of them")

        self.byte_ids = np.array([spelled[b] for b in range(256)], dtype=np.int64)
        self.symbols = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        scores = sorted({model.get_score(i) for i in pieces.values()}, reverse=True)
        rank = {score: place for place, score in enumerate(scores)}
        self.places = {piece: rank[model.get_score(i)] for piece, i in pieces.items()}
        self.pieces = pieces
        pairs = sorted(self._pairs())
        self.pair_keys, self.pair_places, self.pair_pieces = (np.array(column, dtype=np.int64) for column in zip(*pairs))

        surface = {i: piece.encode() for piece, i in pieces.items()} | {i: bytes([b]) for b, i in spelled.items()}
        self.surfaces = [surface.get(i, b"") for i in range(self.size)]
        self.surfaces[self.unknown] = UNKNOWN_SURFACE.encode()
        self.surface_array = pa.array(self.surfaces, pa.large_binary())

    def _symbol(self, text: str) -> int | None:
        return int(self.symbols[ord(text)]) if len(text) == 1 else self.pieces.get(text)

    def _pairs(self) -> Iterator[tuple[int, int, int]]:
        """Every pair of symbols that makes a piece, with the piece's place in the order of scores and its id."""
        for piece, i in self.pieces.items():
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if left is not None and right is not None:
                    yield left << 32 | right, self.places[piece], i

    def _looked_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and id of the piece that each pair makes, ``NO_PIECE`` being the place of none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_places[at], NO_PIECE), self.pair_pieces[at]

    def _merge_together(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Work off the agendas of many short words at once; returns symbols and their words, in the order of the words."""
        done = []
        place, piece = self._looked_up(symbols[:-1], symbols[1:])
        place = np.append(np.where(word[:-1] == word[1:], place, NO_PIECE), NO_PIECE)
        piece = np.append(piece, 0)
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(place << 32 | np.arange(len(place)), starts)  # the leftmost of equals
            finished = best >> 32 == NO_PIECE
            if finished.any():
                out = np.repeat(finished, np.diff(np.append(starts, len(symbols))))
                done.append((symbols[out], word[out]))
                best = best[~finished] - np.cumsum(out)[best[~finished] & 0xFFFFFFFF]
                symbols, word, place, piece = symbols[~out], word[~out], place[~out], piece[~out]
            at = best & 0xFFFFFFFF
            symbols[at] = piece[at]
            stays = np.ones(len(symbols), dtype=bool)
            stays[at + 1] = False
            symbols, word, place, piece = symbols[stays], word[stays], place[stays], piece[stays]
            at = at - np.arange(len(at))  # each word before has lost one symbol
            left = np.concatenate([at, at[at > 0] - 1])
            left = left[left + 1 < len(symbols)]
            same = word[left] == word[left + 1]
            found = self._looked_up(symbols[left], symbols[left + 1])
            place[left], piece[left] = np.where(same, found[0], NO_PIECE), found[1]
            if len(place):
                place[-1] = NO_PIECE
        symbols, word = (np.concatenate(column) for column in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _merge_alone(self, text: str) -> list[int]:
        """The symbols of one long word, by a heap of its adjacent pairs."""
        places, symbols, end = self.places, list(text), len(text)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        agenda = [places[pair] << 32 | at for at, pair in enumerate(map(add, text, text[1:])) if pair in places]
        heapq.heapify(agenda)
        while agenda:
            best = heapq.heappop(agenda)
            left = best & 0xFFFFFFFF
            right = after[left]
            if not symbols[left] or right == end or places.get(pair := symbols[left] + symbols[right]) != best >> 32:
                continue  # one of the two has been joined with another symbol since
            symbols[left], symbols[right] = pair, ""
            following = after[left] = after[right]
            if following < end:
                before[following] = left
                if (place := places.get(pair + symbols[following])) is not None:
                    heapq.heappush(agenda, place << 32 | left)
            if (preceding := before[left]) >= 0 and (place := places.get(symbols[preceding] + pair)) is not None:
                heapq.heappush(agenda, place << 32 | preceding)
        return [self._symbol(symbol) for symbol in symbols if symbol]

    def _spell(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no piece by the ids of their UTF-8 bytes."""
        characters = symbols >= self.size
        if not characters.any():
            return symbols, word
        points = symbols[characters] - self.size
        widths = np.ones(len(symbols), dtype=np.int64)
        widths[characters] += (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        ids, spelled = np.repeat(symbols, widths), np.repeat(characters, widths)
        ids[spelled] = self.byte_ids[np.frombuffer("".join(map(chr, points)).encode(), dtype=np.uint8)]
        return ids, np.repeat(word, widths)

    def encode_words(self, words: list[str]) -> pa.Array:
        """The ids of each word, as little-endian 32-bit integers."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        short = lengths <= SHORT_WORD
        points = np.frombuffer("".join(w for w in words if len(w) <= SHORT_WORD).encode("utf-32-le"), dtype="<u4")
        parts = [self._merge_together(self.symbols[points], np.repeat(np.flatnonzero(short), lengths[short]))] if len(points) else []
        for i in np.flatnonzero(~short):
            alone = np.array(self._merge_alone(words[i]), dtype=np.int64)
            parts.append((alone, np.full(len(alone), i)))
        symbols, word = (np.concatenate(column) for column in zip(*parts))
        order = np.argsort(word, kind="stable")
        ids, word = self._spell(symbols[order], word[order])
        ends = np.searchsorted(word, np.arange(len(words) + 1))
        return _binary(ends * ID_BYTES, ids.astype("<u4").view(np.uint8))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text between a begin and an end id; a null or empty text has these two alone."""
        begin, end = (i.to_bytes(ID_BYTES, "little") for i in (self.begin, self.end))
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
        texts = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " ").cast(pa.large_string()), texts, pa.scalar("", pa.large_string()))
        bounds, data = _parts(texts)
        if bounds[-1] > bounds[0]:
            spaces = data[: bounds[-1]] == ord(" ")
            first = spaces.copy()
            first[1:] &= ~spaces[:-1]  # a word begins with the spaces before it
            first[bounds[:-1][np.diff(bounds) > 0]] = True
            starts = np.append(np.flatnonzero(first), bounds[-1])
            words = _binary(starts, data).cast(pa.large_string()).dictionary_encode()
            found = self.encode_words(words.dictionary.to_pylist()).take(words.indices)
            ends, ids = _parts(found)
            bounds, data = ends[np.searchsorted(starts, bounds)], ids
        begin, end, nothing = (pa.scalar(value, pa.large_binary()) for value in (begin, end, b""))
        return pc.binary_join_element_wise(begin, _binary(bounds, data), end, nothing)

    def _decode_slowly(self, ids: np.ndarray) -> str:
        """The text of any ids at all; bytes that form no character are replaced one by one."""
        parts, spelled, leading, byte_ids = [], b"", True, set(self.byte_ids.tolist())
        for i in ids.tolist():
            if i in byte_ids:
                spelled += self.surfaces[i]
                continue
            if spelled:
                parts.append(spelled.decode("utf-8", "replace_single_bytes"))
                spelled, leading = b"", False
            surface = self.surfaces[i].decode()
            if leading and surface:
                surface, leading = surface.removeprefix(" ") if i != self.unknown else surface, False
            parts.append(surface)
        return "".join(parts) + spelled.decode("utf-8", "replace_single_bytes")

    def decode(self, encoded: pa.Array) -> pa.Array:
        """The text that each row's ids stand for, without the space added in front."""
        bounds, data = _parts(encoded.cast(pa.large_binary()).fill_null(b""))
        ids = data[bounds[0] : bounds[-1]].view("<u4")
        bounds = (bounds - bounds[0]) // ID_BYTES
        inner = np.isin(ids, [self.begin, self.end])
        rows = np.diff(bounds) > 0
        inner[bounds[:-1][rows]] = inner[bounds[1:][rows] - 1] = False  # within a text they part the bytes of a character
        unusual = inner | np.isin(ids, [self.unknown, self.byte_ids[ord(" ")]])
        if len(ids) and not unusual.any():
            ends, surfaces = _parts(self.surface_array.take(pa.array(ids)))
            starts, stops = ends[bounds[:-1]], ends[bounds[1:]]
            filled = starts < stops
            drop = np.zeros(len(starts), dtype=np.int64)
            drop[filled] = surfaces[starts[filled]] == ord(" ")
            stays = np.ones(ends[-1], dtype=bool)
            stays[starts[drop > 0]] = False
            lengths = stops - starts - drop
            try:
                return _binary(np.append(0, np.cumsum(lengths)), surfaces[: ends[-1]][stays]).cast(pa.large_string())
            except pa.ArrowInvalid:
                pass  # some bytes form no character
        return pa.array([self._decode_slowly(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.large_string())


@cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _converted(df: DataFrame, source: str, name: str, data_type: str, convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Replace column ``source`` by ``name``, converted in parts of a bounded size; all other columns stay."""
    others = F.struct(*[c for c in df.columns if c != source]).alias("others")
    packed, target = df.select(others, source), {"binary": pa.binary(), "string": pa.string()}[data_type]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, batch.num_rows * BATCH_BYTES // max(1, batch.nbytes))
            for at in range(0, batch.num_rows, rows):
                piece = batch.slice(at, rows)
                yield pa.RecordBatch.from_arrays([piece.column(0), convert(piece.column(1)).cast(target)], ["others", name])

    return packed.mapInArrow(run, f"others {packed.schema['others'].dataType.simpleString()}, {name} {data_type}").select("others.*", name)


def encode_texts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, ids): every text's ids, begin and end id included, as little-endian 32-bit integers.

    The ids equal those of the sentencepiece library without sampling. A null
    or empty text has its begin and end id alone, a text of any length is
    encoded whole, and repeated rows are encoded as often as they occur. Other
    columns are ignored.
    """
    path, texts = model_path or default_model(), docs.select("doc_id", F.col("text").cast("string"))
    return _converted(texts, "text", "ids", "binary", lambda texts: vocabulary(path).encode(texts))


def decode_ids(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Replace ``ids`` by ``text``, the text that they stand for; null ids give an empty text."""
    path = model_path or default_model()
    return _converted(encoded, "ids", "text", "string", lambda ids: vocabulary(path).decode(ids))

"""Encode texts as pieces of a byte-pair vocabulary, exactly as merging would, and back.

Instead of merging pairs from single characters up, the encoder walks through a text with
the longest piece at each position. A sequence of pieces is the one that merging gives if
each neighbouring pair, merged again on its own, comes out as the same pair. Where no piece
fits its predecessor, the walk steps back, and positions that lead nowhere are marked.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylens.llm.text_columns import each_text, with_fields

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Latin letters; where no piece joins one to another character, texts are split there.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
# Encoded text parts that each Python worker remembers, some 150 bytes each, and a power of
# two of checked pairs of pieces.
CACHED_PARTS, PAIR_BITS = 250_000, 20
# Text parts looked up at once.
PARTS_AT_ONCE = 100_000
# Rows of a batch whose ids a worker holds at once.
ROWS_AT_ONCE = 500


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a model.

    ``ranks`` holds the ones that merging can make, best first, and ``halves`` the two
    pieces whose merge makes each; single characters have none.
    """

    ranks: dict[str, int]
    halves: dict[str, tuple[str, str]]
    ids: dict[str, int]
    surfaces: tuple[bytes, ...]
    byte_ids: tuple[int, ...]
    end_id: int
    part: str


@functools.lru_cache(maxsize=4)
def load_vocabulary(model: bytes) -> Vocabulary:
    """Read the pieces of a byte-pair model with byte fallback that leaves texts as they are.

    Raises ``ValueError`` for models of another kind.
    """
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    normal, trained = proto.normalizer_spec, proto.trainer_spec
    if not (
        trained.model_type == trained.BPE
        and trained.byte_fallback
        and normal.add_dummy_prefix
        and normal.escape_whitespaces
        and not (normal.remove_extra_whitespaces or normal.precompiled_charsmap or trained.treat_whitespace_as_suffix)
    ):
        raise ValueError("not a byte-pair model with byte fallback and unchanged texts")
    kinds = proto.SentencePiece
    texts = [p.piece for p in proto.pieces if p.type == kinds.NORMAL]
    if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces) or any(
        SPACE in t.lstrip(SPACE) for t in texts
    ):
        raise ValueError("user-defined, unused and many-word pieces are not supported")
    best_first = sorted((-p.score, k) for k, p in enumerate(proto.pieces) if p.type == kinds.NORMAL)
    ranks = {proto.pieces[k].piece: rank for rank, (_, k) in enumerate(best_first)}
    surfaces = []
    for piece in proto.pieces:
        if piece.type == kinds.NORMAL:
            surfaces.append(piece.piece.replace(SPACE, " ").encode())
        elif piece.type == kinds.BYTE:
            surfaces.append(bytes([int(piece.piece[3:5], 16)]))
        else:
            surfaces.append(trained.unk_surface.encode() if piece.type == kinds.UNKNOWN else b"")
    by_text = {p.piece: k for k, p in enumerate(proto.pieces)}
    joined = re.compile(f"[{LETTERS}][^{LETTERS}]|[^{LETTERS}{SPACE}][{LETTERS}]")
    apart = not any(joined.search(t) for t in texts)
    part = f"{SPACE}*[{LETTERS}]+|{SPACE}*[^{LETTERS}{SPACE}]+|{SPACE}+" if apart else f"{SPACE}*[^{SPACE}]+|{SPACE}+"
    halves = {t: tuple(merged(t, ranks, t)) for t in ranks if len(t) > 1}
    halves = {t: two for t, two in halves.items() if len(two) == 2}
    if any(ranks[t] < ranks[half] for t, two in halves.items() for half in two if len(half) > 1):
        raise ValueError("a piece is ranked before one that it is made of")
    return Vocabulary(
        ranks={t: r for t, r in ranks.items() if len(t) == 1 or t in halves},
        halves=halves,
        ids={t: by_text[t] for t in ranks},
        surfaces=tuple(surfaces),
        byte_ids=tuple(by_text[f"<0x{b:02X}>"] for b in range(256)),
        end_id=trained.eos_id,
        part=part,
    )


def merged(text: str, ranks: dict[str, int], barred: str | None = None) -> list[str]:
    """Merge a text's characters: the best-ranked neighbours first, leftmost among equals.

    The piece ``barred`` is never made.
    """
    parts: list[str | None] = list(text)
    after = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    waiting: list[tuple[int, int, int, str]] = []

    def offer(left: int, right: int) -> None:
        if left >= 0 and right < len(parts):
            both = parts[left] + parts[right]
            if both in ranks and both != barred:
                heapq.heappush(waiting, (ranks[both], left, right, both))

    for k in range(len(parts) - 1):
        offer(k, k + 1)
    while waiting:
        _, left, right, both = heapq.heappop(waiting)
        if parts[left] is None or parts[right] is None or parts[left] + parts[right] != both:
            continue
        parts[left], parts[right] = both, None
        after[left] = after[right]
        if after[left] < len(parts):
            before[after[left]] = left
        offer(before[left], left)
        offer(left, after[left])
    return [p for p in parts if p is not None]


class PieceTable:
    """The mergeable pieces as arrays. Pieces are numbered from 1, best first; 0 is none."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        texts = ["", *vocabulary.ranks]
        numbers = {text: number for number, text in enumerate(texts)}
        self.count = len(texts)
        self.ids = np.array([0, *(vocabulary.ids[t] for t in vocabulary.ranks)], np.int32)
        self.sizes = np.array([len(t) for t in texts], np.int32)
        halves = [vocabulary.halves.get(t, ("", "")) for t in texts]
        self.left_half, self.right_half = (np.array([numbers[h[k]] for h in halves], np.int64) for k in (0, 1))
        # The longest shorter piece that each piece begins with.
        prefixes = ((numbers.get(t[:k], 0) for k in range(len(t) - 1, 0, -1)) for t in texts)
        self.shorter = np.array([next(filter(None, p), 0) for p in prefixes], np.int32)
        joins = {
            numbers[t[:k]] * self.count + numbers[t[k:]]: number
            for number, t in enumerate(texts)
            for k in range(1, len(t))
            if t[:k] in numbers and t[k:] in numbers
        }
        self.join_pairs = np.array([-1, *sorted(joins)], np.int64)
        self.join_results = np.array([0, *(joins[pair] for pair in sorted(joins))], np.int64)
        self.known_pairs = np.full(1 << PAIR_BITS, -1, np.int64)
        self.known_fits = np.zeros(1 << PAIR_BITS, bool)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two neighbours would merge to, or 0."""
        pairs = left * self.count + right
        place = np.searchsorted(self.join_pairs, pairs, "right") - 1
        return np.where(self.join_pairs[place] == pairs, self.join_results[place], 0)

    def keeps_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the text of each two pieces gives these two pieces.

        Replays the merges next to the border backwards. The pieces that touch there at some
        moment would have merged across it if that came before the merge that followed. Among
        equal pieces the left one is made first.
        """
        apart = np.ones(len(left), bool)
        followed_by = np.full(len(left), np.inf)
        rest = np.arange(len(left))
        while len(rest):
            both = self.joined(left, right)
            goes_on = (both == 0) | (both >= followed_by)
            apart[rest[~goes_on]] = False
            left_made, right_made = self.left_half[left] > 0, self.left_half[right] > 0
            goes_on &= left_made | right_made
            undo_left = left_made & (~right_made | (left > right))
            followed_by = np.where(undo_left, left, right + 0.5)[goes_on]
            left, right = (
                np.where(undo_left, self.right_half[left], left)[goes_on],
                np.where(undo_left, right, self.left_half[right])[goes_on],
            )
            rest = rest[goes_on]
        return apart

    def fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """:meth:`keeps_apart`, remembering pairs; anything fits after no piece."""
        pairs = left.astype(np.int64) * self.count + right
        slots = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PAIR_BITS)
        result = self.known_fits[slots]
        new = np.flatnonzero(self.known_pairs[slots] != pairs)
        if len(new):
            distinct, place = np.unique(pairs[new], return_inverse=True)
            first, second = np.divmod(distinct, self.count)
            fit = (first == 0) | self.keeps_apart(first, second)
            result[new] = fit[place]
            self.known_pairs[slots[new]] = pairs[new]
            # Two new pairs may share a slot: the one that stayed there counts.
            stayed = np.searchsorted(distinct, self.known_pairs[slots[new]])
            self.known_fits[slots[new]] = fit[stayed]
        return result


class _Numbers(dict):
    """Numbers keys from 0 as they are looked up; ``new`` lists those not dealt with yet."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self.new.append(key)
        self[key] = len(self)
        return len(self) - 1


class Encoder:
    """Turns texts into piece ids, many text parts at a time; remembers parts it has seen."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.find_parts = re.compile(vocabulary.part).findall
        self.table = PieceTable(vocabulary)
        self.pieces = ahocorasick.Automaton()
        for number, text in enumerate(vocabulary.ranks, 1):
            self.pieces.add_word(text, number)
        self.pieces.make_automaton()
        self.forget()

    def forget(self) -> None:
        """Drop the remembered parts."""
        # Part k has the ids from starts[k] to starts[k + 1].
        self.seen = _Numbers()
        self.ids, self.starts = np.empty(0, np.int32), np.array([0])

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of whole texts, each closed by the end id, in one array, and where each ends."""
        ids, sizes = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        parts, ends = array("i"), array("q")
        for text in chain(texts, [None]):
            if text:
                parts.extend(map(self.seen.__getitem__, self.find_parts(SPACE + text.replace(" ", SPACE))))
            if text is not None:
                parts.append(self.seen[""])
                ends.append(len(parts))
            if ends and (text is None or len(parts) >= PARTS_AT_ONCE):
                self._learn(self.seen.new)
                numbers = np.array(parts)
                first, length = self.starts[numbers], self.starts[numbers + 1] - self.starts[numbers]
                through = np.cumsum(length)
                ids.append(self.ids[np.repeat(first - through + length, length) + np.arange(through[-1])])
                sizes.append(np.diff(through[np.array(ends) - 1], prepend=0))
                parts, ends = array("i"), array("q")
                if len(self.seen) >= CACHED_PARTS:
                    self.forget()
        return np.concatenate(ids), np.cumsum(np.concatenate(sizes))

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts; the empty one is the end id.

        Characters outside the vocabulary become bytes and join nothing.
        """
        if not parts:
            return
        text = "\0".join(parts) + "\0"
        bounds = np.cumsum([0, *(len(p) + 1 for p in parts)])
        pieces, unknown = self._walk(text, bounds[1:] - 1)
        at = np.flatnonzero(pieces)
        ids = self.table.ids[pieces[at]]
        spelt = [[self.vocabulary.byte_ids[b] for b in text[k].encode()] for k in unknown]
        closing = bounds[[k for k, p in enumerate(parts) if not p]]
        at = np.concatenate((at, np.repeat(unknown, [len(s) for s in spelt]), closing))
        order = np.argsort(at, kind="stable")
        more = np.array([*chain.from_iterable(spelt), *[self.vocabulary.end_id] * len(closing)], np.int32)
        self.starts = np.concatenate((self.starts, len(self.ids) + np.searchsorted(at[order], bounds[1:])))
        self.ids = np.concatenate((self.ids, np.concatenate((ids, more))[order]))
        parts.clear()

    def _longest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest pieces from the start of each text on, one after another.

        Returns the number of the text, the place in it and the piece.
        """
        found = np.fromiter(chain.from_iterable(self.pieces.iter_long("\0".join(texts))), np.int64).reshape(-1, 2)
        places = found[:, 0] + 1 - self.table.sizes[found[:, 1]]
        bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
        which = np.searchsorted(bounds, places, "right") - 1
        return which, places - bounds[which], found[:, 1]

    def _walk(self, text: str, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that starts at each character, or 0, and the places of unknown characters.

        No piece passes a stop. Every run of characters in the vocabulary between stops is a
        walk of its own; all take their steps together.
        """
        table = self.table
        _, places, pieces = self._longest([text])
        longest = np.full(len(text), -1)  # the longest piece from here, or -1 where nobody looked
        longest[places] = pieces
        open_pieces = np.zeros(len(text) + 1, np.int64)
        open_pieces[places] += 1
        np.subtract.at(open_pieces, places + table.sizes[pieces], 1)
        outside = np.cumsum(open_pieces[:-1]) == 0
        longest[outside] = 0
        at = places[np.concatenate(([True], outside))[places]]
        outside[stops] = False

        chosen = np.zeros(len(text), np.int64)
        failed = np.zeros(len(text), bool)  # one bit for each position that leads nowhere
        before = np.arange(len(text))  # where the piece that ends here starts
        piece, last = longest[at], np.zeros(len(at), np.int64)
        while len(at):
            end = at + table.sizes[piece]
            none = piece == 0
            fit = ~none & ~failed[end]
            fit[fit] = table.fits(last[fit], piece[fit])
            chosen[at[fit]] = piece[fit]
            before[end[fit]] = at[fit]
            new = end[fit][longest[end[fit]] < 0]
            if len(new):
                tails = zip(new.tolist(), stops[np.searchsorted(stops, new)].tolist())
                which, places, pieces = self._longest([text[a:b] for a, b in tails])
                longest[new[which] + places] = pieces
            # Where no piece fits, step back and try a shorter one there.
            failed[at[none]] = True
            back = before[at[none]]
            again = chosen[back]
            chosen[back] = 0
            last[none] = chosen[before[back]]
            last[fit] = piece[fit]
            piece = np.where(fit, longest[end], table.shorter[piece])
            piece[none] = again
            at = np.where(fit, end, at)
            at[none] = back
            going = ~fit | (piece > 0)
            at, piece, last = at[going], piece[going], last[going]
        return chosen, np.flatnonzero(outside)


@functools.lru_cache(maxsize=2)
def _encoder(model: bytes) -> Encoder:
    return Encoder(load_vocabulary(model))


class Decoder:
    """Turns piece ids into texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.letters = np.frombuffer(b"".join(vocabulary.surfaces), np.uint8)
        self.sizes = np.array([len(s) for s in vocabulary.surfaces])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space put before the first word."""
        sizes = self.sizes[ids]
        through = np.cumsum(sizes)
        total = int(through[-1]) if len(ids) else 0
        places = np.repeat(self.starts[ids] - through + sizes, sizes) + np.arange(total)
        return self.letters[places].tobytes().decode("utf-8", "replace").removeprefix(" ")


@functools.lru_cache(maxsize=2)
def _decoder(model: bytes) -> Decoder:
    return Decoder(load_vocabulary(model))


def read_model(folder: str | None = None) -> bytes:
    """The model file in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _encoded(texts: pa.Array, encoder: Encoder) -> pa.ListArray:
    # One flat array holds the ids of all rows; lists of numbers would take many times as much.
    ids, ends = encoder.encode(text or "" for text in each_text(texts))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids))


def _decoded(ids: pa.ListArray, decoder: Decoder) -> pa.Array:
    values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
    return pa.array((decoder.decode(values[a:b]) for a, b in pairwise(ends)), pa.string())


def _let_go(encoder: Encoder) -> None:
    """Give memory back after a task: an idle worker stays beside those of the next jobs."""
    encoder.forget()
    pa.default_memory_pool().release_unused()


def encode_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """Add ``piece_ids``, the ids of each whole text with the end id, replacing such a column.

    Null and empty texts have the end id only. Every row and column stays, repeated rows too.
    """

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model)
        try:
            for texts in _slices(batches):
                yield _encoded(texts, encoder)
        finally:
            _let_go(encoder)

    return documents.withColumn("piece_ids", encoded("text"))


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded_text``, the text of each row's ``piece_ids``; null gives an empty text."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _slices(batches):
            yield _decoded(ids, _decoder(model))

    return encoded.withColumn("decoded_text", decoded("piece_ids"))


def encode_and_decode(documents: DataFrame, model: bytes) -> DataFrame:
    """Add ``piece_ids`` and ``decoded_text``, as :func:`encode_texts` and :func:`decode_texts` do.

    One Python worker a task does both, so the ids are not sent back for decoding.
    """

    @F.arrow_udf("struct<piece_ids array<int>, decoded_text string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = _encoder(model), _decoder(model)
        try:
            for texts in _slices(batches):
                ids = _encoded(texts, encoder)
                yield pa.StructArray.from_arrays([ids, _decoded(ids, decoder)], ["piece_ids", "decoded_text"])
        finally:
            _let_go(encoder)

    return with_fields(documents, both("text"), ["piece_ids", "decoded_text"])

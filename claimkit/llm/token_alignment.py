"""Align the tokens of two tokenizers and count which ones end together.

Both tokenizers encode the same bytes. Wherever a token of each ends, the text is
cut, and the two tokens are linked. Of two linked tokens one is always the end of
the other, so the two vocabularies alone say which pairs can ever be linked: some
hundred thousand, however large the corpus is.

A minimal perfect hash gives each of these pairs a place in a dense vector. A first
pass over the texts counts links in one vector per task, and the vectors are added
up in a tree. A second pass aligns the texts again and looks their counts up.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from claimkit.llm.batches import text_slices, tokenizer_path
from claimkit.llm.bpe import byte_symbols
from claimkit.llm.byte_bpe import SPLIT_PATTERN, stretches
from claimkit.llm.near_duplicates import mixed, saved
from claimkit.session import run_folder

BYTE_MODEL = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
FAN_IN = 32
UNITS_AT_ONCE = 16
NO_IDS = np.empty(0, np.int64)

# Both tokenizers start a new token here, whatever came before.
UNITS = re.compile(r"(?<=\S)(?=[ \n])")


class PerfectHash:
    """Numbers the given distinct keys from 0 up, without gaps.

    Keys are hashed into a bit array; those that collide go on to a further, smaller
    array, and so on. A key's number is that of its bit among all set bits.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, int]] = []
        bits: list[np.ndarray] = []
        left, start = keys.astype(np.uint64), 0
        while len(left):
            size = 2 * len(left) + 63 & ~63
            self.levels.append((start, size))
            at = self._bit(left, len(bits), size)
            alone = np.bincount(at, minlength=size) == 1
            bits.append(alone)
            left, start = left[~alone[at]], start + size
        flat = np.concatenate([*bits, np.zeros(64, bool)])
        self.words = np.packbits(flat, bitorder="little").view(np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self._number(keys.astype(np.uint64))] = keys

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys, level + 1) % np.uint64(size)).astype(np.int64)

    def _number(self, keys: np.ndarray) -> np.ndarray:
        out = np.zeros(len(keys), np.int64)
        open_ = np.arange(len(keys))
        for level, (start, size) in enumerate(self.levels):
            at = start + self._bit(keys[open_], level, size)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            out[open_[hit]] = (self.before[at >> 6] + np.bitwise_count(below))[hit]
            open_ = open_[~hit]
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of keys. Raises KeyError if one was not given at the start."""
        keys = keys.astype(np.uint64)
        number = self._number(keys)
        if len(keys) and not (self.keys[number] == keys).all():
            raise KeyError("a pair of tokens that cannot end together")
        return number


class TokenBytes:
    """The bytes that token ids stand for, looked up for many ids at once."""

    def __init__(self, tokens: dict[int, bytes]):
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.array([len(token) for token in ordered])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.all_bytes = np.frombuffer(b"".join(ordered), np.uint8)

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self.sizes[ids])

    def spell(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens in a row."""
        if not len(ids):
            return b""
        sizes, ends = self.sizes[ids], self.ends(ids)
        return self.all_bytes[np.arange(ends[-1]) + np.repeat(self.starts[ids] - ends + sizes, sizes)].tobytes()


class Aligned(NamedTuple):
    """Texts as lists of units, and what is known of each different unit."""

    units: np.ndarray
    """The numbers of the units of all texts in a row."""
    ends: np.ndarray
    """Where the units of each text end in that row."""
    n_a: np.ndarray
    n_b: np.ndarray
    n_links: np.ndarray
    places: np.ndarray
    """The places of the links of all different units in a row."""
    groups: list[bytes]
    """Each unit's groups as text, with a semicolon after each group."""


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens.

    The first file is one of the ``tokenizers`` library for byte-level BPE whose ids
    ascend with the merges, the second a SentencePiece model with byte fallback whose
    pieces have a space at their beginning only.
    """

    def __init__(self, byte_path: str, piece_path: str):
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        with open(byte_path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.first_bytes = {
            i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items() if set(token) <= byte_of.keys()
        }
        ranks = {token: i for i, token in self.first_bytes.items()}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_file=piece_path)
        self.second_bytes = {
            i: self._piece_bytes(i)
            for i in range(self.second.vocab_size())
            if not self.second.is_control(i) and not self.second.is_unknown(i)
        }
        self.first_table, self.second_table = TokenBytes(self.first_bytes), TokenBytes(self.second_bytes)
        self.places = PerfectHash(self._possible_links())
        numbers = range(max(len(self.first_table.sizes), len(self.second_table.sizes)))
        self.written = [np.array([f"{i}{mark}".encode() for i in numbers], object) for mark in ",|;"]

    def _piece_bytes(self, piece: int) -> bytes:
        text = self.second.id_to_piece(piece)
        return bytes([int(text[3:-1], 16)]) if self.second.is_byte(piece) else text.replace("▁", " ").encode()

    def _possible_links(self) -> np.ndarray:
        """All pairs of tokens of which one is the end of the other."""
        by_bytes: list[dict[bytes, list[int]]] = [{}, {}]
        for found, tokens in zip(by_bytes, (self.first_bytes, self.second_bytes)):
            for i, token in tokens.items():
                found.setdefault(token, []).append(i)
        ends = lambda token, start: (token[k:] for k in range(start, len(token)))
        longer_first = (
            a << 32 | b for a, token in self.first_bytes.items() for end in ends(token, 0) for b in by_bytes[1].get(end, ())
        )
        longer_second = (
            a << 32 | b for b, token in self.second_bytes.items() for end in ends(token, 1) for a in by_bytes[0].get(end, ())
        )
        return np.fromiter(chain(longer_first, longer_second), np.int64)

    def _encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both tokenizers for all units in a row. Only the last unit may end
        with white space, which could run into the next one."""
        a = self.first.encode_to_numpy("".join(units), disallowed_special=()).astype(np.int64)
        # A letter in front keeps the second tokenizer from adding a space; it is one token.
        parts = ["".join(["a", *units[k : k + UNITS_AT_ONCE]]) for k in range(0, len(units), UNITS_AT_ONCE)]
        b = chain.from_iterable(found[1:] for found in self.second.encode(parts, num_threads=1))
        return a, np.fromiter(b, np.int64)

    def _fitting(self, units: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The units whose tokens stand for their own bytes, with the ids of both kinds."""
        if not units:
            return [], NO_IDS, NO_IDS
        a, b = self._encode(units)
        if self.first_table.spell(a) == self.second_table.spell(b) == "".join(units).encode():
            return units, a, b
        if len(units) == 1:
            return [], NO_IDS, NO_IDS
        half = len(units) // 2
        left, right = self._fitting(units[:half]), self._fitting(units[half:])
        return left[0] + right[0], np.concatenate([left[1], right[1]]), np.concatenate([left[2], right[2]])

    def align(self, texts: list[str], with_groups: bool) -> Aligned:
        """Align texts, each after a space; one whose tokens do not stand for its own
        bytes has no units. Groups are written as text only on request."""
        # The second tokenizer takes the mark for a space.
        split = [[u for p in stretches(" " + t) for u in UNITS.split(p)] if t and "▁" not in t else [] for t in texts]
        number = dict.fromkeys(chain.from_iterable(split), -1)
        open_ended = {doc[-1] for doc in split if doc and doc[-1][-1].isspace()}
        parts = [[unit for unit in number if unit not in open_ended], *([unit] for unit in open_ended)]
        found = [self._fitting(part) for part in parts]
        units = [unit for part in found for unit in part[0]]
        a, b = (np.concatenate([part[k] for part in found]) for k in (1, 2))
        number.update(zip(units, range(len(units))))

        _, i, j = np.intersect1d(self.first_table.ends(a), self.second_table.ends(b), True, return_indices=True)
        unit_ends = np.cumsum(pa.compute.binary_length(pa.array(units, pa.string())), dtype=np.int64)
        a_ends, b_ends = (
            np.searchsorted(table.ends(ids), unit_ends, "right")
            for table, ids in ((self.first_table, a), (self.second_table, b))
        )
        n_a, n_b, n_links = (np.diff(ends, prepend=0) for ends in (a_ends, b_ends, np.searchsorted(i, a_ends)))
        groups = self._groups(a, b, i, j, n_a + n_b) if with_groups else []
        used = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64)
        sizes = np.array([len(doc) for doc in split], np.int64)
        if (used < 0).any():
            owner = np.repeat(np.arange(len(split)), sizes)
            unfit = np.bincount(owner[used < 0], minlength=len(split)) > 0
            used, sizes = used[~unfit[owner]], np.where(unfit, 0, sizes)
        return Aligned(
            used,
            np.cumsum(sizes),
            n_a,
            n_b,
            n_links,
            self.places.find(a[i] << 32 | b[j]),
            groups,
        )

    def _groups(self, a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Write groups of tokens, which end at ``i`` and ``j``, for units of these sizes.

        A group is its tokens of the first kind, then those of the second.
        """
        a_place = np.arange(len(a)) + np.concatenate([[0], j + 1])[np.searchsorted(i, np.arange(len(a)))]
        b_place = np.arange(len(b)) + (i + 1)[np.searchsorted(j, np.arange(len(b)))]
        written = np.empty(len(a) + len(b), object)
        written[a_place], written[b_place] = self.written[0][a], self.written[0][b]
        written[a_place[i]], written[b_place[j]] = self.written[1][a[i]], self.written[2][b[j]]
        tokens, ends = written.tolist(), np.cumsum(sizes).tolist()
        return [b"".join(tokens[start:end]) for start, end in zip([0, *ends], ends)]


@functools.cache
def aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))


def add_up(vectors: DataFrame, folder: str) -> np.ndarray:
    """Add the rows' vectors of 64-bit numbers up, at most FAN_IN at a time."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = None
        for batch in batches:
            for value in batch.column("counts"):
                vector = np.frombuffer(value.as_buffer(), np.int64)
                result = vector.copy() if result is None else result + vector
        if result is not None:
            yield pa.RecordBatch.from_arrays([pa.array([result.tobytes()], pa.binary())], names=["counts"])

    spark = vectors.sparkSession
    vectors = saved(spark, vectors, f"{folder}/0")
    level = 0
    while (n := vectors.count()) > 1:
        level += 1
        vectors = vectors.repartition(-(-n // FAN_IN)).mapInArrow(total, "counts binary")
        vectors = saved(spark, vectors, f"{folder}/{level}")
    row = vectors.first()
    return np.frombuffer(row.counts, np.int64) if row else np.empty(0, np.int64)


def count_links(docs: DataFrame, paths: tuple[str, str], folder: str, text_column: str = "text") -> np.ndarray:
    """How often each possible pair is linked in all texts, by its place."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = aligner(*paths)
        total = np.zeros(len(model.places.keys), np.int64)
        for batch in text_slices(batches):
            found = model.align([text or "" for text in batch.column("text").to_pylist()], False)
            times = np.repeat(np.bincount(found.units, minlength=len(found.n_links)), found.n_links)
            np.add.at(total, found.places, times)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["counts"])

    rows = docs.select(F.col(text_column).cast("string").alias("text"))
    return add_up(rows.mapInArrow(count, "counts binary"), folder)


def align_tokens(
    docs: DataFrame,
    byte_path: str | None = None,
    piece_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Align the tokens of a byte-level and of a SentencePiece tokenizer.

    Both encode each whole text after a space, without special tokens. Returns one
    row per row of ``docs``: the id column, ``n_a`` and ``n_b`` (tokens of either),
    ``n_groups`` and ``n_links`` (places where tokens of both end), ``n_best`` (links
    whose pair is the most frequent one for its SentencePiece token, ties included),
    ``count_sum`` (the pairs' frequencies in all texts, over the links) and
    ``groups``, such as ``a1,a2|b1;a3|b2,b3`` with decimal ids. Null and empty texts,
    and those that a tokenizer changes, have zeros and an empty string.
    """
    spark = docs.sparkSession
    paths = byte_path or tokenizer_path(BYTE_MODEL), piece_path or tokenizer_path(PIECE_MODEL)
    counts = count_links(docs, paths, run_folder(spark, "token_links"), text_column)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = aligner(*paths)
        known = counts if len(counts) else np.zeros(len(model.places.keys), np.int64)
        second = (model.places.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        highest = np.zeros(model.second.vocab_size(), np.int64)
        np.maximum.at(highest, second, known)
        best = (known == highest[second]).astype(np.int64)
        for batch in text_slices(batches):
            found = model.align([text or "" for text in batch.column("text").to_pylist()], True)
            begins = np.cumsum(found.n_links) - found.n_links
            sums = [np.add.reduceat(values[found.places], begins) if len(begins) else begins for values in (best, known)]
            per_unit = [found.n_a, found.n_b, found.n_links, found.n_links, *sums]
            before = [np.concatenate([[0], np.cumsum(values[found.units])]) for values in per_unit]
            begins = np.concatenate([[0], found.ends[:-1]]).astype(np.int64)
            numbers = [sums[found.ends] - sums[begins] for sums in before]
            written = [found.groups[unit] for unit in found.units.tolist()]
            groups = [b"".join(written[start:end])[:-1] for start, end in zip(begins.tolist(), found.ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    *(pa.array(column, pa.int64()) for column in numbers),
                    pa.array(groups, pa.binary()).cast(pa.string()),
                ],
                names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
            )

    rows = _texts(docs, id_column, text_column)
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(
        look_up,
        f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string",
    )
    return found.withColumnRenamed("id", id_column)

"""Byte-level BPE for files of token ranks, many pieces at a time.

Texts are cut into pieces by a pattern. A piece that is a token has its id. The
others are merged together: pieces of about the same length are the rows of one
padded matrix, and in each round every row merges its leftmost pair of the lowest
rank. Ranks of pairs come from a hash table. Merged rows close their gap, and rows
without a pair left leave the matrix.
"""

from __future__ import annotations

import base64
import functools
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimkit.llm.batches import PieceCache, text_slices, tokenizer_path
from claimkit.llm.bpe import NO_MERGE, RankTree

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32((1 << 31) - 1)
LONGEST_ROW = 512
"""Bytes of a piece that still goes into a matrix, whose work grows with their square."""
CACHED_PIECES = 150_000
STRETCH = 1 << 20

# Where white space follows another character, a new piece begins whatever came before.
FRESH_START = re.compile(r"(?<=\S)(?=[ \n])")


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """Cut a long text where a new piece begins anyway, into parts of ``size``
    characters or a little more."""
    start = 0
    while len(text) - start > size and (cut := FRESH_START.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class PairTable:
    """An open hash table from pairs of token ids to the id of both together."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        bits = int(4 * len(pairs)).bit_length()
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1)
        self.merged = np.full(1 << bits, NONE)
        at = self._home(pairs)
        while len(pairs):
            free = np.flatnonzero(self.keys[at] == -1)
            slots, first = np.unique(at[free], return_index=True)
            placed = free[first]
            self.keys[slots], self.merged[slots] = pairs[placed], merged[placed]
            left = np.ones(len(pairs), bool)
            left[placed] = False
            pairs, merged, at = pairs[left], merged[left], at[left] + 1 & self.mask

    def _home(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair, which is its rank too, or NONE."""
        pairs = (left.astype(np.int64) << 32 | right).ravel()
        at = self._home(pairs)
        found = self.keys[at]
        out = np.where(found == pairs, self.merged[at], NONE)
        open_ = np.flatnonzero((found != pairs) & (found != -1))
        while len(open_):
            at[open_] = at[open_] + 1 & self.mask
            found = self.keys[at[open_]]
            hit = found == pairs[open_]
            out[open_[hit]] = self.merged[at[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out.reshape(left.shape)


class ByteBpe:
    """Encoder and decoder for one file of token ranks."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as file:
            lines = [line.split() for line in file if line.strip()]
        self.ranks = ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        cuts = (
            (ranks[token[:k]] << 32 | ranks[token[k:]], rank)
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        )
        self.pairs = PairTable(*np.array(list(cuts)).T)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(token) for token in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.all_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.split = regex.compile(pattern).findall
        self.pieces = PieceCache(lambda piece: self.encode_pieces([piece])[0], self.encode_pieces, CACHED_PIECES)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts as unsigned 32-bit numbers. New pieces of many
        texts are merged together."""
        out: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []
        size = 0
        for i, text in enumerate(texts):
            for part in stretches(text):
                waiting.append((i, self.split(part)))
                size += len(part)
                if size >= STRETCH:
                    self._join(waiting, out)
                    waiting, size = [], 0
        self._join(waiting, out)
        return [b"".join(parts) for parts in out]

    def _join(self, waiting: list[tuple[int, list[str]]], out: list[list[bytes]]) -> None:
        self.pieces.learn(chain.from_iterable(pieces for _, pieces in waiting))
        for i, pieces in waiting:
            out[i].append(b"".join(map(self.pieces.__getitem__, pieces)))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens in a row."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        if not len(ends):
            return b""
        return self.all_bytes[np.arange(ends[-1]) + np.repeat(self.starts[ids] - ends + sizes, sizes)].tobytes()

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces as the pattern cuts them."""
        data = [piece.encode() for piece in pieces]
        known = [self.ranks.get(piece) for piece in data]
        out = [b"" if rank is None else array("I", (rank,)).tobytes() for rank in known]
        widths: dict[int, list[int]] = {}
        for i, rank in enumerate(known):
            if rank is None:
                widths.setdefault((len(data[i]) - 1).bit_length(), []).append(i)
        for bits, chosen in widths.items():
            rows = [data[i] for i in chosen]
            merged = self._merge_rows(rows, 1 << bits) if 1 << bits <= LONGEST_ROW else map(self._merge_long, rows)
            for i, ids in zip(chosen, merged):
                out[i] = ids
        return out

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        sizes = np.array([len(piece) for piece in pieces])
        table = np.frombuffer(b"".join([piece.ljust(width, b"\0") for piece in pieces]), np.uint8)
        place = np.arange(width)
        ids = np.where(place < sizes[:, None], self.bytes[table.reshape(-1, width)], np.int32(-1))
        ranks = np.full(ids.shape, NONE)
        ranks[:, :-1] = np.where(ids[:, 1:] >= 0, self.pairs.find(ids[:, :-1], ids[:, 1:]), NONE)
        out = [b""] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(axis=1)
            low = ranks[np.arange(len(rows)), at]
            done = low == NONE
            for row, tokens in zip(rows[done].tolist(), ids[done]):
                out[row] = tokens[tokens >= 0].tobytes()
            rows, ids, ranks, at, low = (x[~done] for x in (rows, ids, ranks, at, low))
            each = np.arange(len(rows))
            # All that follows the pair moves up by one place; what is moved in at the end is padding.
            behind = place > at[:, None]
            ids = np.where(behind, np.pad(ids[:, 1:], ((0, 0), (0, 1)), constant_values=-1), ids)
            ranks = np.where(behind, np.pad(ranks[:, 1:], ((0, 0), (0, 1)), constant_values=NONE), ranks)
            ids[each, at] = low
            for first in (at - 1, at):
                right = np.minimum(first + 1, width - 1)
                inside = (first >= 0) & (first + 1 < width) & (ids[each, right] >= 0)
                some = each[inside]
                pair = ids[some, first[inside]], ids[some, right[inside]]
                ranks[some, first[inside]] = self.pairs.find(*pair)
                ranks[each[~inside & (first >= 0)], first[~inside & (first >= 0)]] = NONE
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """Merge one long piece pair by pair; a segment tree keeps the lowest rank."""
        ids = self.bytes[np.frombuffer(piece, np.uint8)]
        found = self.pairs.find(ids[:-1], ids[1:])
        tree = RankTree([NO_MERGE if rank == NONE else rank for rank in found.tolist()])
        ids = ids.tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merged = functools.cache(lambda a, b: int(self.pairs.find(np.array([a]), np.array([b]))[0]))

        def rank(left: int, right: int) -> int:
            known = merged(ids[left], ids[right])
            return NO_MERGE if known == NONE else known

        while (at := tree.best()) is not None:
            gone = after[at]
            ids[at] = merged(ids[at], ids[gone])
            ids[gone] = -1
            after[at] = following = after[gone]
            if gone < n - 1:
                tree.set(gone, NO_MERGE)
            if following < n:
                before[following] = at
            tree.set(at, rank(at, following) if following < n else NO_MERGE)
            if (left := before[at]) >= 0:
                tree.set(left, rank(left, at))
        return array("I", [i for i in ids if i >= 0]).tobytes()


@functools.cache
def byte_bpe(path: str) -> ByteBpe:
    return ByteBpe(path)


def encode_bytes(
    docs: DataFrame, path: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every whole text by a file of token ranks and decode the ids again.

    Returns one row per row of ``docs``: the id column, ``token_ids``
    (array<int>) and ``decoded`` (binary, UTF-8). A null or empty text has no ids
    and decodes to nothing. There are no special tokens: their strings are plain
    text. Repeated rows are kept, other columns are left out, nothing is shuffled.
    """
    path = path or tokenizer_path(RANK_FILE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_bpe(path)
        for batch in text_slices(batches):
            ids = model.encode([text or "" for text in batch.column("text").to_pylist()])
            values = np.frombuffer(b"".join(ids), np.int32)
            offsets = np.cumsum([0, *map(len, ids)]) // 4
            decoded = [model.decode(values[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)),
                    pa.array(decoded, pa.binary()),
                ],
                names=["id", "token_ids", "decoded"],
            )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(run, f"id {kind}, token_ids array<int>, decoded binary")
    return encoded.withColumnRenamed("id", id_column)

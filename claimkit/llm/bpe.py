"""Byte-pair encoding and decoding with a segment tree over the merge ranks.

The tokenizer file is one of the ``tokenizers`` library: a BPE model with an
end-of-word suffix, whose texts are composed (NFC), lower-cased and cut into
words by a pattern. White space always separates words, so each piece between
white space is encoded on its own and its result kept for the next time.

Long words have a segment tree each. Short words, which are nearly all, are merged
many at a time: their trees are rows of one table and take their steps together.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimkit.llm.batches import PieceCache, text_bytes, text_slices, tokenizer_path

WORD_MODEL = "word_bpe_49k.json"
NO_MERGE = 1 << 60


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies:
    itself if it prints, else the next free character from U+0100 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


class RankTree:
    """A segment tree of minima over the ranks of adjacent pairs.

    A leaf holds ``rank * size + position``, so the root is the lowest rank and,
    among equal ranks, the leftmost pair.
    """

    def __init__(self, ranks: list[int]):
        self.size = size = 1 << max(0, (len(ranks) - 1).bit_length())
        self.nodes = nodes = [NO_MERGE] * (2 * size)
        for i, rank in enumerate(ranks):
            if rank != NO_MERGE:
                nodes[size + i] = rank * size + i
        for i in range(size - 1, 0, -1):
            a, b = nodes[2 * i], nodes[2 * i + 1]
            nodes[i] = a if a < b else b

    def set(self, position: int, rank: int) -> None:
        nodes, i = self.nodes, self.size + position
        nodes[i] = NO_MERGE if rank == NO_MERGE else rank * self.size + position
        while i > 1:
            a, b = nodes[i], nodes[i ^ 1]
            i >>= 1
            low = a if a < b else b
            if nodes[i] == low:
                break
            nodes[i] = low

    def best(self) -> int | None:
        """Position of the pair to merge next, or None if no pair can merge."""
        low = self.nodes[1]
        return None if low == NO_MERGE else low % self.size


class WordBpe:
    """Encoder and decoder for one tokenizer file.

    Words and pieces are encoded to a pair: the ids (unsigned 32-bit) and the
    tokens' strings, each followed by a space as a file without a decoder asks.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        suffix: str = model.get("end_of_word_suffix") or ""
        split = next(s for s in spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split")
        self.find_words = regex.compile(split["pattern"]["Regex"]).findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.merges = {
            (ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(model["merges"])
        }
        ordered = sorted((a << 32 | b, rank) for (a, b), (rank, _) in self.merges.items())
        self.pairs, self.ranks = np.array(ordered).T.copy()
        self.merged_ids = np.array([ids[a + b] for a, b in model["merges"]])
        symbols = byte_symbols()
        self.first = np.array([ids[s] for s in symbols])
        self.last = np.array([ids[s + suffix] for s in symbols])
        self.strings = {i: f"{t} ".encode() for t, i in (ids | self.special).items()}
        self.words = PieceCache(self.word, self.short_words)

    def _both(self, ids: list[int]) -> tuple[bytes, bytes]:
        return array("I", ids).tobytes(), b"".join([self.strings[i] for i in ids])

    def word(self, word: bytes) -> tuple[bytes, bytes]:
        """Encode one word: merge the best pair until none is left."""
        ids = self.first[list(word)].tolist()
        ids[-1] = int(self.last[word[-1]])
        n = len(ids)
        merges = self.merges
        none = (NO_MERGE, -1)
        tree = RankTree([merges.get(pair, none)[0] for pair in zip(ids, ids[1:])] or [NO_MERGE])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (at := tree.best()) is not None:
            gone = after[at]
            ids[at] = merges[ids[at], ids[gone]][1]
            ids[gone] = -1
            after[at] = nxt = after[gone]
            if gone < n - 1:
                tree.set(gone, NO_MERGE)
            if nxt < n:
                before[nxt] = at
                tree.set(at, merges.get((ids[at], ids[nxt]), none)[0])
            else:
                tree.set(at, NO_MERGE)
            if (left := before[at]) >= 0:
                tree.set(left, merges.get((ids[left], ids[at]), none)[0])
        return self._both([i for i in ids if i >= 0])

    def short_words(self, words: list[bytes]) -> list[tuple[bytes, bytes]]:
        """Encode many short words, those of about the same length together."""
        sizes = np.array([len(word) for word in words])
        widths = 1 << np.ceil(np.log2(sizes + 2)).astype(int)
        out: list[tuple[bytes, bytes]] = [(b"", b"")] * len(words)
        for width in np.unique(widths).tolist():
            chosen = np.flatnonzero(widths == width).tolist()
            ids = self._merge_together([words[i] for i in chosen], sizes[chosen], width)
            tokens = ids[ids >= 0].tolist()
            ends = np.cumsum((ids >= 0).sum(axis=1)).tolist()
            for i, start, end in zip(chosen, [0, *ends], ends):
                out[i] = self._both(tokens[start:end])
        return out

    def _rank_leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Leaves ``rank * width + place`` of pairs; -1 on either side never merges."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0), self.ranks[at] * width + place, NO_MERGE)

    def _merge_together(self, words: list[bytes], sizes: np.ndarray, width: int) -> np.ndarray:
        """Ids of words of up to ``width - 2`` bytes, one row each, with -1 in all
        other places. Each word has its segment tree in a row of ``trees``: the root
        is at 1 and the leaf of the pair that begins at place p at ``width + p``."""
        rows = np.arange(len(words))
        table = np.frombuffer(b"".join([b"\0" + w.ljust(width - 1, b"\0") for w in words]), np.uint8)
        place = np.arange(width)
        inside = (place > 0) & (place <= sizes[:, None])
        ids = np.where(inside, self.first[table.reshape(-1, width)], -1)
        ids[rows, sizes] = self.last[table.reshape(-1, width)[rows, sizes]]
        after, before = np.tile(place + 1, (len(words), 1)), np.tile(place - 1, (len(words), 1))
        trees = np.full((len(words), 2 * width), NO_MERGE)
        trees[:, width:-1] = self._rank_leaves(ids[:, :-1], ids[:, 1:], place[:-1], width)
        for i in range(width - 1, 0, -1):
            trees[:, i] = np.minimum(trees[:, 2 * i], trees[:, 2 * i + 1])
        while len(rows := rows[trees[rows, 1] != NO_MERGE]):
            rank, at = np.divmod(trees[rows, 1], width)
            gone = after[rows, at]
            following, left = after[rows, gone], before[rows, at]
            ids[rows, at] = new = self.merged_ids[rank]
            ids[rows, gone] = -1
            after[rows, at] = following
            before[rows, following] = at
            node = np.stack([gone, at, left]) + width
            trees[rows, node[0]] = NO_MERGE
            trees[rows, node[1]] = self._rank_leaves(new, ids[rows, following], at, width)
            trees[rows, node[2]] = self._rank_leaves(ids[rows, left], new, left, width)
            while node[0, 0] > 1:
                node >>= 1
                trees[rows, node] = np.minimum(trees[rows, 2 * node], trees[rows, 2 * node + 1])
        return ids

    def _join(self, words: list[str]) -> tuple[bytes, bytes]:
        found = [self.words[word.encode()] for word in words]
        return b"".join([f[0] for f in found]), b"".join([f[1] for f in found])

    def piece(self, piece: bytes) -> tuple[bytes, bytes]:
        """Encode a piece without white space; the strings of special tokens get
        their ids."""
        out = [
            self._both([self.special[part]]) if part in self.special else self._join(self.find_words(plain(part)))
            for part in self.special_pattern.split(piece.decode())
        ]
        return b"".join([o[0] for o in out]), b"".join([o[1] for o in out])

    def pieces(self, pieces: list[bytes]) -> list[tuple[bytes, bytes]]:
        """Encode many pieces; all their new words are merged together."""
        lines = b"\n".join(pieces).decode()
        if self.special_pattern.search(lines):
            return [self.piece(piece) for piece in pieces]
        split = [self.find_words(line) for line in plain(lines).split("\n")]
        self.words.learn(word.encode() for words in split for word in words)
        return [self._join(words) for words in split]


def plain(text: str) -> str:
    """Composed and lower-cased text. Each letter is lower-cased alone, so a final
    capital sigma is no special case."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@functools.cache
def word_bpe(path: str) -> tuple[WordBpe, PieceCache]:
    model = WordBpe(path)
    return model, PieceCache(model.piece, model.pieces)


def encode_texts(
    docs: DataFrame, path: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns one row per row of ``docs``: the id column, ``token_ids``
    (array<int>) and ``decoded``. A null text counts as empty, and an empty text
    has no ids and decodes to an empty string. Repeated rows are kept, other
    columns are left out. The rows stay in their partitions: nothing is shuffled.
    """
    path = path or tokenizer_path(WORD_MODEL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, pieces = word_bpe(path)
        for batch in text_slices(batches):
            ids, decoded = [], []
            split = [text.split() for text in text_bytes(batch)]
            pieces.learn(chain.from_iterable(split))
            for words in split:
                found = [pieces[p] for p in words]
                ids.append(b"".join([f[0] for f in found]))
                decoded.append(b"".join([f[1] for f in found])[:-1])
            offsets = np.cumsum([0, *map(len, ids)]) // 4
            values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values),
                    pa.array(decoded, pa.binary()).cast(pa.string()),
                ],
                names=["id", "token_ids", "decoded"],
            )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, token_ids array<int>, decoded string").withColumnRenamed(
        "id", id_column
    )


def token_digests(encoded: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text, to
    compare two encodings without keeping either."""
    return encoded.select(
        id_column,
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

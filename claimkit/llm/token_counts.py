"""Token counts of texts of any length.

A huge text is encoded in overlapping chunks. Wherever white space follows
another character, the tokenizer starts a new word whatever came before, so a
token boundary there is the same in every chunk that holds it. Two chunks are
spliced at such a place in their overlap; without one, the overlap widens.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimkit.llm.batches import PieceCache, text_slices, tokenizer_path

BYTE_MODEL = "byte_bpe_50k.json"
CHUNK = 32_768
OVERLAP = 256

# The tokenizer's white space: Python's without the four separators U+001C to U+001F.
STABLE = re.compile(r"(?<=\S)[^\S\x1c-\x1f]")
PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def count_spliced(
    text: str, starts: Callable[[str], list[int]], chunk: int = CHUNK, overlap: int = OVERLAP
) -> int:
    """Count the tokens of ``text`` without encoding it as a whole.

    ``starts`` gives where each token of a string begins. Memory is bounded by
    the chunk unless the text has no white space over longer stretches.
    """

    def encode(begin: int, end: int) -> list[int]:
        return [begin + s for s in starts(text[begin:end])]

    total = counted_to = begin = 0
    size = chunk
    end = min(len(text), size)
    tokens = encode(begin, end)
    while end < len(text):
        width, splice = overlap, None
        while splice is None and width < end - begin:
            following = end - width
            after = encode(following, min(len(text), following + chunk + width))
            both = set(tokens).intersection(after)
            places = (m.start() for m in STABLE.finditer(text, following + 1, end))
            splice = next((p for p in places if p > counted_to and p in both), None)
            width *= 2
        if splice is None:  # nowhere to splice: take a longer chunk
            size *= 2
            end = min(len(text), begin + size)
            tokens = encode(begin, end)
            continue
        total += sum(counted_to <= t < splice for t in tokens)
        counted_to, begin, tokens = splice, following, after
        end = min(len(text), following + chunk + width // 2)
        size = end - begin
    return total + sum(t >= counted_to for t in tokens)


class Counter:
    """Counts tokens as one tokenizer file gives them."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = PieceCache(lambda piece: len(self._encode(piece).ids), self._count_many)

    def _encode(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _count_many(self, pieces: list[str]) -> list[int]:
        """Count many pieces in one go. A text made of them is cut at the same places
        again if each begins with white space and ends with something else."""
        whole = [STABLE.match(f"x{piece}", 1) is not None and not piece[-1].isspace() for piece in pieces]
        joined = [piece for piece, fits in zip(pieces, whole) if fits]
        begins = np.cumsum([0, *map(len, joined)])
        starts = [start for start, _ in self._encode("".join(joined)).offsets]
        counts = iter(np.diff(np.searchsorted(starts, begins)).tolist())
        return [next(counts) if fits else len(self._encode(piece).ids) for piece, fits in zip(pieces, whole)]

    def count(self, texts: list[str]) -> list[int]:
        # The places where long texts are spliced cut shorter ones into words met before.
        short = [PIECES.findall(text) if len(text) <= CHUNK else () for text in texts]
        self.pieces.learn(chain.from_iterable(short))
        return [
            sum(map(self.pieces.__getitem__, pieces)) if len(text) <= CHUNK else self._count_long(text)
            for text, pieces in zip(texts, short)
        ]

    def _count_long(self, text: str) -> int:
        return count_spliced(text, lambda part: [start for start, _ in self._encode(part).offsets])


@functools.cache
def counter(path: str) -> Counter:
    return Counter(path)


def count_tokens(
    docs: DataFrame,
    path: str | None = None,
    limit: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Count the bytes and tokens of every whole text.

    Returns the id column, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more
    than ``limit`` tokens), one row per row of ``docs``. A null text counts as
    empty. Strings of special tokens inside a text count as the tokenizer takes
    them; no begin, end or padding is added. Nothing is shuffled.
    """
    path = path or tokenizer_path(BYTE_MODEL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(path).count
        for batch in text_slices(batches):
            tokens = count([text or "" for text in batch.column("text").to_pylist()])
            size = pa.compute.fill_null(pa.compute.binary_length(batch.column("text")), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), size.cast(pa.int64()), pa.array(tokens, pa.int64())],
                names=["id", "n_bytes", "n_tokens"],
            )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counts = rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
    return counts.select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )

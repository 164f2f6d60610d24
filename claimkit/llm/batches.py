"""Arrow helpers shared by the jobs that run Python on whole texts."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
"""Text that a task turns into Python objects at a time."""

CACHE_ENTRIES = 60_000
CACHED_PIECE_BYTES = 64
PIECES_AT_ONCE = 8192


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, or else in the folder that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``limit`` bytes of text, where
    ``column`` holds the texts or, as numbers, their sizes.

    A row is never cut: a longer text makes a slice of its own.
    """
    for batch in batches:
        texts = batch.column(column)
        sizes = texts if pa.types.is_integer(texts.type) else pa.compute.binary_length(texts)
        sizes = pa.compute.fill_null(sizes, 0).to_pylist()
        start = size = 0
        for row, n in enumerate(sizes):
            if size and size + n > limit:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += n
        if start < len(sizes):
            yield batch.slice(start)


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8; a null is an empty text."""
    return [text or b"" for text in batch.column(column).cast(pa.binary()).to_pylist()]


class PieceCache(dict):
    """Results for the pieces of text that come up again and again.

    Once it holds ``entries`` pieces, all become old. An old piece that comes up again
    is taken back, and the others are forgotten with the next change. It never keeps a
    long piece, so its memory is bounded whatever the texts hold.
    """

    def __init__(
        self,
        compute: Callable[[bytes], object],
        compute_many: Callable[[list[bytes]], Iterable[object]] | None = None,
        entries: int = CACHE_ENTRIES,
        keep_old: bool = True,
    ):
        super().__init__()
        self.compute = compute
        self.compute_many = compute_many or (lambda pieces: map(compute, pieces))
        self.entries = entries
        self.keep_old = keep_old
        self.old: dict[bytes, object] = {}

    def _make_room(self) -> None:
        if len(self) >= self.entries:
            self.old = dict(self) if self.keep_old else {}
            self.clear()

    def __missing__(self, piece: bytes):
        value = self.old[piece] if piece in self.old else self.compute(piece)
        if len(piece) <= CACHED_PIECE_BYTES:
            self._make_room()
            self[piece] = value
        return value

    def learn(self, pieces: Iterable[bytes]) -> None:
        """Compute the new ones among the pieces of a slice of text together, which
        costs much less than one by one."""
        self._make_room()
        missing = {p for p in pieces if p not in self}
        known = missing & self.old.keys()
        self.update((p, self.old[p]) for p in known)
        new = [p for p in missing - known if len(p) <= CACHED_PIECE_BYTES]
        for start in range(0, len(new), PIECES_AT_ONCE):
            block = new[start : start + PIECES_AT_ONCE]
            self.update(zip(block, self.compute_many(block), strict=True))


def computed_once(column: Column) -> Column:
    """The same column, fenced off from the optimizer.

    Spark copies a column's expression into every filter on it and may then
    evaluate it for each element of an array. It leaves alone what depends on the
    row's number, so the condition here, which always holds, keeps a costly
    expression in one place.
    """
    return F.when(F.monotonically_increasing_id() >= 0, column)

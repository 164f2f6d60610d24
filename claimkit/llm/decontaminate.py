"""Training passages that hold benchmark items.

The test items form an inverted index with BM25 weights, each item's weights
scaled so that the whole item scores 1. The threshold is known beforehand, so
the pivots of a block-max WAND search are too: an item can only reach the
threshold with one of its rarest terms, and it is looked up by those alone. A
block of items is skipped if the highest weights in the block can't reach the
threshold. Every window of every text is a query, and nothing above the threshold
is left out; what is found is then checked word by word.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimkit.llm.batches import text_bytes, text_slices

THRESHOLD = 0.7
OVERLAP = 0.8
SHINGLE = 5
SEGMENT = 128
"""Words of an item that are looked for together; longer items are cut."""
BLOCK = 16
ITEMS_AT_ONCE = 20_000
K1, B = 1.2, 0.75

PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Words without ASCII punctuation, A-Z lower-cased."""
    return text.translate(PLAIN).split()


def runs(words: list[bytes]) -> set[bytes]:
    """Runs of five words; a shorter text is one run."""
    return {b" ".join(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))}


class ItemIndex:
    """An inverted index of test items: (id, question, answer, is_text) with empty
    answers allowed. An item that ``is_text`` has no answer of its own, only a last
    sentence: a passage that holds enough of the whole item holds the item."""

    def __init__(self, items: list[tuple[int, bytes, bytes, bool]]):
        self.parts: list[tuple[int, list[list[set[bytes]]]]] = []
        texts: list[list[bytes]] = []
        for item, question, answer, is_text in items:
            asked, answered = words_of(question), words_of(answer)
            whole = asked + answered
            for start in range(0, len(whole), SEGMENT):
                part = whole[start : start + SEGMENT]
                if start and len(part) < SEGMENT // 4:
                    part = whole[-SEGMENT:]
                proofs = [[runs(part)]]
                if len(whole) <= SEGMENT and asked and answered:
                    both = [runs(asked), runs(answered)]
                    proofs = [both, *proofs] if is_text else [both]
                self.parts.append((item, proofs))
                texts.append(part)
        self.window = 2 * max(map(len, texts), default=1)
        self._weigh(texts)

    def _weigh(self, texts: list[list[bytes]]) -> None:
        df = Counter(w for text in texts for w in set(text))
        self.vocab = {w: i for i, w in enumerate(df)}
        mean = sum(map(len, texts)) / max(1, len(texts))
        self.weights: list[dict[int, float]] = []
        self.pivots: dict[int, list[int]] = defaultdict(list)
        self.block_max: dict[int, dict[int, float]] = defaultdict(dict)
        for number, text in enumerate(texts):
            norm = K1 * (1 - B + B * len(text) / mean)
            score = {
                w: math.log(1 + (len(texts) - df[w] + 0.5) / (df[w] + 0.5)) * n * (K1 + 1) / (n + norm)
                for w, n in Counter(text).items()
            }
            total = sum(score.values())
            own = {self.vocab[w]: s / total for w, s in score.items()}
            self.weights.append(own)
            # Long words are rare in the corpus too, so they are the cheapest pivots.
            missing = 0.0
            for w in sorted(score, key=lambda w: (df[w], -len(w), w)):
                self.pivots[self.vocab[w]].append(number)
                missing += score[w] / total
                if missing > 1 - THRESHOLD + 1e-9:
                    break
            block = self.block_max[number // BLOCK]
            for term, weight in own.items():
                block[term] = max(block.get(term, 0.0), weight)
        self.is_pivot = np.zeros(len(self.vocab) + 1, bool)
        self.is_pivot[list(self.pivots)] = True

    def search(self, text: bytes) -> dict[int, tuple[float, float]]:
        """Items that some window of the text holds: best score and overlap."""
        words = words_of(text)
        terms = np.fromiter(map(self.vocab.get, words, repeat(-1)), np.int64, len(words))
        step = self.window // 2
        asked: dict[int, set[int]] = defaultdict(set)
        for at in np.flatnonzero(self.is_pivot[terms]).tolist():
            for window in {max(0, at // step - 1), at // step}:
                asked[window].update(self.pivots[int(terms[at])])
        found: dict[int, tuple[float, float]] = {}
        for window, numbers in asked.items():
            start = window * step
            query = set(terms[start : start + self.window].tolist())
            bounds: dict[int, bool] = {}
            passage = None
            for number in numbers:
                block = number // BLOCK
                if len(numbers) > BLOCK and block not in bounds:
                    top = self.block_max[block]
                    bounds[block] = sum(top[t] for t in query if t in top) >= THRESHOLD
                if not bounds.get(block, True):
                    continue
                score = sum(w for t, w in self.weights[number].items() if t in query)
                if score < THRESHOLD:
                    continue
                if passage is None:
                    held = words[start : start + self.window]
                    passage, line = runs(held), b" %b " % b" ".join(held)
                item, proofs = self.parts[number]
                overlap = max(min(_share(part, passage, line) for part in proof) for proof in proofs)
                if overlap >= OVERLAP:
                    found[item] = max(found.get(item, (0.0, 0.0)), (score, overlap))
        return found


def _share(part: set[bytes], passage: set[bytes], line: bytes) -> float:
    if len(part) == 1:
        return float(b" %b " % next(iter(part)) in line)
    return len(part & passage) / len(part)


def split_answer(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Items (``item``, ``question``, ``answer``, ``is_text``) from whole texts: the
    last sentence is taken as the answer, if another one comes before it."""
    text = F.trim(F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    answer = F.regexp_extract(text, r"(?s)^.*[.?!:]\s+(\S.*)$", 1)
    return items.select(
        F.col(id_column).cast("long").alias("item"),
        F.substring(text, F.lit(1), F.length(text) - F.length(answer)).alias("question"),
        answer.alias("answer"),
        F.lit(True).alias("is_text"),
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Search every whole text for the items (``item``, ``question``, ``answer``).

    Question and answer must both be there. Of items with a true ``is_text``, which is
    optional, it is enough that their runs of words are there as a whole.

    Returns one row for each document row and item that it holds: the id column,
    ``item_id``, ``score`` (share of the item's BM25 weight in the passage) and
    ``overlap`` (the lower share of the question's and the answer's runs of five
    words, or the share of the whole item's if that is enough and higher). Null and empty texts or items match nothing. The index goes to the
    executors ITEMS_AT_ONCE items at a time; more items take more passes over the
    texts.
    """
    spark = docs.sparkSession
    if "is_text" not in items.columns:
        items = items.withColumn("is_text", F.lit(False))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    parts = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    found = None
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item", "question"), F.lit(parts)) == part).collect()
        index = spark.sparkContext.broadcast(
            ItemIndex(
                [(r.item, (r.question or "").encode(), (r.answer or "").encode(), bool(r.is_text)) for r in chosen]
            )
        )

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            search = index.value.search
            for batch in text_slices(batches):
                hits = [
                    (row, item, *hit)
                    for row, text in enumerate(text_bytes(batch))
                    for item, hit in search(text).items()
                ]
                at, item, score, overlap = zip(*hits) if hits else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(at, pa.int64())),
                        pa.array(item, pa.int64()),
                        pa.array(score, pa.float64()),
                        pa.array(overlap, pa.float64()),
                    ],
                    names=["id", "item_id", "score", "overlap"],
                )

        hits = rows.mapInArrow(run, f"id {kind}, item_id long, score double, overlap double")
        found = hits if found is None else found.union(hits)
    return found.withColumnRenamed("id", id_column)

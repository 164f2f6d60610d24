"""Byte-level encoding, resampling and token alignment on small invented rows, against
the tokenizer libraries and plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimkit.llm.batches import tokenizer_path
from claimkit.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, ByteBpe, encode_bytes, stretches
from claimkit.llm.resampling import bit_planes, resample, weights
from claimkit.llm.token_alignment import BYTE_MODEL, PIECE_MODEL, Aligner, PerfectHash, align_tokens

SCHEMA = "doc_id long, text string, id string, n_tokens string, weight string"
ODD = [
    None,
    "",
    " \n\t",
    "a",
    " two  spaces \n\n x ",
    "It's <|endoftext|> <s> 12é\x1c\0 日本 👍🏽",
    "x" * 3000,
    "ab " * 20_000,
    "a▁b",
    "same",
    "same",
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "c", "l", "ash") for i, t in enumerate(ODD)] + [(9, "same", "c", None, None), (None, "no id", None, "", "")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def model() -> ByteBpe:
    return ByteBpe(tokenizer_path(RANK_FILE))


def random_texts(n: int, letters: str, length: int) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, length))) for _ in range(n)]


def test_byte_encoding_equals_the_library(odd, model):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=model.ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    rows = encode_bytes(odd).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in odd.collect())
    for r in rows:
        assert (r.token_ids, r.decoded) == (library.encode_ordinary(texts[r.doc_id]), texts[r.doc_id].encode())
    texts = random_texts(500, "etaion 's é日\n\t1🙂", 80) + random_texts(20, "etaionsrh", 1500)
    for text, ids in zip(texts, model.encode(texts), strict=True):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode_ordinary(text)


def test_long_texts_are_cut_where_pieces_begin(model):
    text = "word  two\n\n three 4 " * 200
    parts = list(stretches(text, 50))
    assert len(parts) > 50 and "".join(parts) == text
    assert [p for part in parts for p in model.split(part)] == model.split(text)


def test_weights_from_bit_planes_are_exact():
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 2000, (5, 130)) * (rng.random((5, 130)) < 0.3)
    gains = rng.integers(-9000, 9000, 130)
    owner, bucket = np.nonzero(counts)
    place = np.arange(130)
    sides = [bit_planes(0 * place, place, np.maximum(sign * gains, 0), 1, 130)[:, 0] for sign in (1, -1)]
    assert weights(bit_planes(owner, bucket, counts[owner, bucket], 5, 130), sides).tolist() == (counts @ gains).tolist()


@pytest.mark.parametrize("run", [1, 2])
def test_resampling_equals_plain_python(spark, odd, run):
    words = random_texts(300, "abcdé1", 3)
    rng = random.Random(2)
    texts = [*ODD, *(" ".join(rng.choices(words, k=rng.randint(0, 60))) + ".A-B" for _ in range(300))]
    targets = ["ab a AB", None, texts[-1], texts[-2]]
    buckets = 1000

    def features(text: str | None) -> tuple[Counter, int]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
        runs = [" ".join(found[i : i + n]) for n in range(1, run + 1) for i in range(len(found) - n + 1)]
        return Counter(zlib.crc32(r.encode()) % buckets for r in runs), len(found)

    found = [features(text) for text in texts]
    corpus, target = Counter(), Counter()
    for counts, _ in found:
        corpus.update(counts)
    for text in targets:
        target.update(features(text)[0])
    share = (corpus.total() + buckets) / (target.total() + buckets)
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * share / (corpus[b] + 1))) for b in range(buckets)}
    expected = []
    for i, (counts, n_words) in enumerate(found):
        weight = sum(gain[b] * n for b, n in counts.items())
        number = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((number + 0.5) / 2**32)))
        expected.append((i, counts.total(), weight, weight + noise, n_words))
    fit = sorted((e for e in expected if e[4] >= 20), key=lambda e: (-e[3], e[0]))
    rank = {e[0]: k + 1 for k, e in enumerate(fit[: len(fit) // 10])}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    items = spark.createDataFrame([(t,) for t in targets], "text string")
    rows = resample(docs, items, buckets=buckets, run=run).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(*e[:4], rank.get(e[0])) for e in expected]


def test_resampling_of_odd_and_empty_tables(odd):
    rows = resample(odd, odd.limit(0), min_words=1, percent=100).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 1 + sum(r.n_features > 0 for r in rows)))
    assert len(rows) == odd.count()
    assert resample(odd.limit(0), odd).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 50, 5000))
    table = PerfectHash(keys)
    assert sorted(table.find(keys).tolist()) == list(range(len(keys)))
    with pytest.raises(KeyError):
        table.find(np.array([1 << 51]))


def test_first_tokenizer_of_an_alignment_equals_the_library():
    library = Tokenizer.from_file(tokenizer_path(BYTE_MODEL))
    library.encode_special_tokens = True
    model = Aligner(tokenizer_path(BYTE_MODEL), tokenizer_path(PIECE_MODEL))
    letters = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    texts = [f" a{c}1{c} {c}!{c}" for c in letters]
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert model.first.encode_ordinary(text) == found.ids


def test_alignment_equals_brute_force(spark, odd):
    first, second = Tokenizer.from_file(tokenizer_path(BYTE_MODEL)), SentencePieceProcessor(tokenizer_path(PIECE_MODEL))
    first.encode_special_tokens = True
    model = Aligner(tokenizer_path(BYTE_MODEL), tokenizer_path(PIECE_MODEL))
    texts = [*ODD, *random_texts(400, "etaion 's é日\n\t1🙂\r{;", 60)]

    def groups(text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
        tokens = [model.first_bytes[i] for i in a], [model.second_bytes[i] for i in b]
        if any(b"".join(side) != f" {text}".encode() for side in tokens):
            return []
        out, i, j = [], 0, 0
        while i < len(a):
            p, q = i + 1, j + 1
            while (x := sum(map(len, tokens[0][i:p]))) != (y := sum(map(len, tokens[1][j:q]))):
                p, q = p + (x < y), q + (y < x)
            out.append((a[i:p], b[j:q]))
            i, j = p, q
        return out

    found = [groups(text) for text in texts]
    counts = Counter((a[-1], b[-1]) for doc in found for a, b in doc)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(40)
    for r in align_tokens(docs).collect():
        doc = found[r.doc_id]
        links = [(a[-1], b[-1]) for a, b in doc]
        assert (r.n_a, r.n_b) == (sum(len(a) for a, _ in doc), sum(len(b) for _, b in doc))
        assert r.n_groups == r.n_links == len(doc)
        assert r.n_best == sum(counts[link] == highest[link[1]] for link in links)
        assert r.count_sum == sum(counts[link] for link in links)
        assert r.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in doc)
    assert align_tokens(odd).count() == odd.count()
    assert align_tokens(odd.limit(0)).count() == 0
    assert encode_bytes(odd.limit(0)).count() == 0

"""The text jobs on a folder of tables, each as a function of the session and
the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimkit.llm.bpe import encode_texts, token_digests
from claimkit.llm.byte_bpe import encode_bytes
from claimkit.llm.decontaminate import find_leaks, split_answer
from claimkit.llm.disclosure import find_personal_data, span_report
from claimkit.llm.line_rules import clean_lines, line_passes
from claimkit.llm.main_text import extract_main_text
from claimkit.llm.near_duplicates import near_duplicates
from claimkit.llm.repeats import remove_repeats
from claimkit.llm.resampling import resample
from claimkit.llm.token_alignment import align_tokens
from claimkit.llm.token_counts import count_tokens
from claimkit.llm.token_files import read_index, write_index, write_token_files
from claimkit.llm.url_lists import Rule, judge_urls, noisy_hosts
from claimkit.session import run_folder
from claimkit.sources.tables import read_table

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and return what is read back from
    them: start, number and checksum of each document's ids."""
    target = run_folder(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), f"{target}/records")
    write_index(spark, f"{target}/records", f"{target}/index")
    return read_index(spark, f"{target}/index").select(
        "doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return token_digests(encode_texts(read_table(spark, folder, "documents")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes 512 tokens."""
    return count_tokens(read_table(spark, folder, "documents"))


def line_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it stays after line cleaning."""
    return clean_lines(read_table(spark, folder, "documents")).drop("clean_text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document under shingles of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4).drop("node", "root")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    items = split_answer(read_table(spark, folder, "benchmark"))
    return find_leaks(read_table(spark, folder, "documents"), items)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page may be used: by the rules above, else blocked if its host
    is one of those whose page titles are often noise."""
    pages = read_table(spark, folder, "pages")
    title = F.regexp_extract(F.coalesce("html", F.lit("")), r"(?is)<title[^>]*>([^<]*)", 1)
    return judge_urls(pages, noisy_hosts(pages, line_passes(title)), URL_RULES)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data or terms that disclose it."""
    return span_report(find_personal_data(read_table(spark, folder, "documents")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated strings of 400 bytes."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept_bytes").cast("string")).alias("text"),
    )


def byte_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes decoded from them."""
    return encode_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they look like benchmark items."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document."""
    aligned = align_tokens(read_table(spark, folder, "documents"))
    groups = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", groups).drop("groups")

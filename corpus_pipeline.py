"""From raw documents to token ids for training, in five stages.

Lines that are no prose go first, with the documents that consist of them. One
document of each group of near copies stays. Documents that hold a benchmark item
go, personal data is masked, and what is left is encoded. Each stage is written as
Parquet and read again, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimkit.llm.bpe import encode_texts
from claimkit.llm.decontaminate import find_leaks, split_answer
from claimkit.llm.disclosure import find_personal_data
from claimkit.llm.line_rules import clean_lines
from claimkit.llm.near_duplicates import near_duplicates, saved, with_nodes
from claimkit.session import run_folder
from claimkit.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """Whole rows as one column beside their text, so that no column can clash."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")


def _unpacked(rows: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text)}
    return rows.select(
        *(
            (new[f.name] if f.name in new else F.col("row").getField(f.name)).cast(f.dataType).alias(f.name)
            for f in docs.schema
        )
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass, without their failing lines."""
    judged = clean_lines(_packed(docs), id_column="row").where("kept")
    return _unpacked(judged, docs, F.col("clean_text"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id."""
    stay = near_duplicates(docs).where("kept").groupBy("root").agg(F.min("node").alias("node")).select("node")
    rows = with_nodes(_packed(docs), F.col("row.doc_id"), "row")
    return rows.join(stay, "node", "left_semi").dropDuplicates(["node"]).select("row.*")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    key = F.xxhash64("row.doc_id", "text")
    rows = _packed(docs).withColumn("key", key)
    leaks = find_leaks(rows, split_answer(read_table(spark, sf_dir, "benchmark")), id_column="key")
    leaks = saved(spark, leaks.select("key").distinct(), run_folder(spark, "leaks"))
    return rows.join(leaks, "key", "left_anti").select("row.*")


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and what discloses it masked."""
    return _unpacked(find_personal_data(_packed(docs), id_column="row"), docs, F.col("masked"))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text they stand for."""
    return encode_texts(docs).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a folder of tables through all stages."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(spark, stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs

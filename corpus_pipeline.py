"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Every stage takes (spark, docs, sf_dir) and processes the previous stage's full output. ``sf_dir``
is a directory of Parquet tables: ``documents``, the quality ``labels`` and the ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from linkfold.llm import byte_bpe
from linkfold.llm.corpus import text_or_empty
from linkfold.llm.decontamination import drop_contaminated
from linkfold.llm.line_dedup import remove_shared_lines
from linkfold.llm.quality_rules import filter_quality, learn_quality_rules
from linkfold.llm.queries import BYTE_RANKS_FILE
from linkfold.llm.simhash import drop_near_duplicates
from linkfold.llm.token_ids import tokenizer_path
from linkfold.plans.scratch import materialize, release
from linkfold.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text or that fail the base thresholds or learned quality rules."""
    return filter_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep long lines shared by five or more documents only in the last one; update ``n_chars``."""
    return remove_shared_lines(docs).withColumn("n_chars", length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (SimHash Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``n_tokens``, ``ids`` and ``lossless`` (whether the ids decode to the original text)."""
    tokenizer = byte_bpe.ByteBpe.from_file(tokenizer_path(BYTE_RANKS_FILE))
    round_trip_df = byte_bpe.encode(docs, tokenizer, round_trip=True)
    is_lossless = col("decoded") == text_or_empty().cast("binary")
    return round_trip_df.withColumn("lossless", is_lossless).drop("decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_shared_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs

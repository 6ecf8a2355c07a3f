"""Predefined jobs that run the corpus operators on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Each job returns one compact row per input row,
with digests in place of texts and ids, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, lpad, sha2, size

from linkfold.llm import byte_bpe
from linkfold.llm.class_language_model import fit_class_model
from linkfold.llm.corpus import in_fold, split_words
from linkfold.llm.decontamination import find_contamination
from linkfold.llm.document_encoder import DocumentEncoder
from linkfold.llm.html_extraction import extract_main_text, fit_block_classifier
from linkfold.llm.line_dedup import dedup_lines
from linkfold.llm.quality_classifier import (
    fit_quality_classifier,
    with_quality_features,
)
from linkfold.llm.quality_rules import evaluate_quality, learn_quality_rules
from linkfold.llm.simhash import near_duplicate_groups
from linkfold.llm.substring_dedup import dedup_substrings
from linkfold.llm.token_ids import tokenizer_path
from linkfold.llm.token_store import read_token_store, write_token_store
from linkfold.plans.scratch import materialize, work_folder
from linkfold.sources.tables import read_table

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(value: Column | str, name: str) -> Column:
    return sha2(value, 256).alias(name)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base thresholds and learned rules."""
    docs = _read_documents(spark, data_dir)
    rules = learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class model trained with 20% held out."""
    docs = _read_documents(spark, data_dir)
    model = fit_class_model(docs.filter(~in_fold(1)))
    return model.score(docs).select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ","), "items_sha256"),
        "contaminated",
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing every 20-word window that occurred earlier."""
    kept_words = array_join(split_words(col("kept_text")), " ")
    return dedup_substrings(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", _sha256(kept_words, "kept_sha256")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line deduplication: long lines in 5 or more documents are kept only in the last."""
    return dedup_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", _sha256("kept_text", "kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    tokenizer = byte_bpe.ByteBpe.from_file(tokenizer_path(BYTE_RANKS_FILE))
    encoded = byte_bpe.encode(
        _read_documents(spark, data_dir), tokenizer, packed=True, round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        _sha256("ids", "ids_sha256"),
        _sha256("decoded", "decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, dropping boilerplate such as menus, ads and comments."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, with 20% of labels held out."""
    features = materialize(
        with_quality_features(_read_documents(spark, data_dir)).drop("text")
    )
    train_labels = read_table(spark, data_dir, "labels").filter(~in_fold(0))
    scored = fit_quality_classifier(features, train_labels).score(
        features, threshold=0.3
    )
    return scored.select("doc_id", in_fold(0).alias("held_out"), "score", "predicted")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back and return offsets and checksums."""
    store_dir = work_folder(spark, "tokens")
    encoder = DocumentEncoder(
        tokenizer_path(WORD_TOKENIZER_FILE), end_id=1, drops_white_space=True
    )
    write_token_store(_read_documents(spark, data_dir), store_dir, encoder)
    stored = read_token_store(spark, store_dir, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_NORMALIZED_WORDS_SQL = rf"""
    regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""

CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_NORMALIZED_WORDS_SQL} AS words FROM benchmark),
phrases AS (
    SELECT item, least(len(words), 13) AS size,
           unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM items WHERE len(words) > 0
),
runs AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM phrases)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + size)) AS word
          FROM runs JOIN phrases USING (size, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

DEDUPLICATED_SUBSTRINGS_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)
),
windows AS (
    SELECT *, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT doc_id, word, place,
           size = 20 AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS again
    FROM windows
),
judged AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

DEDUPLICATED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWERCASE_TRANSLATE_ARGS}) AS key
    FROM lines
),
judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER holders >= 5
              AND doc_id < max(doc_id) OVER holders AS dropped
    FROM keyed WINDOW holders AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

"""Predefined corpus queries. Each takes a session and a directory of ``<table>.parquet`` tables.

Each query runs an operator over a whole table and reports on every row. Long texts are replaced
with digests so that two runs or two corpora are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.errors import InvalidArgumentError
from healthspark.llm import (
    decontamination,
    html_extraction,
    line_dedup,
    mixing,
    personal_data,
    quality_rules,
    simhash,
    suffix_dedup,
    token_output,
)
from healthspark.llm.text_measures import TEXT_METRICS
from healthspark.session import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table from a corpus directory: ``documents``, ``pages`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    deduplicated_df = suffix_dedup.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, removed boilerplate counts and quality flags."""
    quality_df = quality_rules.apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents")
    )
    return quality_df.select(
        "doc_id",
        *TEXT_METRICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_chars",
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matched items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    hits_df = decontamination.find_benchmark_hits(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.mark_contamination(docs, hits_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating long lines shared by five or more documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's offset, length and checksum."""
    return write_and_index_tokens(read_corpus_table(spark, data_dir, "documents"))


def write_and_index_tokens(
    docs: DataFrame, location: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read them back and return an index of the decoded documents.

    Files are written to a scratch directory unless ``location`` is given. ``tokenizer_dir`` must
    contain ``TOKENIZER_FILE`` and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InvalidArgumentError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    location = location or create_scratch_folder(spark, "tokens")
    tokenizer_path = os.path.join(tokenizer_dir, TOKENIZER_FILE)
    token_output.write_tokens(
        docs, location, tokenizer_path, EOS_TOKEN_ID, by_word=True
    )
    return token_output.read_tokens(spark, location).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    return extracted_df.select("page_id", "url", "text", "n_chars")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data: counts and a digest of the certain kinds, and all spans."""
    high_confidence_kinds = [
        recognizer.kind
        for recognizer in personal_data.RECOGNIZERS
        if recognizer.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    pii_df = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    )
    return pii_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document with source weights 5, 2, 1, 5, ..."""
    docs = read_corpus_table(spark, data_dir, "documents")
    weights = mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, quality=mixing.prose_quality()).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )

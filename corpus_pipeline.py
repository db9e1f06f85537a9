"""From raw documents to token files: clean, de-duplicate, decontaminate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All but the last return the ``documents`` schema; any extra columns are dropped.

The first stage drops null and empty texts, and the second drops duplicate rows. Nulls in other
columns are preserved. Texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.llm import decontamination, mixing, quality_rules, simhash
from healthspark.llm.joins import staged
from healthspark.llm.queries import (
    SOURCE_WEIGHTS,
    read_corpus_table,
    write_and_index_tokens,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# New output directory for token files. If unset, they go to session-scoped temporary storage.
OUTPUT_DIR_CONFIG_KEY = "spark.healthspark.tokens.dir"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that are short, repetitive or heavily trimmed."""
    filtered_df = quality_rules.apply_quality_rules(docs).filter("kept")
    return filtered_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return simhash.drop_near_copies(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with the ``benchmark`` table."""
    hits_df = decontamination.find_benchmark_hits(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.remove_contaminated_documents(
        docs.select(*DOCUMENT_COLUMNS), hits_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match each source's target share of words."""
    weights = mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_corpus(
        docs.select(*DOCUMENT_COLUMNS), weights, quality=mixing.prose_quality()
    )


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files, read them back and return one index row per document copy."""
    return write_and_index_tokens(docs, spark.conf.get(OUTPUT_DIR_CONFIG_KEY, None))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = staged(stage(spark, df, sf_dir))
    return df


def main() -> None:
    """Run the pipeline under ``spark-submit`` and write the token files and index."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="holds documents and benchmark, as Parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token files and index"
    )
    options = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    spark.conf.set(OUTPUT_DIR_CONFIG_KEY, options.output)
    run(spark, options.data).write.parquet(f"{options.output}/index")


if __name__ == "__main__":
    main()

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from healthspark.llm.joins import staged
from healthspark.llm.token_output import read_tokens
from healthspark.session import settings
from tests.llm.corpus import assert_rows_equal, documents, generate_text, write_tables
from tests.support import get_physical_plan


def test_each_stage_produces_expected_documents(spark, tmp_path):
    benchmark_text = generate_text(1, 20)
    footer = generate_text(2, 8)
    original_text = generate_text(3, 3000)
    data_dir = write_tables(
        tmp_path, {"benchmark": pa.table({"item_id": [1], "text": [benchmark_text]})}
    )
    clean_rows = [
        (n, generate_text(100 + n, 300), "a" if n < 8 else "b") for n in range(30)
    ]
    df = documents(
        spark,
        *((n, f"{text}\n{footer}", source) for n, text, source in clean_rows),
        (40, "too short", "a"),
        (41, "again and " * 60, "a"),
        (50, original_text, "c"),
        (51, original_text, "a"),
        (52, f"{original_text} more", "b"),
        (60, f"{generate_text(4, 80)} {benchmark_text}", "a"),
    )
    stage_outputs = []
    with settings(
        spark, {corpus_pipeline.OUTPUT_DIR_CONFIG_KEY: str(tmp_path / "tokens")}
    ):
        for _, stage in corpus_pipeline.STAGES:
            assert tuple(df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
            extra_columns = {
                name: F.lit(name) for name in ("key", "kept", "size", "shard", "start")
            }
            stage_outputs.append(
                df := staged(stage(spark, df.withColumns(extra_columns), data_dir))
            )
    id_counts = (
        Counter(row.doc_id for row in output_df.collect())
        for output_df in stage_outputs
    )
    filtered, deduplicated, decontaminated, mixed, written = id_counts

    cleaned_df = stage_outputs[0].filter("doc_id < 30").select("text", "n_chars")
    assert_rows_equal(cleaned_df, [(text, len(text)) for _, text, _ in clean_rows])
    assert sorted(filtered.elements()) == [*range(30), 50, 51, 52, 60]
    assert sorted(deduplicated.elements()) == [*range(30), 50, 60]
    assert sorted(decontaminated.elements()) == [*range(30), 50]
    assert {mixed[n] for n in range(8)} == {3}
    assert {mixed[n] for n in range(8, 30)} == {0, 1}
    assert written == mixed
    assert read_tokens(spark, str(tmp_path / "tokens")).count() == mixed.total()


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
def test_pipeline_handles_edge_case_and_empty_corpora(spark, request, corpus):
    index_df = corpus_pipeline.run(spark, request.getfixturevalue(corpus))
    assert index_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert index_df.isEmpty() == (corpus == "empty_corpus")


def test_stages_avoid_redundant_udf_evaluation_and_shuffles(spark, odd_corpus):
    docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for stage in (
            corpus_pipeline.keep_good_documents,
            corpus_pipeline.keep_one_of_each_group,
        ):
            plan = get_physical_plan(stage(spark, docs_df, odd_corpus))
            assert plan.count(" Exchange ") == 2 and plan.count("ArrowEvalPython") <= 1


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[1:]).values())
def test_downstream_stage_handles_uncleaned_edge_case_rows(spark, odd_corpus, stage):
    docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    output_ids = {row.doc_id for row in stage(spark, docs_df, odd_corpus).collect()}
    assert {-5, 2} <= output_ids <= {row.doc_id for row in docs_df.collect()}

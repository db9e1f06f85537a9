"""Extra columns pass through unchanged, even if they collide with an operator's internal columns."""

import pytest
from pyspark.sql import functions as F

from healthspark.llm import decontamination, mixing, personal_data, queries
from healthspark.llm.html_extraction import extract_main_text
from healthspark.llm.line_dedup import drop_repeated_lines
from healthspark.llm.quality_rules import apply_quality_rules
from healthspark.llm.simhash import drop_near_copies
from healthspark.llm.suffix_dedup import remove_repeated_passages
from healthspark.llm.url_filter import classify_urls
from tests.llm.corpus import documents, generate_text

INTERNAL_COLUMN_NAMES = (
    "key key_ FOUND row shard hot_rows line line_no words position start bytes measured first "
    "fingerprint copy_no canonical possible salt draw source_key epochs weight original x a.b"
).split()
OUTPUT_COLUMN_NAMES = (
    "n_words KEPT removed n_hit n_lines host verdict listed spans size copies".split()
)


def marked_and_cut(docs):
    benchmark = docs.filter("doc_id = 0").withColumn("item_id", F.lit(1))
    hits = decontamination.find_benchmark_hits(docs, benchmark)
    return decontamination.remove_contaminated_spans(
        decontamination.mark_contamination(docs, hits), hits
    )


OPERATORS = {
    "suffix dedup": remove_repeated_passages,
    "quality rules": apply_quality_rules,
    "decontamination": marked_and_cut,
    "simhash": drop_near_copies,
    "url filter": lambda pages: classify_urls(pages, pages.filter("doc_id = 0")),
    "line dedup": drop_repeated_lines,
    "token output": queries.write_and_index_tokens,
    "html extraction": extract_main_text,
    "personal data": lambda docs: personal_data.mask_spans(
        personal_data.find_personal_data(docs)
    ),
    "mixing": lambda docs: mixing.mix_corpus(
        docs, mixing.assign_round_robin_weights(docs, [3, 1])
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_column_name_collisions_do_not_affect_output(spark, name):
    rows = (
        (n, f"{generate_text(n % 5, 60)} 10.0.0.1\n{generate_text(9, 9)}", f"s{n % 2}")
        for n in range(6)
    )
    base_df = documents(spark, *rows).withColumns(
        {
            "url": F.format_string("http://example.org/%d", "doc_id"),
            "html": F.col("text"),
        }
    )
    extra_columns = {
        column: F.create_map(F.lit("k"), F.lit(column))
        for column in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    }
    expected, actual = (
        [row.asDict() for row in OPERATORS[name](docs).orderBy("doc_id").collect()]
        for docs in (base_df, base_df.withColumns(extra_columns))
    )
    output_columns = expected[0].keys()
    passthrough_values = {
        column: {"k": column}
        for column in extra_columns
        if column.lower() not in output_columns
    }
    assert actual == [
        row | (passthrough_values if name != "token output" else {}) for row in expected
    ]

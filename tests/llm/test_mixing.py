import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from healthspark.llm import mixing, queries
from tests.llm.corpus import assert_rows_equal, documents, read_rows

WEIGHTS_SCHEMA = "source string, weight double"


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while weights:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_targets = {
            name: 3 * sizes[name] for name in weights if shares[name] > 3 * sizes[name]
        }
        targets |= capped_targets or shares
        weights = {
            source: weights[source] for source in weights if source not in targets
        }
    return targets


def test_query_meets_source_targets(spark, corpus_dir):
    rows = [
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), source)
        for doc_id, text, source in read_rows(
            corpus_dir, "documents", "doc_id", "text", "source"
        )
    ]
    sizes = Counter()
    for _, size, source in rows:
        sizes[source] += size
    mixed_df = queries.source_mix(spark, corpus_dir)
    assert_rows_equal(mixed_df.select("doc_id", "size", "source"), rows)
    actual_rows = mixed_df.collect()
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows = [row for row in actual_rows if row.source == source]
        max_group_size = max(
            row[1] * count for row, count in Counter(rows).items() if row[2] == source
        )
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max_group_size / 2 + 1e-6
        )
        epochs = target // max(sizes[source], 1)
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}


def test_higher_quality_documents_are_sampled_more_often(spark):
    docs = documents(spark, *((n, "word") for n in range(6000)))
    quality = F.lit([4.0, 1.0, None])[F.col("doc_id") % 3]
    weights = spark.createDataFrame([("web", 1.0)], WEIGHTS_SCHEMA)
    mixed_df = mixing.mix_corpus(docs, weights, quality=quality, total_share=0.1)
    sample_counts = Counter(row.doc_id % 3 for row in mixed_df.collect())
    assert sample_counts.total() == 600
    assert 3 < sample_counts[0] / sample_counts[1] < 4.6
    assert sample_counts[2] == 0


def test_takes_full_epochs_before_sampling_and_excludes_unweighted_sources(spark):
    docs = documents(
        spark, *((n, "two words", "small" if n < 10 else "rest") for n in range(25))
    )
    mixed_df = mixing.mix_corpus(
        docs, spark.createDataFrame([("small", 1.0), ("absent", 9.0)], WEIGHTS_SCHEMA)
    )
    copies = Counter(row.doc_id for row in mixed_df.collect())
    assert mixed_df.columns == docs.columns
    assert sorted(copies) == list(range(10))
    assert sorted(copies.values()) == [2] * 5 + [3] * 5


def test_sampling_is_independent_of_partitioning_and_join_strategy(spark, monkeypatch):
    docs = documents(
        spark, *((n, "w " * (n % 9), f"s{max(n % 7, 4)}") for n in range(900))
    )
    weights = mixing.assign_round_robin_weights(docs, [1, 2])
    expected = [tuple(row) for row in mixing.plan_mix(docs, weights).collect()]
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    assert_rows_equal(mixing.plan_mix(docs.repartition(5), weights), expected)

"""Tests that a refresh reuses results from earlier steps to avoid redundant reads and merges."""

from datetime import date, datetime

import pytest

from healthspark.operators import merge
from healthspark.schemas import WORKOUTS

RUN_TIME = datetime(2025, 3, 9)


def test_pruning_skips_batch_scan_when_known_subject_count_exceeds_limit(spark):
    stored_df = spark.range(3).toDF("subject_id")
    unreadable_df = stored_df.selectExpr("bigint(raise_error('read')) AS subject_id")
    assert (
        merge.prune_to_batch_subjects(
            stored_df, unreadable_df, merge.MAX_FILTER_SUBJECTS + 1
        )
        is stored_df
    )

"""Scalability tests covering physical plans, data skew and shared scratch space."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from healthspark import session
from healthspark.errors import HealthSparkError
from healthspark.operators import merge, sizing, skew
from healthspark.operators.components import label_connected_components
from healthspark.operators.merge import filter_to_batch_keys
from healthspark.operators.sizing import (
    prefilter_if_broadcastable,
    repartition_if_small,
)
from healthspark.operators.summaries import compute_summary_means
from healthspark.queries.catalog import get_all_queries
from healthspark.queries.sql import load_sql
from healthspark.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan, run_sql, to_sorted_tuples


@pytest.fixture
def no_small_tables(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def large_inputs(monkeypatch, no_small_tables):
    """Set the size thresholds to zero to force the code paths used for cluster-scale inputs."""
    monkeypatch.setattr(sizing, "SMALL_BYTES_PER_CORE", 0)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(merge, "MAX_FILTER_SUBJECTS", 0)


@pytest.mark.parametrize(
    "name",
    [
        "export_file_checks",
        "stream_export_loads",
    ],
)
def test_large_input_plans_match_reference_sql(spark, awkward_dir, large_inputs, name):
    assert_same_rows(
        get_all_queries()[name](spark, awkward_dir),
        run_sql(awkward_dir, load_sql(name)),
    )


def test_semi_join_applies_bloom_filter_before_shuffle(spark, large_inputs):
    matched_df = sizing.semi_join_with_prefilter(
        spark.range(5000), spark.range(0, 5000, 50), ["id"]
    )
    assert to_sorted_tuples(matched_df) == [(n,) for n in range(0, 5000, 50)]
    assert re.search(
        r"Exchange hashpartitioning\(id.*\n.*BroadcastHashJoin",
        get_physical_plan(matched_df),
    )


def test_timeline_pushes_down_filters_and_prunes_columns_in_all_scans(
    spark, awkward_dir
):
    timeline_df = get_all_queries()["daily_timeline"](spark, awkward_dir)
    plan = get_physical_plan(
        timeline_df.filter("date > '2025-03-01'").select("net_calories")
    )
    assert plan.count("GreaterThan(date,2025-03-01)") == 3
    assert "protein" not in plan and "weight_lb" not in plan


def test_filters_do_not_duplicate_text_parsing(spark, awkward_dir):
    queries = get_all_queries()
    assert (
        get_physical_plan(queries["daily_nutrition"](spark, awkward_dir)).count("MMMM")
        == 1
    )
    checks_plan = get_physical_plan(queries["export_file_checks"](spark, awkward_dir))
    assert checks_plan.count("regexp_extract_all(content") == 1
    assert "content" not in get_physical_plan(
        queries["latest_export"](spark, awkward_dir)
    )


def test_repartitions_only_small_inputs(spark):
    assert "Exchange" in get_physical_plan(repartition_if_small(spark.range(1000)))
    assert "Exchange" not in get_physical_plan(
        repartition_if_small(spark.range(10**12))
    )


def test_prefilters_only_when_keys_are_broadcastable(spark):
    df = spark.range(100)
    assert to_sorted_tuples(prefilter_if_broadcastable(df, spark.range(2), ["id"])) == [
        (0,),
        (1,),
    ]
    assert prefilter_if_broadcastable(df, spark.range(10**9), ["id"]) is df


def test_small_batch_is_broadcast_without_shuffling_large_table(spark):
    plan = get_physical_plan(
        filter_to_batch_keys(spark.range(10**12), spark.range(10), ["id"])
    )
    assert "BroadcastHashJoin" in plan and " Exchange " not in plan


def skewed_rows(spark):
    """Return a skewed DataFrame: key 0 has a third of the rows, key 1 a sixth, and other keys very few."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN 1 ELSE id DIV 4 + 2 END AS key"
    return spark.range(6000).selectExpr("id", key_expr)


@pytest.mark.parametrize("max_hot_keys, largest_group", [(10, 200), (1, 1000)])
def test_salting_splits_hot_keys_and_preserves_join_result(
    spark, monkeypatch, max_hot_keys, largest_group
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    left_df = skewed_rows(spark)
    right_df = spark.range(4000).selectExpr("id DIV 2 AS key", "id AS partner")
    salter = skew.KeySalter(left_df, ["key"], rows_per_shard=100)
    salted_df = salter.split(left_df, "id")
    assert max(
        to_sorted_tuples(salted_df.groupBy("key", "shard").count(), "count")
    ) <= (largest_group,)
    joined_df = salted_df.join(salter.replicate(right_df), ["key", "shard"]).drop(
        "shard"
    )
    assert_same_rows(joined_df, left_df.join(right_df, "key"))


def test_add_row_numbers_matches_window_function_on_skewed_data(spark):
    df = skewed_rows(spark).withColumn("name", F.md5(F.col("id").cast("string")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        numbered_df = skew.add_row_numbers(df, ["key"], ["name"], "place")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("name"))
    assert_same_rows(numbered_df, df.withColumn("place", row_number))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(400, leaf) for leaf in range(401, 600)]
    random_edges = [
        (rng.randrange(600, 1000), rng.randrange(600, 1000)) for _ in range(200)
    ]
    component_by_node = {node: frozenset([node]) for node in range(1000)}
    for a, b in chain_edges + star_edges + random_edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)

    edges_df = spark.createDataFrame(
        chain_edges + star_edges + random_edges, "a bigint, b bigint"
    )
    labelled_df = label_connected_components(spark.range(1000), "id", edges_df)
    actual = to_sorted_tuples(
        labelled_df.groupBy("component").agg(F.collect_list("id").alias("ids")), "ids"
    )
    assert {frozenset(ids) for (ids,) in actual} == set(component_by_node.values())


def test_scratch_folder_uses_shared_checkpoint_dir(spark, monkeypatch, tmp_path):
    conf = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(type(spark.conf), "get", staticmethod(conf.get))
    first_path, second_path = (
        session.create_scratch_folder(spark, "work") for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(f"file:{tmp_path}/work-")

    conf.clear()
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(HealthSparkError, match="spark.checkpoint.dir"):
        session.create_scratch_folder(spark, "work")


def test_salting_high_degree_nodes_preserves_connected_components(spark):
    spokes_df = spark.range(3, 900).select((F.col("id") % 3).alias("hub"), "id")
    edges_df = spokes_df.filter("hub = 0").toDF("a", "b")
    edges_df = edges_df.unionByName(spokes_df.filter("hub = 1").toDF("b", "a"))
    labelled_df = label_connected_components(
        spark.range(900), "id", edges_df, edges_per_shard=40
    )
    components_df = labelled_df.groupBy("component").agg(
        F.sort_array(F.collect_list("id"))
    )
    stars = [[*range(hub, 900, 3)] for hub in (0, 1)]
    singletons = [[n] for n in range(2, 900, 3)]
    assert sorted(ids for _, ids in components_df.collect()) == [*stars, *singletons]

"""Group spelling variants of lab test names, so that a typo does not split a trend in two."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthspark.operators.components import label_connected_components

# Fuzzy matching gives false positives on shorter names: MCH and MCHC are different tests.
MIN_FUZZY_MATCH_LENGTH = 6


def group_name_variants(labs: DataFrame) -> DataFrame:
    """Return each distinct test name with its group's most frequent name and the group's size.

    Names are normalized to upper-case letters and digits. Two names match when their normalized
    forms are equal or differ by one deleted character, and each connected component of matches is
    a group. Matches are found by joining on single-character deletions, avoiding a cross join.
    """
    normalized_name = F.regexp_replace(F.upper("test_name"), r"[^\p{L}\p{Nd}]", "")
    # A name without letters or digits is its own node ID, which cannot collide with a normalized form.
    node = F.when(F.col("form") == "", F.col("test_name")).otherwise(F.col("form"))
    names = (
        labs.groupBy("test_name")
        .agg(F.count("*").alias("row_count"))
        .withColumn("form", normalized_name)
        .withColumn("node", node)
    )
    members = label_connected_components(
        names, "node", _build_deletion_edges(names.select("form").distinct())
    )
    groups = members.groupBy("component").agg(
        F.min_by("test_name", F.struct(-F.col("row_count"), "test_name")).alias(
            "canonical_name"
        ),
        F.count("*").alias("group_size"),
        F.sum("row_count").alias("group_rows"),
    )
    return members.join(groups, "component").drop("component", "form", "node")


def _build_deletion_edges(normalized_names: DataFrame) -> DataFrame:
    """Return edges between normalized names where ``b`` is ``a`` with one character deleted.

    Deletions are shuffled as hashes, so shuffle size is linear in name length, not quadratic.
    """

    def delete_char(column: str) -> Column:
        return F.overlay(column, F.lit(""), "position", 1)

    def select_with_hash(alias: str) -> DataFrame:
        return normalized_names.select(
            F.xxhash64("form").alias(f"{alias}_hash"), F.col("form").alias(alias)
        )

    return (
        select_with_hash("a")
        .filter(F.length("a") >= MIN_FUZZY_MATCH_LENGTH)
        .withColumn("position", F.explode(F.sequence(F.lit(1), F.length("a"))))
        .select("a_hash", "position", F.xxhash64(delete_char("a")).alias("b_hash"))
        .join(select_with_hash("b"), "b_hash")
        .join(select_with_hash("a"), "a_hash")
        .filter(delete_char("a") == F.col("b"))
        .select("a", "b")
    )

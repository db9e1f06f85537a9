"""Queries that fit a model."""

from pyspark.sql import DataFrame, SparkSession

from healthspark.models import lab_risk, pooled_weight, robust_trend
from healthspark.models.diet_clusters import cluster_diets
from healthspark.operators.timeline import daily_timeline
from healthspark.operators.weight import weight_changes
from healthspark.queries.workspace import TEST_SPLIT_DATE
from healthspark.schemas import LAB_RESULTS, NUTRITION_DAILY
from healthspark.session import create_scratch_folder
from healthspark.sources.tables import read_daily_tables, read_table


def robust_weight_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust regression of weight change on net calories for each subject."""
    timeline_df = daily_timeline(read_daily_tables(spark, data_dir))
    return robust_trend.fit_robust_weight_trend(weight_changes(timeline_df))


def pooled_weight_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a pooled model of daily weight change and evaluate it on later, held-out dates."""
    timeline_df = daily_timeline(read_daily_tables(spark, data_dir))
    return pooled_weight.train_and_evaluate(
        timeline_df, TEST_SPLIT_DATE, create_scratch_folder(spark, "model")
    )


def abnormal_lab_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier lab visits and predict the risk of an abnormal result at later visits."""
    labs_df = read_table(spark, data_dir, LAB_RESULTS.name)
    features_df = lab_risk.build_visit_features(
        labs_df, read_daily_tables(spark, data_dir)
    )
    return lab_risk.train_and_score(
        features_df, TEST_SPLIT_DATE, create_scratch_folder(spark, "model")
    )


def diet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subjects into four diet patterns by energy from fat, carbohydrate and protein."""
    nutrition_df = read_table(spark, data_dir, NUTRITION_DAILY.name)
    return cluster_diets(nutrition_df, create_scratch_folder(spark, "model"))

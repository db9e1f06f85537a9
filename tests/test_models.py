"""Tests for fitted models, using brute-force references and held-out data."""

import json
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from healthspark.models import diet_clusters, lab_risk, pooled_weight, robust_trend
from healthspark.models.robust_trend import fit_huber_lines
from healthspark.operators.history import compute_rolling_summary
from healthspark.queries import models as queries
from healthspark.queries.sql import load_sql
from healthspark.queries.workspace import TEST_SPLIT_DATE
from healthspark.schemas import BODY_COMPOSITION, NUTRITION_DAILY
from tests.support import assert_same_rows, create_df, run_sql, to_sorted_tuples


def huber_loss(residuals):
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 1, abs_residuals**2 / 2, abs_residuals - 0.5
    ).sum(axis=-1)


def minimize_huber_loss(x, y):
    """Return the minimum Huber loss, using a grid search for the slope and bisection for the intercept."""
    slope_low = -np.ptp(y) - 1
    slope_high = np.ptp(y) + 1
    for _ in range(10):
        slopes = np.linspace(slope_low, slope_high, 33)
        detrended = y - slopes[:, None] * x
        lower = detrended.min(axis=1, keepdims=True)
        upper = detrended.max(axis=1, keepdims=True)
        for _ in range(40):
            midpoint = (lower + upper) / 2
            too_low = (detrended - midpoint).clip(-1, 1).sum(axis=1, keepdims=True) > 0
            lower = np.where(too_low, midpoint, lower)
            upper = np.where(too_low, upper, midpoint)
        losses = huber_loss(detrended - lower)
        best_index = losses.argmin()
        slope_low = slopes[max(best_index - 1, 0)]
        slope_high = slopes[min(best_index + 1, 32)]
    return losses.min()


def test_robust_trend_minimizes_huber_loss(spark, data_dir):
    points_by_subject = defaultdict(list)
    for subject_id, x, y in to_sorted_tuples(
        run_sql(data_dir, load_sql("shared/subject_pairs"))
    ):
        points_by_subject[subject_id].append((x, y))
    eligible = {
        s: p
        for s, p in points_by_subject.items()
        if len(p) >= 10 and p[0][0] < p[-1][0]
    }

    rows = to_sorted_tuples(queries.robust_weight_trend(spark, data_dir))
    assert [row[:2] for row in rows] == [(s, len(p)) for s, p in eligible.items()] != []
    for subject_id, _, slope, intercept, loss in rows:
        x, y = np.array(eligible[subject_id]).T
        assert loss == pytest.approx(huber_loss(y - slope * x - intercept), abs=1e-9)
        assert loss <= minimize_huber_loss(x, y) * 1.0001 + 1e-9


@pytest.mark.parametrize("passes", [robust_trend.REWEIGHTING_PASSES, 3])
def test_robust_fit_converges_when_most_points_are_outliers(monkeypatch, passes):
    monkeypatch.setattr(robust_trend, "REWEIGHTING_PASSES", passes)
    rng = np.random.default_rng(5)
    group_sizes = rng.integers(10, 14, 60)
    x = rng.choice([0.0, 0.0, 1.0, 2000.0, 2001.0, 90000.0], group_sizes.sum())
    y = rng.standard_cauchy(group_sizes.sum()) * 300
    losses = fit_huber_lines(x, y, group_sizes, 1.0)[2]
    offsets = np.cumsum(group_sizes)[:-1]
    min_losses = [
        minimize_huber_loss(*points)
        for points in zip(np.split(x, offsets), np.split(y, offsets))
    ]
    assert list(losses) == pytest.approx(min_losses, rel=1e-4)


def create_daily_weights_df(spark, weights):
    dates = (date(2020, 1, 1) + timedelta(n) for n in range(len(weights)))
    rows = [
        {"subject_id": 1, "date": day, "weight_lb": weight}
        for day, weight in zip(dates, weights)
    ]
    return create_df(spark, BODY_COMPOSITION, rows)


@pytest.mark.parametrize("wild", [1e18, float("inf")])
def test_outlier_does_not_affect_rolling_means_outside_its_window(spark, wild):
    weights_df = create_daily_weights_df(spark, [wild, *[181.3] * 19])
    timeline_df = weights_df.selectExpr(
        "*", "0 AS calories_intake", "0 AS net_calories"
    )
    means = [
        mean
        for _, mean in to_sorted_tuples(
            compute_rolling_summary(timeline_df), "date", "avg_weight_7"
        )
    ]
    assert means[7] > 1e17
    assert means[8:] == pytest.approx([181.3] * 12, rel=1e-12)


def create_training_df(spark, previous_net_expr):
    return spark.range(50).selectExpr(
        "id * 10 AS net",
        f"{previous_net_expr} AS previous_net",
        "1 + net / 500 - previous_net / 100 AS target",
    )


def test_pooled_model_recovers_exact_coefficients_and_reloads(spark, tmp_path):
    model = pooled_weight.PooledWeightModel.fit(create_training_df(spark, "id % 7"))
    assert (model.intercept, model.coef_net, model.coef_previous_net) == (
        1,
        0.002,
        -0.01,
    )
    model.save(spark, str(tmp_path))
    assert pooled_weight.PooledWeightModel.load(spark, str(tmp_path)) == model


@pytest.mark.parametrize("previous_net", ["7", "3 * net + 1"])
def test_pooled_model_is_null_for_collinear_features(spark, previous_net):
    training_df = create_training_df(spark, previous_net)
    model = pooled_weight.PooledWeightModel.fit(training_df)
    assert to_sorted_tuples(model.evaluate(training_df)) == [(50, 50, *[None] * 5)]


def area_under_roc(score_label_pairs):
    scores, labels = map(np.array, zip(*score_label_pairs))
    abnormal_scores = scores[labels]
    normal_scores = scores[~labels]
    return (np.sign(abnormal_scores[:, None] - normal_scores).mean() + 1) / 2


def test_lab_risk_features_match_reference_sql(spark, data_dir):
    features_sql = f"""
        SELECT v.subject_id, test_date, avg(bmi) AS avg_bmi, avg(body_fat_pct) AS avg_body_fat_pct,
            avg(calories_intake) AS avg_calories, avg(sugar) AS avg_sugar, avg(steps) AS avg_steps,
            had_abnormal
        FROM (
            SELECT subject_id, test_date, bool_or(is_abnormal IS TRUE) AS had_abnormal
            FROM lab_results WHERE test_date >= DATE '{TEST_SPLIT_DATE}' GROUP BY ALL
        ) v
        JOIN ({load_sql("daily_timeline")}) t
            ON t.subject_id = v.subject_id AND date BETWEEN test_date - 90 AND test_date - 1
        GROUP BY ALL
        HAVING avg_bmi IS NOT NULL
    """
    scored = queries.abnormal_lab_model(spark, data_dir).toArrow()
    assert_same_rows(scored.drop_columns("risk"), run_sql(data_dir, features_sql))
    assert len(scored) and all(0 <= risk <= 1 for risk in scored["risk"].to_pylist())


def generate_lab_visits(spark):
    """Generate visits whose risk rises with BMI and sugar, with a few BMI outliers and all-null steps."""
    return spark.range(3000, numPartitions=2).selectExpr(
        "id AS subject_id",
        f"date_add(DATE '{TEST_SPLIT_DATE}', int(id % 2) - 1) AS test_date",
        "randn(1) AS build",
        "if(id % 701 = 0, 1e6, 26 + 4 * build) AS avg_bmi",
        "20.0D AS avg_body_fat_pct",
        "if(id % 3 = 0, NULL, 2000 + 300 * randn(2)) AS avg_calories",
        "60 + 20 * randn(3) AS avg_sugar",
        "double(NULL) AS avg_steps",
        "build + (avg_sugar - 60) / 20 + randn(4) > 0 AS had_abnormal",
    )


def test_lab_risk_outperforms_bmi_baseline_without_label_leakage(spark, tmp_path):
    visits_df = generate_lab_visits(spark)
    scored_df = lab_risk.train_and_score(
        visits_df, TEST_SPLIT_DATE, str(tmp_path / "a")
    )
    auc = area_under_roc(to_sorted_tuples(scored_df, "risk", "had_abnormal"))
    assert (
        auc
        > area_under_roc(to_sorted_tuples(scored_df, "avg_bmi", "had_abnormal")) + 0.05
    )
    metrics = json.loads((tmp_path / "a" / lab_risk.METRICS_FILE).read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)

    is_held_out = visits_df.test_date >= TEST_SPLIT_DATE
    flipped_df = visits_df.withColumn(
        "had_abnormal", visits_df.had_abnormal != is_held_out
    )
    rescored_df = lab_risk.train_and_score(
        flipped_df, TEST_SPLIT_DATE, str(tmp_path / "b")
    )
    assert_same_rows(
        rescored_df.select("subject_id", "risk"), scored_df.select("subject_id", "risk")
    )


def test_lab_risk_is_one_half_for_single_class_training_data(spark, tmp_path):
    visits_df = generate_lab_visits(spark).filter("had_abnormal")
    scored_df = lab_risk.train_and_score(visits_df, TEST_SPLIT_DATE, str(tmp_path))
    assert set(to_sorted_tuples(scored_df, "risk")) == {(0.5,)}


def test_diet_clusters_converge_with_inertia_no_worse_than_carb_quartiles(
    spark, data_dir
):
    shares_sql = """
        SELECT subject_id, f / (f + c + p) AS fat_share, c / (f + c + p) AS carb_share,
            p / (f + c + p) AS protein_share
        FROM (
            SELECT subject_id, 9 * coalesce(sum(fat_g), 0) AS f,
                4 * coalesce(sum(carbohydrates_g), 0) AS c, 4 * coalesce(sum(protein_g), 0) AS p
            FROM nutrition_daily GROUP BY subject_id
        )
        WHERE f + c + p > 0
    """
    clustered = queries.diet_clusters(spark, data_dir).toArrow()
    assert_same_rows(clustered.select(range(4)), run_sql(data_dir, shares_sql))

    values = np.array(to_sorted_tuples(clustered))
    points = values[:, 1:4]
    clusters = values[:, 4]
    assigned_centroids = values[:, 5:]
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array([assigned_centroids[clusters == n][0] for n in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == clusters
    ).all()
    means = np.array([points[clusters == n].mean(axis=0) for n in range(4)])
    assert np.abs(means - centroids).max() <= diet_clusters.CONVERGENCE_TOLERANCE
    carb_quartiles = np.array_split(points[points[:, 1].argsort()], 4)
    baseline_inertia = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum() for quartile in carb_quartiles
    )
    assert ((points - assigned_centroids) ** 2).sum() <= baseline_inertia * (1 + 1e-12)


@pytest.mark.parametrize("distinct_diets", [1, 3, 4, 6])
def test_cluster_count_is_four_unless_fewer_distinct_points(
    spark, tmp_path, distinct_diets
):
    fat_levels = [0] * 40 + list(range(distinct_diets))
    rows = [
        {
            "subject_id": n,
            "fat_g": 4.0 * fat,
            "carbohydrates_g": 70.0,
            "protein_g": 9.0 * (7 - fat),
        }
        for n, fat in enumerate(fat_levels)
    ]
    clustered_df = diet_clusters.cluster_diets(
        create_df(spark, NUTRITION_DAILY, rows), str(tmp_path)
    )
    saved_model = json.loads((tmp_path / diet_clusters.CENTROIDS_FILE).read_text())
    assert (
        len(set(to_sorted_tuples(clustered_df, "cluster")))
        == len(saved_model["centres"])
        == min(distinct_diets, 4)
    )


def test_fit_centroids_reaches_tolerance_when_convergence_is_slow(spark):
    carbs = np.random.default_rng(1).exponential(30, 3000)
    rows = [(1 - float(share), float(share), 0.0) for share in carbs]
    points_df = (
        spark.createDataFrame(rows, diet_clusters.SHARE_COLUMNS).coalesce(1).cache()
    )
    centroids = np.array(diet_clusters.fit_centroids(points_df))[:, 1]
    assignments = abs(carbs[:, None] - centroids).argmin(axis=1)
    means = [carbs[assignments == cluster].mean() for cluster in range(4)]
    assert list(centroids) == pytest.approx(
        means, abs=diet_clusters.CONVERGENCE_TOLERANCE
    )

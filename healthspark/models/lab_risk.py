"""Predict the risk of an abnormal result at a lab visit from the preceding lifestyle data."""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthspark.functions.numbers import finite_or_null
from healthspark.operators.history import aggregate_lab_visits, with_lifestyle_averages
from healthspark.session import materialize
from healthspark.sources.filesystem import Folder
from healthspark.sources.tables import DailyTables

logger = logging.getLogger(__name__)

FEATURE_COLUMNS = (
    "avg_bmi",
    "avg_body_fat_pct",
    "avg_calories",
    "avg_sugar",
    "avg_steps",
)
LOOKBACK_DAYS = 90
# Features are clipped to the outer training quantiles; missing values are imputed with the median.
FEATURE_QUANTILES = (0.005, 0.5, 0.995)
RIDGE_PENALTY = 0.01
DEFAULT_RISK = 0.5
MODEL_FOLDER = "lab_risk_model"
METRICS_FILE = "lab_risk_quality.json"


def build_visit_features(labs: DataFrame, daily: DailyTables) -> DataFrame:
    """Return the features and label of each visit with a BMI measurement in its lookback window."""
    visits = with_lifestyle_averages(
        aggregate_lab_visits(labs), daily, LOOKBACK_DAYS
    ).dropna(subset="avg_bmi")
    return visits.select("subject_id", "test_date", *FEATURE_COLUMNS, "had_abnormal")


def fit_risk_model(visits: DataFrame) -> PipelineModel | None:
    """Fit a preprocessing and logistic regression pipeline; return None unless both classes occur."""
    quantile_exprs = (
        F.percentile_approx(finite_or_null(F.col(name)), FEATURE_QUANTILES)
        for name in FEATURE_COLUMNS
    )
    has_both_labels = F.bool_or("had_abnormal") & ~F.bool_and("had_abnormal")
    can_fit, *quantiles = visits.agg(has_both_labels, *quantile_exprs).first()
    if not can_fit:
        return None
    feature_exprs = {
        f"{name}_prepared": _impute_and_clip_sql(name, *(q or ()))
        for name, q in zip(FEATURE_COLUMNS, quantiles)
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
        LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(_with_label(visits))


def predict_risk(visits: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``risk``, the probability of an abnormal result."""
    if model is None:
        return visits.withColumn("risk", F.lit(DEFAULT_RISK))
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(visits).select(*visits.columns, risk.alias("risk"))


def evaluate_risk_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Return visit counts, the Brier score and, if both classes occur, the ROC AUC."""
    labelled = _with_label(predictions)
    metrics = labelled.agg(
        F.count("*").alias("visits"),
        F.count_if("had_abnormal").alias("abnormal_visits"),
        F.avg((F.col("risk") - F.col("label")) ** 2).alias("brier_score"),
    ).first()
    auc = None
    if 0 < metrics.abnormal_visits < metrics.visits:
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
    return {**metrics.asDict(), "area_under_roc": auc}


def train_and_score(visits: DataFrame, test_from: date, model_folder: str) -> DataFrame:
    """Train on the visits before ``test_from`` and return the remaining visits with their risk.

    The model and its metrics on those held-out visits are saved in ``model_folder``.
    """
    folder = Folder(visits.sparkSession, model_folder)
    visits = materialize(visits)
    model = fit_risk_model(visits.filter(F.col("test_date") < test_from))
    if model:
        # Reload the model to drop the training summary, which would be serialized with every task.
        model.save(f"{folder.location}/{MODEL_FOLDER}")
        model = PipelineModel.load(f"{folder.location}/{MODEL_FOLDER}")
    predictions = predict_risk(visits.filter(F.col("test_date") >= test_from), model)
    metrics = evaluate_risk_predictions(predictions)
    folder.write_json(METRICS_FILE, metrics)
    logger.info("lab risk on held-out visits: %s", metrics)
    return predictions


def _impute_and_clip_sql(
    name: str, low: float = 0.0, median: float = 0.0, high: float = 0.0
) -> str:
    return f"least(greatest(coalesce({name}, {median}D), {low}D), {high}D)"


def _with_label(visits: DataFrame) -> DataFrame:
    return visits.withColumn("label", F.col("had_abnormal").cast("double"))

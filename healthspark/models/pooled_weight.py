"""Pooled linear regression of daily weight change on same-day and previous-day net calories."""

from datetime import date
from fractions import Fraction
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthspark.sources.filesystem import Folder

# Larger day-to-day changes are treated as measurement errors.
MAX_DAILY_CHANGE_LB = 10
MODEL_FILE = "pooled_weight_model.json"


class PooledWeightModel(NamedTuple):
    """Least-squares coefficients, which are None when the training data has no unique solution."""

    train_count: int
    train_mean: float | None = None
    intercept: float | None = None
    coef_net: float | None = None
    coef_previous_net: float | None = None

    @classmethod
    def fit(cls, examples: DataFrame) -> "PooledWeightModel":
        """Solve the normal equations from sums computed in a single pass.

        The sums are exact decimals, so collinearity is detected without floating-point error.
        """
        terms = {
            "x": F.col("net").cast("decimal(12, 0)"),
            "y": F.col("target").cast("decimal(12, 6)"),
            "z": F.col("previous_net").cast("decimal(12, 0)"),
        }
        products = {
            a + b: terms[a] * terms[b]
            for a, b in combinations_with_replacement(terms, 2)
        }
        sum_exprs = (
            F.sum(value).alias(name) for name, value in (terms | products).items()
        )
        sums = examples.agg(F.count("*").alias("n"), *sum_exprs).first()
        if not sums.n:
            return cls(0)
        mean = {name: Fraction(value) / sums.n for name, value in sums.asDict().items()}
        cov = {a + b: mean[a + b] - mean[a] * mean[b] for a, b in products}
        determinant = cov["xx"] * cov["zz"] - cov["xz"] ** 2
        if not determinant:
            return cls(sums.n)
        coef_x = (cov["xy"] * cov["zz"] - cov["yz"] * cov["xz"]) / determinant
        coef_z = (cov["yz"] * cov["xx"] - cov["xy"] * cov["xz"]) / determinant
        intercept = mean["y"] - coef_x * mean["x"] - coef_z * mean["z"]
        return cls(sums.n, *map(float, (mean["y"], intercept, coef_x, coef_z)))

    def save(self, spark: SparkSession, folder: str) -> None:
        Folder(spark, folder).write_json(MODEL_FILE, self._asdict())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PooledWeightModel":
        return cls(**Folder(spark, folder).read_json(MODEL_FILE))

    def prediction(self) -> Column:
        """Return a column expression for the predicted weight change."""
        same_day_term = F.col("net") * _double_literal(self.coef_net)
        previous_day_term = F.col("previous_net") * _double_literal(
            self.coef_previous_net
        )
        return _double_literal(self.intercept) + same_day_term + previous_day_term

    def evaluate(self, examples: DataFrame) -> DataFrame:
        """Return one row with the counts, coefficients, test RMSE and training-mean baseline RMSE."""

        def rmse(prediction: Column) -> Column:
            return F.sqrt(F.avg((F.col("target") - prediction) ** 2))

        coefficients = ("intercept", "coef_net", "coef_previous_net")
        return examples.agg(
            F.lit(self.train_count).cast("bigint").alias("train_count"),
            F.count("*").alias("test_count"),
            *(
                _double_literal(getattr(self, name)).alias(name)
                for name in coefficients
            ),
            rmse(self.prediction()).alias("test_rmse"),
            rmse(_double_literal(self.train_mean)).alias("baseline_rmse"),
        )


def build_weight_examples(timeline: DataFrame) -> DataFrame:
    """Build examples from consecutive days with weight and intake; ``target`` is the weight change."""
    date_window = Window.partitionBy("subject_id").orderBy("date")
    weight_change = F.col("weight_lb") - F.lag("weight_lb").over(date_window)
    return (
        timeline.dropna(subset=["weight_lb", "calories_intake"])
        .select(
            "subject_id",
            "date",
            F.datediff("date", F.lag("date").over(date_window)).alias("gap_days"),
            F.round(weight_change, 6).alias("target"),
            F.col("net_calories").alias("net"),
            F.lag("net_calories").over(date_window).alias("previous_net"),
        )
        .filter((F.col("gap_days") == 1) & (F.abs("target") <= MAX_DAILY_CHANGE_LB))
        .drop("gap_days")
    )


def train_and_evaluate(
    timeline: DataFrame, test_from: date, model_folder: str
) -> DataFrame:
    """Train on the dates before ``test_from``, then evaluate the saved model on the remaining dates."""
    spark = timeline.sparkSession
    examples = build_weight_examples(timeline)
    PooledWeightModel.fit(examples.filter(F.col("date") < test_from)).save(
        spark, model_folder
    )
    saved_model = PooledWeightModel.load(spark, model_folder)
    return saved_model.evaluate(examples.filter(F.col("date") >= test_from))


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")

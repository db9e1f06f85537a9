"""Derived health metrics and plausibility bounds."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from healthspark.functions.numbers import null_to_zero


class Bounds(NamedTuple):
    """An inclusive range of plausible values. Nulls are treated as in range."""

    low: float
    high: float

    def side(self, value: Column) -> Column:
        """Return ``low`` or ``high`` for an out-of-range value, otherwise null."""
        return F.when(value < self.low, "low").when(value > self.high, "high")

    def broken_by(self, value: Column) -> Column:
        """Return whether the value is out of range. The result is never null."""
        return self.side(value).isNotNull()


# Plausible daily intake in kcal, weight in pounds and body fat in percent.
CALORIE_BOUNDS = Bounds(500, 5000)
BODY_BOUNDS = {"weight_lb": Bounds(140, 300), "body_fat_pct": Bounds(3, 25)}


def net_calories(intake: Column | str, burned: Column | str) -> Column:
    """Return intake minus calories burned. Nulls count as 0, so the result is never null."""
    return null_to_zero(intake).cast("bigint") - null_to_zero(burned)


def fat_mass(weight: Column, body_fat_pct: Column) -> Column:
    """Compute fat mass from weight and body fat percentage."""
    return weight * (body_fat_pct / 100)


def bmi_band(bmi: Column) -> Column:
    """Return the BMI category label, or null if the BMI is null."""
    return (
        F.when(bmi < 18.5, "Underweight")
        .when(bmi < 25, "Healthy Range")
        .when(bmi < 30, "Overweight")
        .when(bmi >= 30, "Above range")
    )

"""Nutrition, activity, body composition and lab analytics on Spark."""

__version__ = "0.1.0"

"""Holdfast: churn scoring, revenue at risk and statement-log monitoring on Apache Spark."""

__version__ = "0.1.0"

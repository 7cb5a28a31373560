"""Fitted features, models and model persistence, built on Spark ML."""

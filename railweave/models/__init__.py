"""Spark ML models trained on the feeds."""

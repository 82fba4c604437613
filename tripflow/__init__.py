"""Spark pipelines for trip record ingestion, modelling, data quality checks and reporting."""

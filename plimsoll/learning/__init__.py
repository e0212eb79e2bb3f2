"""Spark ML models that impute values vessels do not report."""

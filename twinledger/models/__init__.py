"""Spark ML models fitted on the full dataset. Results are deterministic across runs."""

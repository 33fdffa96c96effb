"""Approximate aggregations over the full balance history."""

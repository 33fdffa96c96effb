"""Standalone queries for the per-customer features used in segmentation."""

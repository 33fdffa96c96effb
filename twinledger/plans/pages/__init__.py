"""The full report, built from the published segments."""

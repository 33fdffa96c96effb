"""Queries and jobs for the customer care dashboard."""

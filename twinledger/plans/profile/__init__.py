"""The customer profile page."""

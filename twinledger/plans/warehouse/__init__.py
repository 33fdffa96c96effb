"""Loading, validation, cleansing and reconciliation of the raw tables."""

"""Column expressions: exact money arithmetic, dates and the segmentation rules."""

"""Reading the bank's tables and writing results."""

"""The report's analyses: DataFrame-in, DataFrame-out functions, one per table."""

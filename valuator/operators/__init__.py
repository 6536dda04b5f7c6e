"""Operators: DataFrame-in, DataFrame-out building blocks and saveable Spark ML stages."""

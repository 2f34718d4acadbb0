"""Batch jobs. Each takes a SparkSession and its input and output paths."""

"""Batch jobs that write files. Each takes input DataFrames and an output path."""

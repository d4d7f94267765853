"""Batch jobs and reports. They take DataFrames and output paths as arguments."""

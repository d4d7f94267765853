"""Predefined queries that expose every job and report as a function of a session and a data folder.

A data folder holds one Parquet table per input, as listed in `DataFolder`. These functions use fixed
arguments, write any output to a new scratch directory and return the result, which makes them the
quickest way to try a job. To customize arguments and keep the output, call the wrapped function.
"""

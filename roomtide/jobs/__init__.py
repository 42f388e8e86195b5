"""Batch jobs that take inputs and output paths as arguments and write results and reports."""

"""Batch jobs that read input paths, compose operators, and validate and publish the results."""

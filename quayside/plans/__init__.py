"""Batch jobs that take table locations, apply transformations and write the results."""

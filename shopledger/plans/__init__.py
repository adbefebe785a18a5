"""Batch jobs that run several operators and write the results to an output directory."""

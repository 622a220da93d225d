"""Batch jobs that read input paths, apply operators, write outputs and report run metrics."""

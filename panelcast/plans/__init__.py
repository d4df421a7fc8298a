"""Batch jobs that chain operators and models and write their outputs."""

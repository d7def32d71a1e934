"""Reusable table and column operators: preparation, ordering, sampling, profiling, linear models and metrics."""

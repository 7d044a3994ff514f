"""Whole jobs: each query of the report as a function of (spark, data_dir)."""

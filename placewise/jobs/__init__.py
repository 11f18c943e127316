"""Batch jobs. Each job writes its results as tables in an output directory and is safe to rerun."""

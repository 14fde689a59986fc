"""Batch jobs: each writes its output to a workspace and reports its key metrics."""

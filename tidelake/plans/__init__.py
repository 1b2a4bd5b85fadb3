"""Whole jobs: staging runs, backfills, the daily run and table-level jobs."""

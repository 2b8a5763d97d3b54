"""Composite jobs: the daily window run, backfills and run catch-up."""

"""Whole jobs: full refresh, batch append, maintenance and reports."""

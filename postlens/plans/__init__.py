"""Whole jobs: preprocessing, scoring, the report, and table-level entry points per question."""

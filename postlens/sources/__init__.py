"""Readers and writers: delivered post files, stored input tables, brand-partitioned stage tables."""

"""Readers and writers: input tables, landing CSV files, staged and final outputs."""

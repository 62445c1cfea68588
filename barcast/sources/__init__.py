"""Readers and writers: the input tables, CSV files, JSON envelopes and Parquet outputs."""

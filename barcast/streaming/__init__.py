"""Structured Streaming jobs.

Sources are folders where batches land (raw CSV lines as Parquet, one folder per
ingestion hour; envelope documents likewise).  Every job checkpoints its progress, so
a stopped query restarted on the same checkpoint resumes where it stopped; every
micro-batch writes idempotently (merges where the latest arrival wins, outputs
replaced per feed), so a batch that is run again after a failure changes nothing.
"""

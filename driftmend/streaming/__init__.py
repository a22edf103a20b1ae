"""Structured Streaming jobs over incoming Parquet files.

Each job checkpoints its progress, can be restarted at any time, and writes idempotently, so batches
are safe to replay. No job uses a watermark, so late data is never dropped.
"""

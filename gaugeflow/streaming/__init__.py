"""Structured Streaming jobs that incrementally update stored tables.

Revisions must be applied however late they arrive, so no job uses a watermark. Each micro-batch
writes only its changes, keyed by batch ID, which makes replays idempotent.
"""

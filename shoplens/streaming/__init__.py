"""Structured Streaming jobs: continuous landing ingest, monthly totals, order batches.

Each job reads files as they land in a folder, keeps its progress in a
checkpoint folder so a stop and restart neither loses nor repeats input, and
writes its output idempotently per micro-batch (a replayed micro-batch
overwrites exactly what it wrote before).
"""

"""Structured Streaming jobs.

Corrections can arrive at any time, so late data is always accepted and never dropped by a
watermark. Job state is stored in warehouse tables whose commits record the micro-batch ID, which
makes replaying a micro-batch after a restart idempotent.
"""

"""Structured Streaming jobs.

Late data must never be dropped, so there is no watermark and state never expires. State is
therefore stored in tables rather than in executor memory: each micro-batch reads the relevant
range of stored rows and writes only the changes. All sinks are idempotent, so replaying a batch
after a crash is safe, and losing a checkpoint costs only reprocessing time.
"""

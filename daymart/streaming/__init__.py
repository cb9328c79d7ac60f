"""Streaming jobs that keep warehouse tables up to date and resume from their checkpoints.

Restatements and corrections apply however late they arrive, so no job uses a watermark or streaming
state by default. Job state is stored in warehouse tables, and each micro-batch reads, rewrites and
recomputes only the date partitions and buckets it affects.
"""

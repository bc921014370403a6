"""Streaming jobs that incrementally update result tables as source files arrive.

They accept arbitrarily late data, so they use no watermark. State is aggregated or reduced before
it is stored, and every micro-batch is idempotent when replayed after a restart.
"""

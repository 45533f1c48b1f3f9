"""Structured Streaming jobs.

Each call processes all available data and returns; call it again, on any schedule, to process new data incrementally.
No job uses a watermark, since late receipts must never be dropped. Each stream's checkpoint is stored inside its
output directory, so that the two are moved or deleted together.
"""

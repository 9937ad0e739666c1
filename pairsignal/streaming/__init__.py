"""Structured Streaming jobs that keep stored tables up to date.

Events can arrive weeks late and must not be dropped, so a watermark could never evict state. The jobs therefore
keep their state in the stored tables, and each micro-batch writes only the rows it changes. Each table
records its last committed batch, which makes replays after a restart idempotent.
"""

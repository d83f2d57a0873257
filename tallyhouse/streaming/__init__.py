"""Structured Streaming load jobs whose results do not depend on batching, arrival order or restarts.

No job sets a watermark: lines can arrive months late or be dated decades ahead, and all must be processed.
"""

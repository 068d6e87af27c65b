"""Structured Streaming jobs. All resume from their checkpoint on restart.

None uses a watermark: source lateness is unbounded, and late rows must not be dropped.
"""

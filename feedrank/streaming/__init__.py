"""Structured Streaming jobs that incrementally update stored tables.

Events can arrive hours or weeks late and must still be processed, so no job sets a watermark.
"""

"""Structured Streaming jobs that incrementally update stored results as comments arrive.

Comments can arrive weeks late and must not be dropped, so no job uses a watermark.
"""

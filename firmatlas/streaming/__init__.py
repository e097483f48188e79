"""Structured Streaming jobs that incrementally update tables as records or archives arrive.

Registry records can arrive months late and must still be processed, so no job uses a watermark.
"""

"""Structured Streaming jobs: incremental report tables and file landing."""

"""Structured Streaming jobs that keep stored tables current as drops arrive."""

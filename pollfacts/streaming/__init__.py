"""Structured Streaming versions of the fact jobs, exactly-once across stops and restarts."""

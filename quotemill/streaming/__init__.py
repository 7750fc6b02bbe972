"""Structured Streaming jobs whose results don't depend on arrival order, batching or restarts."""

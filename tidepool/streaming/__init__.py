"""Structured Streaming jobs: dedupe, fan-out and delivery on live inputs, with
exactly-once output across restarts."""

"""Structured Streaming jobs: triggers, restartable runs and stateful steps."""

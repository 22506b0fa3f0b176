"""Structured Streaming jobs: cleaning trade lines as they arrive, running totals and store loads."""

"""Structured Streaming jobs: counts, model refresh and next-word lookups over
file streams, with checkpoints and replay-safe batch output."""

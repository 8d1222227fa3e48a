"""Structured Streaming jobs on the live payment, score and review feeds."""

"""Structured Streaming jobs: running totals and statement landing as data arrives."""

"""Structured Streaming jobs: builders of streaming DataFrames and runners."""

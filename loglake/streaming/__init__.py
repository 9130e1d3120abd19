"""Structured Streaming jobs. Each processes all available data, then returns."""

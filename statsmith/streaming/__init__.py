"""Structured Streaming jobs: person records arriving as files, kept current incrementally."""

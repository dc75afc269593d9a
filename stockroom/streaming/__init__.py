"""Streaming jobs: keep report tables current while new rows arrive."""

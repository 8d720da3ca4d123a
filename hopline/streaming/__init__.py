"""Structured Streaming jobs that keep tables up to date as files, downloads and requests arrive."""

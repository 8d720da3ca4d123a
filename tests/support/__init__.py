"""Synthetic tables, brute-force reference implementations and comparison helpers for the tests."""

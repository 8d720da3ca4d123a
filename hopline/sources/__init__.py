"""Readers and writers for tables, directory trees, archives, feeds and JSON documents."""

"""Typed table readers, JSON ingest and snapshot sinks."""

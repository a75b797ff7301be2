"""Continuous manifests and counters (Structured Streaming)."""
